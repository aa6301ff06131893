"""Shared Spark SQL expression helpers for money, text, fiscal years and giving levels.

Expressions are built as SQL strings, which read like the business rules they implement and need only
one JVM call, whereas a chain of ``Column`` operators needs dozens.
"""
