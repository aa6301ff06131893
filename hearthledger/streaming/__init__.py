"""Structured Streaming jobs that update tables between nightly refreshes.

Gifts can arrive years late or be dated far in the future, so these jobs do not use watermarks:
late data is never dropped, and results do not depend on arrival order or batch size.

Each job processes the files that have arrived since its last run, at most ``files_per_batch`` per
micro-batch, and returns its stored table. With a trigger ``interval`` such as '1 minute', it runs
indefinitely instead.
"""
