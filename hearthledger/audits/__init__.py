"""Data quality audits for source errors and for issues that the warehouse tables mask."""
