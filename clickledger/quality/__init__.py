"""Data quality checks for consistency across the event log, dimensions and warehouse."""
