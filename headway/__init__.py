"""Transit timetable analytics on Spark: high-frequency bus service,
transit priority areas, a historical feed archive and reconciliation."""

__version__ = "0.1.0"
