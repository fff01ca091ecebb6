"""Data quality reports for raw events, snapshots and the online store."""
