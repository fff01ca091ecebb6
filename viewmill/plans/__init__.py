"""End-to-end jobs for training tables, refresh, publishing and recovery."""
