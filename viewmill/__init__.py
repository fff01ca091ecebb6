"""Ranking features for a video feed, built from watch events with PySpark."""
