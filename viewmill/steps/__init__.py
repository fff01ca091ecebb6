"""Individual steps of the refresh pipeline, for tracing the lineage of training table values."""
