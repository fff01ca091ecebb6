"""Approximate aggregations using small, mergeable sketches, where exact results are too costly."""
