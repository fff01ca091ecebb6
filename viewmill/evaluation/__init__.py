"""Metrics for evaluating label and feature quality."""
