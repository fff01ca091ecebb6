"""Read the online store and build candidate lists and feeds from features."""
