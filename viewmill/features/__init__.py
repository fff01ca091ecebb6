"""Feature tables per user, asset, category and view, computed from the event log."""
