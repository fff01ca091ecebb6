"""Readers for event tables, snapshot folders and warehouse views."""
