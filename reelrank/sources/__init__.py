"""Readers for the stored tables and writers for new table snapshots."""
