"""Snapshots that are not archived yet."""
