"""Approximate summaries and samples."""
