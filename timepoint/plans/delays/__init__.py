"""Delay tables and missing-data diagnostics."""
