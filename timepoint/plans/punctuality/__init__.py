"""Punctuality reports."""
