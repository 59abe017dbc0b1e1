"""Test suite for the timepoint library."""
