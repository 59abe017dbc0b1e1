"""Streaming jobs run on replayed historical data."""
