"""Raw file ingestion and incremental table updates."""
