"""Running times between stops."""
