"""Graph analysis of the observed transit network."""
