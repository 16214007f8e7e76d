"""Dependencies between jobs: which intermediate tables are cached, and when they are invalidated."""
