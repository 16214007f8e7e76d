"""Profile the raw extract before cleaning. All rows are included, even duplicates."""
