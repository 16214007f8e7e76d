"""Generic distributed operators with no banking-specific logic."""
