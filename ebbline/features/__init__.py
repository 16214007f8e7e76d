"""Feature engineering on warehouse data: the client table, diagnostics, encoding and class rebalancing."""
