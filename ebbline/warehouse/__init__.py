"""The star schema: one event-grain fact table and six dimension tables."""
