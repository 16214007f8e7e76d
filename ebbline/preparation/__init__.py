"""Transform the core system's export into clean, typed events."""
