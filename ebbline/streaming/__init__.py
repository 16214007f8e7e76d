"""Streaming table updates from extracts and scoring requests. No watermark is set, so late data is never dropped."""
