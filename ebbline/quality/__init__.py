"""Data quality checks on the cleaned events. They only report issues and never modify data or fail a job."""
