"""Event lookups and data profiling for the event store."""
