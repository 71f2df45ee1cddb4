"""Data sources and sinks: tables on a shared file system, Kafka and SQL databases."""
