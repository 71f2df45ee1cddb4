"""Writing and maintaining the store, the topic and the quarantine."""
