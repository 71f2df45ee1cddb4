"""Publishing events from API requests to the topic."""
