"""Text corpus preparation for LLM training: filtering, deduplication, search, tokenization and archives."""
