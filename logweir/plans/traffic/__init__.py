"""Latency, throughput and backlog metrics for all stored events."""
