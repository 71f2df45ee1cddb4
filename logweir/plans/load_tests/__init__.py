"""Evaluate load test results."""
