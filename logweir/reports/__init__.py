"""Delivery pipeline analytics: latency, throughput, data loss, load tests, consumers and capacity.

Reports that accept `by` compute one row per group in a single pass, or one global row if `by` is empty.
"""
