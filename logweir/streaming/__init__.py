"""Structured Streaming jobs.

Late data must never be dropped, which rules out watermarks, and without them Spark's state store would grow
without bound. These jobs therefore keep state in tables, and each micro-batch reads only the state it affects.
"""
