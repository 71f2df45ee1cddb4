"""Log ingestion and delivery analytics on Apache Spark."""

from logweir.session import build_session

__all__ = ["build_session"]
