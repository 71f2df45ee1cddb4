"""Batch jobs that write data: publishing, loading, maintenance and reports. All are safe to rerun."""
