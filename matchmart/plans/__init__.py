"""Batch jobs that write data: the full load, the mart build, the reports and the incremental merges."""
