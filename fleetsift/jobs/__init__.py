"""Batch jobs that write files, maintain tables or publish to topics."""
