"""Batch jobs that write tables, and multi-stage pipelines."""
