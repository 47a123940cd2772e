"""Batch jobs that build, refresh and maintain the report."""
