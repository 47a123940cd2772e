"""Reporting analytics: totals, trends, pacing, spend and approximate aggregates."""
