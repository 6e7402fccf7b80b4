"""Reusable DataFrame operators built from Spark's own aggregates, joins and windows."""
