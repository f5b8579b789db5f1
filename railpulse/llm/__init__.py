"""Operators and queries for preparing training text: search, filters, joins, mixing and tokens."""
