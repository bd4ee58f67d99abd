"""Relational building blocks: the daily series, summaries, joins, groupings and rankings."""
