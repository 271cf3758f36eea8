"""Relational building blocks: counts, weights, search, ranking and statistics."""
