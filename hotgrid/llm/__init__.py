"""Operators for preparing text corpora: scoring, screening, de-duplicating, mixing and sharding documents."""
