"""Readers of raw inputs with fixed schemas, and the list of rows that fail to load."""
