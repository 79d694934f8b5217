"""Scans of the raw inputs: landed tables, topics, and the original flat files."""
