"""Readers for raw sources and storage for tables, reports and intermediate results."""
