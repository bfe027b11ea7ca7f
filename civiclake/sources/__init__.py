"""Readers for lake tables, catalog documents and landed API responses."""
