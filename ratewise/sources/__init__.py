"""Readers of the raw tables and extractors of landed payloads."""
