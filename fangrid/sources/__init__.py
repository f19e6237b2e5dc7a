"""Schemas, readers, writers and table storage."""
