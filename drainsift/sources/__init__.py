"""Schemas, readers and writers for stored data."""
