"""Readers and writers for tables, deliveries, saved models and incremental state."""
