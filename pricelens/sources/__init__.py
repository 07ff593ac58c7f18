"""Readers with explicit schemas, and table sinks."""
