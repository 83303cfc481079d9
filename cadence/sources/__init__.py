"""Readers with declared schemas, shared storage and table writers."""
