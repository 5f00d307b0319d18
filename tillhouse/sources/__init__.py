"""Readers and writers for archives, the raw zone and lake tables."""
