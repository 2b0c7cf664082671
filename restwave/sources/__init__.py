"""Readers and validators for landed tables."""
