"""Readers and writers. Only this package touches paths."""
