"""Readers with explicit schemas and result writers."""
