"""Readers for the raw input tables, and the stores that jobs write to."""
