"""Readers for the comment tables and the raw CSV exports."""
