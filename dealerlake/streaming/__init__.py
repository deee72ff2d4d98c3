"""Incremental versions of the landing, loads and reports."""
