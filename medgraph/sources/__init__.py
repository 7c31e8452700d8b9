"""Readers and writers: warehouse tables, JSON records, CSV and JSON files."""
