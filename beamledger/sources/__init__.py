"""Readers and writers for input tables, CSV and JSON files, and workspace outputs and stores."""
