"""Column helpers for numbers, timestamps, CSV and JSON parsing, and exact column name lookup."""
