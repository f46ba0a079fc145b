"""Reusable DataFrame operators: extraction, prefix scans, de-duplication,
collection cut-offs, keyed account changes and graph components."""
