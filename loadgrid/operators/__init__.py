"""Reusable DataFrame operators: version selection, week expansion, skew-safe joins."""
