"""Operators built from DataFrame primitives: version reduction, extraction, graphs, history, merges, skew-safe joins, the win model."""
