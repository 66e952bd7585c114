"""Domain-agnostic Column and DataFrame helpers."""
