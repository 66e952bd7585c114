"""Storage layer for output tables, the lake and intermediate data."""
