"""Library tests. Sample tables are read from the directory set by TEST_DATA_DIR."""
