"""DataFrame operators, parameterized by column name and independent of storage paths."""
