"""Writers: partitioned datasets and named tables."""
