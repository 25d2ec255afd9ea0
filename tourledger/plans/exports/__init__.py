"""Pre-load data quality checks on exports: headers, values, duplicates and names."""
