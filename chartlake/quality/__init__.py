"""Data quality checks for missing, late, orphaned or inconsistent data in each layer."""
