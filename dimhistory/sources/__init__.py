"""Reading tables, the run list and landed CSV files."""
