"""Data quality checks on the logs and the statistics table, used to assess metric reliability."""
