"""Session and concurrency metrics that are more detailed than those in the daily report."""
