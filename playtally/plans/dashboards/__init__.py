"""Dashboard queries: metrics in wide format, breakdowns by region, store, week, month and hour, and anomalies."""
