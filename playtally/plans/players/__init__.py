"""Player analytics: acquisition, retention, churn and account linkage."""
