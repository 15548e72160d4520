"""The sixteen daily metrics, as a long-form report or as one time series per metric."""
