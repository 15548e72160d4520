"""Prediction, segmentation and scoring models trained on the logs using Spark ML and DataFrame operations."""
