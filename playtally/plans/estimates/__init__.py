"""Approximate aggregations using mergeable sketches, which shuffle fixed-size summaries instead of rows."""
