"""Tests that queries return the same schema and rows as their reference SQL on DuckDB."""

import pytest

from playtally.plans.sessions.lengths import paired_sessions
from playtally.sql import load_sql
from tests.queries import READ_ONLY_QUERIES, STREAMING_QUERIES, WRITE_QUERIES
from tests.support import assert_matches_sql

QUERIES = READ_ONLY_QUERIES | WRITE_QUERIES | STREAMING_QUERIES


@pytest.mark.parametrize("busy_above", [1, 30])
def test_session_pairing_is_independent_of_skew_threshold(
    spark, awkward_tables, busy_above
):
    assert_matches_sql(
        paired_sessions(spark, awkward_tables, busy_above),
        load_sql("paired_sessions"),
        awkward_tables,
    )
