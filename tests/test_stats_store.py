"""Tests for the statistics store: upserts and recovery from interrupted writes."""

import uuid
from pathlib import Path

import pytest

from playtally.sources.logs import Catalog
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import GAME_STAT
from playtally.sources.stats_store import InvalidKeyError, StatsStore
from tests.support import (
    Stopped,
    assert_same_rows,
    parse_time,
    list_data_files,
    create_df,
    parse_day,
)

OLD = parse_time("03-01 06:00")
NEW = parse_time("04-15 06:00")
DAY = parse_day("02-29")
OTHER_DAY = parse_day("02-28")


def make_stat_row(
    day, stat_code, value, *, spare=None, location=-1, app_store=-1, refreshed=OLD
):
    return (day, stat_code, value, spare, None, None, location, app_store, refreshed)


@pytest.fixture
def store(spark, tmp_path):
    return StatsStore(spark, tmp_path / "stats")


@pytest.fixture
def stats(spark):
    return lambda *rows: create_df(spark, GAME_STAT.schema, rows)


def test_new_store_is_empty(store):
    for df in (store.read(), store.read([DAY])):
        assert df.schema == GAME_STAT.schema
        assert df.isEmpty()
    assert not Path(store.path).exists()


def test_upsert_updates_all_matching_rows_and_preserves_others(store, stats):
    unaffected_rows = [
        make_stat_row(DAY, 2, 1, location=7),
        make_stat_row(DAY, 5, 1, location=None),
        make_stat_row(OTHER_DAY, 2, 1),
        make_stat_row(None, 2, 1),
    ]
    store.load(
        stats(
            make_stat_row(DAY, 2, 1, spare=99),
            make_stat_row(DAY, 2, 2),
            *unaffected_rows,
        )
    )
    files_before = list_data_files(store.path)

    assert store.upsert(
        stats(
            make_stat_row(DAY, 2, 8),
            make_stat_row(DAY, 5, 9),
            make_stat_row(DAY, 2, 3, app_store=4),
        ),
        NEW,
    ) == [DAY]

    upserted_rows = [make_stat_row(DAY, 2, 8, refreshed=NEW)] * 2 + [
        make_stat_row(DAY, 5, 9, refreshed=NEW)
    ]
    upserted_rows += [make_stat_row(DAY, 2, 3, app_store=4, refreshed=NEW)]
    assert_same_rows(store.read(), upserted_rows + unaffected_rows)
    assert {
        name.split("/")[0] for name in files_before ^ list_data_files(store.path)
    } == {"created_date=2024-02-29"}


@pytest.mark.parametrize(
    "bad_row",
    [
        make_stat_row(DAY, 2, 7),
        make_stat_row(None, 3, 1),
        make_stat_row(DAY, None, 1),
        make_stat_row(DAY, 3, 1, location=None),
        make_stat_row(DAY, 3, 1, app_store=None),
    ],
)
def test_upsert_rejects_null_and_duplicate_keys_before_writing(store, stats, bad_row):
    with pytest.raises(InvalidKeyError):
        store.upsert(stats(make_stat_row(DAY, 2, 8), bad_row), NEW)
    assert not Path(store.path).exists()


def test_load_rejects_non_empty_store(store, stats):
    store.load(stats(make_stat_row(DAY, 2, 1)))
    with pytest.raises(ValueError, match="not empty"):
        store.load(stats(make_stat_row(DAY, 2, 2)))


@pytest.fixture
def named_store(spark):
    return StatsStore(spark, Catalog(f"stats_{uuid.uuid4().hex}"))


def test_catalog_table_is_created_on_first_write_and_exposes_new_partitions(
    spark, named_store, stats
):
    table_name = named_store.location.name
    assert named_store.read().isEmpty() and not spark.catalog.tableExists(table_name)
    for day in (DAY, DAY, OTHER_DAY):
        StatsStore(spark, f"catalog:{table_name}").upsert(
            stats(make_stat_row(day, 2, 8)), NEW
        )
    expected = [make_stat_row(day, 2, 8, refreshed=NEW) for day in (DAY, OTHER_DAY)]
    assert_same_rows(spark.table(table_name).select(*GAME_STAT.types), expected)
    assert_same_rows(named_store.read([DAY]), expected[:1])


def test_upsert_rejects_unpartitioned_catalog_table(named_store, stats):
    stats(make_stat_row(OTHER_DAY, 2, 1)).write.saveAsTable(named_store.location.name)
    with pytest.raises(ValueError, match="partitioned by created_date"):
        named_store.upsert(stats(make_stat_row(DAY, 2, 8)), NEW)


@pytest.mark.parametrize("kind", ["store", "named_store"])
def test_interrupted_partition_overwrite_loses_no_data(
    request, kind, stats, monkeypatch
):
    store = request.getfixturevalue(kind)
    unaffected_row = make_stat_row(DAY, 2, 1, location=7)
    store.load(stats(make_stat_row(DAY, 2, 1), unaffected_row))
    original_replace = PartitionedTable.replace

    def partially_replace_then_fail(table, df, partitions):
        original_replace(table, df.filter("location = -1"))
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "replace", partially_replace_then_fail)
        store.upsert(stats(make_stat_row(DAY, 2, 8)), NEW)
    for days in (None, [DAY]):
        assert_same_rows(
            store.read(days), [make_stat_row(DAY, 2, 8, refreshed=NEW), unaffected_row]
        )
    assert store.read([OTHER_DAY]).isEmpty()

    store.upsert(stats(make_stat_row(OTHER_DAY, 2, 4)), NEW)
    assert_same_rows(
        store.read(),
        [
            make_stat_row(DAY, 2, 8, refreshed=NEW),
            unaffected_row,
            make_stat_row(OTHER_DAY, 2, 4, refreshed=NEW),
        ],
    )

    store.upsert(stats(make_stat_row(DAY, 2, 9)), NEW)
    store.recover()
    assert_same_rows(
        store.read([DAY]), [make_stat_row(DAY, 2, 9, refreshed=NEW), unaffected_row]
    )
