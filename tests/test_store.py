from datetime import date

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.plans import writes
from quotemill.schemas import PROCESSED_MARKET, TOP_GAINERS, VOLUME_TRENDS
from quotemill.sources import files
from quotemill.sources.store import Store
from tests.support import NOW, ago, make_df, snapshot, values, write_data_set

TODAY, YESTERDAY = NOW.date(), ago(days=1).date()


def market(spark, *days_ago, **overrides):
    rows = [snapshot(snapshot_time=ago(days=days), **overrides) for days in days_ago]
    return make_df(spark, PROCESSED_MARKET, rows)


def make_volume_trends_df(spark, *rows):
    columns = ("coin_id", "snapshot_date", "symbol", "daily_volume")
    return make_df(spark, VOLUME_TRENDS, [dict(zip(columns, row)) for row in rows])


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(PROCESSED_MARKET).schema == PROCESSED_MARKET.schema
    assert store.read(PROCESSED_MARKET).collect() == []


def test_staged_rows_are_visible_only_after_commit(spark, store):
    staged_write = store.table(PROCESSED_MARKET).stage(market(spark, 0, 1))
    pre_commit_df = store.read(PROCESSED_MARKET)
    staged_write.commit()
    assert (pre_commit_df.count(), store.read(PROCESSED_MARKET).count()) == (0, 2)
    assert (staged_write.row_count, staged_write.periods) == (2, [YESTERDAY, TODAY])


def test_concurrent_commit_fails_without_overwriting_first_commit(spark, store):
    first_write, second_write = (
        store.table(PROCESSED_MARKET).stage(market(spark, days)) for days in (0, 1)
    )
    first_write.commit()
    with pytest.raises(FileExistsError):
        second_write.commit()
    assert values(store.read(PROCESSED_MARKET), "snapshot_time") == [NOW]


def test_read_prunes_partitions(spark, store):
    table = store.table(PROCESSED_MARKET)
    table.append(market(spark, 0, 1, 2, 3))
    assert len(table.read([YESTERDAY]).inputFiles()) == 1
    assert len(table.read_since(YESTERDAY).inputFiles()) == 2


def test_historical_data_persists_across_reopen_and_is_never_modified(spark, tmp_path):
    history_rows = [snapshot(snapshot_time=ago(days=days), price=1) for days in (0, 1)]
    history_dir = write_data_set(tmp_path, {PROCESSED_MARKET: history_rows})
    original_contents = {file: file.read_bytes() for file in tmp_path.glob("*.parquet")}

    table = Store(spark, f"{tmp_path}/store", history_dir).table(PROCESSED_MARKET)
    writes.upsert(table, market(spark, 0, price=2)).commit()

    reopened_df = Store(spark, f"{tmp_path}/store").read(PROCESSED_MARKET)
    assert values(reopened_df, "snapshot_time", "price") == [(ago(days=1), 1), (NOW, 2)]
    assert {
        file: file.read_bytes() for file in tmp_path.glob("*.parquet")
    } == original_contents


def test_append_new_skips_existing_keys(spark, store):
    table = store.table(PROCESSED_MARKET)
    batches = [
        market(spark),
        market(spark, 1, price=1),
        market(spark, 1, 0, price=2),
        market(spark, 0),
    ]
    assert [writes.append_new(table, df).commit().row_count for df in batches] == [
        0,
        1,
        1,
        0,
    ]
    assert values(table.read(), "snapshot_time", "price") == [
        (ago(days=1), 1),
        (NOW, 2),
    ]


@pytest.mark.parametrize(
    "fault", [{"price": "-1"}, {"coin_id": "new"}, {"coin_id": "bitcoin"}]
)
def test_constraint_violation_rejects_entire_append(spark, store, fault):
    table = store.table(PROCESSED_MARKET)
    writes.append_checked(
        table, make_df(spark, schemas.MARKET_BATCH, [snapshot()]), NOW
    ).commit()
    rows = [snapshot(coin_id="new"), snapshot(**{"coin_id": "other", **fault})]
    with pytest.raises(writes.ConstraintError):
        writes.append_checked(table, make_df(spark, schemas.MARKET_BATCH, rows), NOW)
    assert values(store.read(PROCESSED_MARKET), "coin_id") == ["bitcoin"]


def test_upsert_updates_measures_and_preserves_labels_and_unmatched_rows(spark, store):
    table = store.table(VOLUME_TRENDS)
    old_date = date(2020, 1, 1)
    table.append(
        make_volume_trends_df(
            spark, ("a", old_date, "A", 1), ("a", TODAY, "A", 2), ("b", TODAY, None, 3)
        )
    )
    old_partition_dirs = table.folders([old_date])
    updates_df = make_volume_trends_df(
        spark, ("a", TODAY, "X", None), ("b", TODAY, "Y", 4), ("c", TODAY, "C", 5)
    )
    writes.upsert(table, updates_df).commit()
    assert values(
        table.read(), "coin_id", "snapshot_date", "symbol", "daily_volume"
    ) == [
        ("a", old_date, "A", 1),
        ("a", TODAY, "A", None),
        ("b", TODAY, None, 4),
        ("c", TODAY, "C", 5),
    ]
    assert table.folders([old_date]) == old_partition_dirs


def test_failed_upsert_preserves_existing_rows(spark, store):
    table = store.table(VOLUME_TRENDS)
    table.append(make_volume_trends_df(spark, ("a", TODAY, "A", 2)))
    failing_expr = F.raise_error("made-up failure").cast(schemas.DOLLARS)
    with pytest.raises(Exception, match="made-up failure"):
        writes.upsert(table, table.read().withColumn("daily_volume", failing_expr))
    assert values(store.read(VOLUME_TRENDS), "daily_volume") == [2]


def test_replace_day_with_empty_input_clears_that_day(spark, store):
    table = store.table(TOP_GAINERS)
    rows = [{"coin_id": "a", "snapshot_date": day} for day in (YESTERDAY, TODAY)]
    table.append(make_df(spark, TOP_GAINERS, rows))
    writes.replace_day(table, make_df(spark, TOP_GAINERS, []), TODAY).commit()
    assert values(store.read(TOP_GAINERS), "snapshot_date") == [YESTERDAY]


def test_retired_paths_lists_exactly_the_unreferenced_paths(spark, store):
    table = store.table(PROCESSED_MARKET)
    first_write = table.append(market(spark, 0, 1))
    uncommitted_write = table.stage(market(spark, 1))
    table.stage(market(spark, 0), replacing=[TODAY]).commit()
    assert set(store.retired_paths()) == {
        table.data_folder(first_write.write, TODAY),
        table.data_folder(uncommitted_write.write, YESTERDAY),
        f"{table.folder}/versions/0000000001.json",
    }


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (files.scratch_folder(spark, "test") for _ in range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir
    assert second_dir.startswith(checkpoint_dir)
