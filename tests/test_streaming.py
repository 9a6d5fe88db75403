"""Streaming results must match batch results regardless of arrival order, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.feeds import FEEDS
from quotemill.plans import loading
from quotemill.sources.dataset import stream_table
from quotemill.sources.store import Store
from quotemill.streaming import ingest, market_alerts, operations_alerts, queries
from quotemill.streaming.ingest import start_ingest
from quotemill.streaming.live_tables import LIVE_TABLES, summarize_live_tables
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    NOW,
    ago,
    make_arrow_table,
    assert_matches_sql,
    make_df,
    snapshot,
    make_stage_entry,
    values,
    write_data_set,
)
from tests.test_hourly_run import WATCHLIST, make_poll_responses


class LandingZone:
    """A source directory where each batch is written as one file and read as one micro-batch."""

    def __init__(self, spark, base_dir, spec):
        self.spec = spec
        self.files = base_dir / "landing" / f"{spec.name}.parquet"
        self.files.mkdir(parents=True)
        self.stream = stream_table(
            spark, str(self.files.parent), spec, files_per_batch=1
        )

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self.files.iterdir()))
            pq.write_table(
                make_arrow_table(self.spec, rows), self.files / f"{file_index}.parquet"
            )


def simulate_crash_before_last_commit(base_dir):
    """Delete the latest checkpoint commit to simulate a crash right after the table writes."""
    last_commit = max(
        base_dir.glob("store/streams/*/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_out_of_order_stream_matches_batch_after_crash(spark, store, tmp_path, name):
    live_table = LIVE_TABLES[name]
    query = getattr(queries, f"stream_{name}")
    spec = live_table.source
    start_stream = live_table.start
    rows = [
        {"id": n, **row}
        for n, row in enumerate(generate_edge_case_tables(seed=2)[spec])
    ]
    random.Random(0).shuffle(rows)
    landing = LandingZone(spark, tmp_path, spec)

    landing.deliver(rows[0::3], rows[1::3])
    start_stream(landing.stream, store).awaitTermination()
    simulate_crash_before_last_commit(tmp_path)
    landing.deliver([], rows[2::3])
    start_stream(landing.stream, store).awaitTermination()

    assert_matches_sql(
        live_table.read(store, NOW), query, write_data_set(tmp_path, {spec: rows})
    )


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_catch_up_processes_store_appends(spark, tmp_path, name):
    live_table = LIVE_TABLES[name]
    query = getattr(queries, f"stream_{name}")
    spec = live_table.source
    rows = [
        {"id": n, **row}
        for n, row in enumerate(generate_edge_case_tables(seed=2)[spec])
    ]
    random.Random(0).shuffle(rows)
    (tmp_path / "history").mkdir()
    history_dir = write_data_set(tmp_path / "history", {spec: rows[0::3]})
    store = Store(spark, str(tmp_path / "store"), history_dir)

    live_table.catch_up(store)
    for batch in (rows[1::3], rows[2::3]):
        store.table(spec).append(make_df(spark, spec, batch))
    for _ in range(2):
        live_table.catch_up(store)
    assert_matches_sql(
        live_table.read(store, NOW), query, write_data_set(tmp_path, {spec: rows})
    )
    with pytest.raises(RuntimeError, match="own loads"):
        live_table.follow(history_dir, store)


def test_landing_stream_produces_alerts_after_post_load_failure(
    spark, tmp_path, monkeypatch
):
    landing = LandingZone(spark, tmp_path, schemas.API_RESPONSES)
    store_dir = str(tmp_path / "store")
    watchlist = make_arrow_table(schemas.TRACKED_ASSETS, WATCHLIST)
    pq.write_table(watchlist, tmp_path / "landing" / "tracked_assets.parquet")

    def run_stream():
        ingest.start_landing_stream(
            spark, str(tmp_path / "landing"), store_dir, NOW
        ).awaitTermination()

    def fail_after_load(store):
        if not store.read(schemas.PROCESSED_MARKET).isEmpty():
            raise OSError("made-up stop")

    landing.deliver(
        make_poll_responses(5, change=60)
        + make_poll_responses(4, change=70)
        + make_poll_responses(0)
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(ingest, "update_live_tables", fail_after_load)
        run_stream()
    run_stream()

    assert values(
        summarize_live_tables(Store(spark, store_dir), NOW).filter("entity = 'bitcoin'")
    ) == [
        ("stream_daily_prices", "bitcoin", NOW.replace(hour=0, minute=0), 100),
        ("stream_latest_quotes", "bitcoin", NOW, 100),
        ("stream_spike_episodes", "bitcoin", ago(hours=5), 2),
        ("stream_stale_alerts", "bitcoin", ago(hours=4), 0),
    ]


def test_late_rows_split_shorten_and_retract_stale_alerts(spark, store, tmp_path):
    landing = LandingZone(spark, tmp_path, schemas.RAW_MARKET)

    def ingest_and_get_gaps(*hours_ago):
        landing.deliver(
            [snapshot(snapshot_time=ago(hours=hours)) for hours in hours_ago]
        )
        market_alerts.start_stale_alerts(landing.stream, store).awaitTermination()
        gaps = values(
            market_alerts.stale_alerts(store, NOW), "silent_since", "resumed_at"
        )
        return [
            tuple(time and (NOW - time).total_seconds() / 3600 for time in gap)
            for gap in gaps
        ]

    assert ingest_and_get_gaps(900, 896, 100) == [(900, 896), (896, 100), (100, None)]
    assert ingest_and_get_gaps(1) == [(900, 896), (896, 100), (100, 1)]
    assert ingest_and_get_gaps(500, 99) == [(900, 896), (896, 500), (500, 100), (99, 1)]
    assert ingest_and_get_gaps(898, 2000) == [
        (2000, 900),
        (896, 500),
        (500, 100),
        (99, 1),
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_run_completes_across_week_boundary_in_any_arrival_order(
    spark, store, tmp_path, order
):
    attempt_entry = make_stage_entry(run_time=NOW.replace(day=22, hour=23))
    completion_entry = make_stage_entry(
        stage=schemas.FULL_PIPELINE, run_time=NOW.replace(day=23, hour=0)
    )
    landing = LandingZone(spark, tmp_path, schemas.RUN_LOG)
    for entry in [attempt_entry, completion_entry][::order]:
        landing.deliver([entry])
        operations_alerts.start_unfinished_runs(
            landing.stream, store
        ).awaitTermination()
    assert operations_alerts.unfinished_runs(store, NOW).collect() == []


def test_streaming_ingest_writes_keys_and_logs_batches_exactly_once(
    spark, store, tmp_path
):
    tables = generate_edge_case_tables(seed=2)
    responses = [
        {"response_id": n, **row} for n, row in enumerate(tables[schemas.API_RESPONSES])
    ]
    watchlist_df = make_df(
        spark, schemas.TRACKED_ASSETS, tables[schemas.TRACKED_ASSETS]
    )
    landing = LandingZone(spark, tmp_path, schemas.API_RESPONSES)

    landing.deliver(responses[:70])
    start_ingest(
        landing.stream, lambda: watchlist_df, store, lambda: NOW
    ).awaitTermination()
    simulate_crash_before_last_commit(tmp_path)
    landing.deliver(responses[70:])
    start_ingest(
        landing.stream, lambda: watchlist_df, store, lambda: NOW
    ).awaitTermination()

    batch_store = Store(spark, str(tmp_path / "at-once"))
    for feed in FEEDS:
        batch_df = loading.flatten_responses(
            feed, make_df(spark, schemas.API_RESPONSES, responses), watchlist_df
        )
        expected = values(
            loading.load_processed(batch_store, feed, batch_df, NOW).rows(),
            *feed.processed.key,
        )
        assert (
            expected
            and values(store.read(feed.processed), *feed.processed.key) == expected
        )
    assert (
        values(store.read(schemas.RUN_LOG), "run_id")
        == ["ingest-0"] * 4 + ["ingest-1"] * 4
    )
