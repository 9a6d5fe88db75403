"""End-to-end tests of the hourly pipeline on a few synthetic API responses."""

import json
import time
from dataclasses import replace
from threading import Event

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.analytics.quality import quality_report
from quotemill.feeds import MARKET
from quotemill.plans import audit, hourly, loading, maintenance, refresh, verdicts
from quotemill.sources.payloads import decode_feed_responses
from tests.support import NOW, ago, make_df, make_response, snapshot, values

WATCHLIST = [{"coin_id": "bitcoin", "pair_symbol": "BTCUSDT"}]


def make_poll_responses(hours_ago, change=2):
    """Build one response per feed. Consecutive polls share one candle and the sentiment reading."""
    coin = {
        "id": "bitcoin",
        "symbol": "btc",
        "current_price": 100,
        "market_cap": 9,
        "total_volume": 1,
    }
    open_times = [1751306400000 - 3600000 * (hours_ago + offset) for offset in (0, 1)]
    bodies = {
        "coingecko_market": [
            {**coin, "price_change_percentage_24h": change},
            {"id": "hollow"},
        ],
        "binance_klines": [[open_time, 1, 3, 1, 2, 5] for open_time in open_times],
        "fear_greed": {"data": [{"value": "62", "timestamp": "1751241600"}]},
    }
    common_fields = {"fetched_at": ago(hours=hours_ago), "request_symbol": "BTCUSDT"}
    return [
        make_response(
            api, json.dumps(body), response_id=10 * hours_ago + n, **common_fields
        )
        for n, (api, body) in enumerate(bodies.items())
    ]


def run_hourly(store, responses, run_id="run", **options):
    return hourly.process_responses(
        store,
        make_df(store.spark, schemas.API_RESPONSES, responses),
        make_df(store.spark, schemas.TRACKED_ASSETS, WATCHLIST),
        run_id,
        NOW,
        **options,
    )


def read_run_log(store, *columns):
    return values(store.read(schemas.RUN_LOG), *columns)


def made_up_failure(*_):
    raise OSError("made-up failure")


def test_coin_moves_from_gainers_to_losers_when_change_turns_negative(store):
    run_hourly(store, make_poll_responses(1, change=2))
    run_hourly(store, make_poll_responses(0, change=-2))
    assert store.read(schemas.TOP_GAINERS).collect() == []
    assert values(store.read(schemas.TOP_LOSERS), "coin_id") == ["bitcoin"]
    assert values(store.read(schemas.COIN_SUMMARY), "price_change_24h") == [0]


def test_failed_load_is_logged_and_completes_on_retry(store, monkeypatch):
    stage_processed = loading.stage_processed

    def fail_on_candles(store, batch):
        return (
            made_up_failure()
            if batch.feed.name == "candles"
            else stage_processed(store, batch)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loading, "stage_processed", fail_on_candles)
        run_hourly(store, make_poll_responses(0))
    run_hourly(store, make_poll_responses(0))

    assert read_run_log(store, "attempt", "stage", "status", "rows_processed") == [
        (1, "full_pipeline", "failed", 0),
        (1, "load_processed", "failed", 1),
        (1, "load_raw", "success", 4),
        (2, "build_analytics", "success", 0),
        (2, "full_pipeline", "success", 3),
        (2, "load_processed", "success", 3),
        (2, "load_raw", "success", 0),
    ]
    specs = (*schemas.PROCESSED_TABLES, schemas.REJECTED_ROWS, schemas.REQUEST_LOG)
    assert [store.read(spec).count() for spec in specs] == [1, 2, 1, 1, 3]


def test_mart_failure_keeps_earlier_marts_and_does_not_abort_run(store, monkeypatch):
    first, second, *rest = refresh.MARTS
    monkeypatch.setattr(
        refresh, "MARTS", (first, replace(second, build=made_up_failure), *rest)
    )
    summary = run_hourly(store, make_poll_responses(0))

    assert summary.quality_passed and not summary.marts_refreshed
    assert [store.read(spec).count() for spec in schemas.MART_TABLES] == [1] + [0] * 7
    assert read_run_log(store, "stage", "status", "error_message")[:2] == [
        ("build_analytics", "failed", "OSError: made-up failure"),
        ("full_pipeline", "failed", "OSError: made-up failure"),
    ]


def test_quality_check_error_is_logged_and_does_not_abort_run(store, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(verdicts, "current_report", made_up_failure)
        assert run_hourly(store, make_poll_responses(0)).quality_passed is None
    assert set(read_run_log(store, "status")) == {"success"}
    error_row = ("run", NOW, *[None] * 5, "OSError: made-up failure")
    assert values(store.read(schemas.QUALITY_LOG)) == [error_row]

    verdicts.check_quality(store, "run", NOW)
    assert values(store.read(schemas.QUALITY_LOG)) == [
        ("run", NOW, 0, 0, 0, 0, True, None)
    ]


def test_every_quality_report_covers_full_tables(spark, store):
    def append_rows(spec, *rows):
        store.table(spec).append(make_df(spark, spec, rows))

    stale_row = snapshot(coin_id="silent", snapshot_time=ago(days=9))
    append_rows(
        schemas.RAW_MARKET,
        stale_row,
        stale_row,
        snapshot(coin_id="lost", snapshot_time=ago(days=20)),
    )
    append_rows(schemas.PROCESSED_MARKET, stale_row)
    reports = [
        run_hourly(store, make_poll_responses(1), "first").quality,
        run_hourly(store, make_poll_responses(0)[1:], "no coins").quality,
    ]
    assert [(r["duplicate_rows"], r["missing_snapshots"]) for r in reports] == [
        (1, 1),
        (1, 1),
    ]

    maintenance.replay_raw_market(store, NOW)
    append_rows(
        schemas.PROCESSED_MARKET, snapshot(snapshot_time=ago(days=30), volume=-1)
    )
    verdicts.check_quality(store, "repaired", NOW)
    *earlier_reports, (_, _, *repaired_report, _) = values(
        store.read(schemas.QUALITY_LOG)
    )
    full_report_df = quality_report(
        *map(store.read, (schemas.RAW_MARKET, schemas.PROCESSED_MARKET)), NOW
    )
    assert len(earlier_reports) == 2 and repaired_report == list(
        full_report_df.first()
    ) == [1, 0, 1, 2, False]


@pytest.mark.parametrize("deliveries", [[[0], [0, 1]], [[1], [0], [0], [2]]])
def test_request_log_is_independent_of_response_order_and_batching(
    spark, store, deliveries
):
    malformed = make_response("binance_klines", "{bad", duration="1")
    valid = make_response("binance_klines", "[]", duration="2")
    for response_ids in deliveries:
        rows = [
            {**(malformed, valid, valid)[response_id], "response_id": response_id}
            for response_id in response_ids
        ]
        audit.log_requests(
            store, decode_feed_responses(make_df(spark, schemas.API_RESPONSES, rows))
        )
    assert values(store.read(schemas.REQUEST_LOG), "status", "duration") == [
        ("success", 3)
    ]


def test_stage_duration_includes_work_concurrent_with_earlier_stage(
    spark, store, monkeypatch
):
    stage_raw = loading.stage_raw
    stage_processed = loading.stage_processed
    processed_staged = Event()

    def slow_stage_processed(*args):
        time.sleep(1)
        change = stage_processed(*args)
        processed_staged.set()
        return change

    def stage_raw_after_processed(*args):
        assert processed_staged.wait(timeout=120)
        return stage_raw(*args)

    monkeypatch.setattr(loading, "stage_processed", slow_stage_processed)
    monkeypatch.setattr(loading, "stage_raw", stage_raw_after_processed)
    batches = {MARKET: make_df(spark, MARKET.incoming, [snapshot()])}
    hourly.load_batches(store, batches, audit.RunLog(store, None, NOW), NOW)
    stage_seconds = dict(read_run_log(store, "stage", "execution_time"))
    assert 1 < stage_seconds["load_processed"] < stage_seconds["load_raw"]


def test_unreadable_batch_logs_failed_stage(spark, store):
    batch_df = make_df(spark, MARKET.incoming, [snapshot()]).repartition(1)
    unreadable_df = batch_df.withColumn(
        "price", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        hourly.load_batches(
            store, {MARKET: unreadable_df}, audit.RunLog(store, None, NOW), NOW
        )
    assert read_run_log(store, "stage", "status") == [("load_raw", "failed")]
