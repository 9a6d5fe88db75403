"""Market alerts: price spike episodes and stale feeds per coin.

Both tables store time intervals. A late-arriving row can extend an interval or bridge two, so each
batch is merged with the stored intervals that end near or after its earliest row. The tables are
partitioned by interval end, so older partitions are not read.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.analytics.quality import FRESHNESS_THRESHOLD
from quotemill.feeds import PRICE_SPIKE_THRESHOLD
from quotemill.functions.times import timestamp_lit
from quotemill.operators.runs import merge_intervals
from quotemill.operators.validation import is_spike
from quotemill.plans.writes import append_new
from quotemill.schemas import LONG, MARKET_KEY, PERCENT, TEXT, TIMESTAMP, TableSpec
from quotemill.sources.store import Change, Store, Table, partition_for_day
from quotemill.streaming.runner import start_merge_stream

# Maximum gap between consecutive spikes in the same episode.
EPISODE_GAP = timedelta(hours=2)

SPIKE_EPISODES = TableSpec(
    "alert_spike_episodes",
    {
        "coin_id": TEXT,
        "started_at": TIMESTAMP,
        "last_spike_at": TIMESTAMP,
        "spikes": LONG,
        "peak_abs_change": PERCENT,
    },
    key=("coin_id", "started_at"),
    time_column="last_spike_at",
    period="month",
)
# Spikes from the store's market table, with the table version in which each was first seen.
SEEN_SPIKES = TableSpec(
    "alert_seen_spikes",
    {
        "coin_id": TEXT,
        "snapshot_time": TIMESTAMP,
        "source": TEXT,
        "price_change_24h": PERCENT,
        "revision": LONG,
    },
    key=MARKET_KEY,
    time_column="snapshot_time",
    period="month",
)
# One row per interval of regular snapshots and the gap after it. A coin's last gap is open-ended.
SILENCES = TableSpec(
    "alert_silences",
    {
        "coin_id": TEXT,
        "active_since": TIMESTAMP,
        "silent_since": TIMESTAMP,
        "resumed_at": TIMESTAMP,
    },
    key=("coin_id", "silent_since"),
    time_column="resumed_at",
)


def start_spike_episodes(
    market: DataFrame,
    store: Store,
    every: str | None = None,
    threshold: float = PRICE_SPIKE_THRESHOLD,
    gap: timedelta = EPISODE_GAP,
) -> StreamingQuery:
    """Start a stream that sessionizes each coin's spikes into episodes, one alert per price move."""
    spikes = _spikes_to_episodes(
        market.filter(is_spike(F.col("price_change_24h"), threshold))
    )
    merge = partial(_merge_episodes, gap=gap)
    sessionize = partial(_sessionize_episodes, gap=gap)
    return start_merge_stream(spikes, store, SPIKE_EPISODES, merge, sessionize, every)


def start_stale_alerts(
    market: DataFrame,
    store: Store,
    every: str | None = None,
    freshness: timedelta = FRESHNESS_THRESHOLD,
) -> StreamingQuery:
    """Start a stream that tracks gaps longer than ``freshness`` in each coin's snapshots."""
    merge = partial(_merge_activity_intervals, gap=freshness)
    sessionize = partial(_sessionize_activity, gap=freshness)
    return start_merge_stream(
        _to_activity_intervals(market), store, SILENCES, merge, sessionize, every
    )


def update_spike_episodes(
    store: Store, market: Table, days: list[date] | None
) -> Change:
    """Record the spikes in ``days`` and stage a merge of the unprocessed ones into the episodes."""
    episodes_table = store.table(SPIKE_EPISODES)
    seen_table = store.table(SEEN_SPIKES)
    partitions = days and {partition_for_day(SEEN_SPIKES, day) for day in days}
    spikes = market.read(days).filter(is_spike(F.col("price_change_24h")))
    append_new(
        seen_table,
        spikes.withColumn("revision", F.lit(market.version.number)),
        partitions,
    ).commit()
    new_spikes = seen_table.read(partitions).filter(
        F.col("revision") > episodes_table.version.progress
    )
    return _merge_episodes(episodes_table, _spikes_to_episodes(new_spikes), EPISODE_GAP)


def update_stale_alerts(store: Store, market: Table, days: list[date] | None) -> Change:
    """Stage an idempotent update of the feed gaps from the snapshots in ``days``."""
    return _merge_activity_intervals(
        store.table(SILENCES),
        _to_activity_intervals(market.read(days)),
        FRESHNESS_THRESHOLD,
    )


def stale_alerts(
    store: Store, as_of: datetime, freshness: timedelta = FRESHNESS_THRESHOLD
) -> DataFrame:
    """Return closed feed gaps, plus open gaps that exceed ``freshness`` at ``as_of``."""
    is_stale = F.col("silent_since") < timestamp_lit(as_of - freshness)
    return (
        store.read(SILENCES)
        .filter(F.isnotnull("resumed_at") | is_stale)
        .drop("active_since")
    )


def _spikes_to_episodes(spikes: DataFrame) -> DataFrame:
    return spikes.select(
        "coin_id",
        F.col("snapshot_time").alias("started_at"),
        F.col("snapshot_time").alias("last_spike_at"),
        F.lit(1).alias("spikes"),
        F.abs("price_change_24h").alias("peak_abs_change"),
    )


def _sessionize_episodes(episodes: DataFrame, gap: timedelta) -> DataFrame:
    aggregations = {"spikes": F.sum, "peak_abs_change": F.max}
    return merge_intervals(
        episodes, ["coin_id"], "started_at", "last_spike_at", gap, aggregations
    )


def _merge_episodes(table: Table, episodes: DataFrame, gap: timedelta) -> Change:
    partitions = _find_affected_partitions(table, episodes, "started_at", gap)
    merged_df = _sessionize_episodes(table.read(partitions).unionByName(episodes), gap)
    return table.stage(merged_df, replacing=partitions)


def _to_activity_intervals(market: DataFrame) -> DataFrame:
    snapshot_time = F.col("snapshot_time")
    return market.select(
        "coin_id",
        snapshot_time.alias("active_since"),
        snapshot_time.alias("silent_since"),
    )


def _sessionize_activity(spells: DataFrame, gap: timedelta) -> DataFrame:
    return merge_intervals(spells, ["coin_id"], "active_since", "silent_since", gap)


def _merge_activity_intervals(
    table: Table, spells: DataFrame, gap: timedelta
) -> Change:
    partitions = _find_affected_partitions(table, spells, "active_since", gap)
    merged_df = _sessionize_activity(
        table.read(partitions).drop("resumed_at").unionByName(spells), gap
    )
    next_start = F.lead("active_since").over(
        Window.partitionBy("coin_id").orderBy("active_since")
    )
    return table.stage(
        merged_df.withColumn("resumed_at", next_start), replacing=partitions
    )


def _find_affected_partitions(
    table: Table, incoming_df: DataFrame, start_col: str, gap: timedelta
) -> list[date]:
    """Return the partitions whose stored intervals could merge with the incoming ones."""
    min_start = None if table.is_blank else incoming_df.agg(F.min(start_col)).first()[0]
    return [] if min_start is None else table.periods(since=(min_start - gap).date())
