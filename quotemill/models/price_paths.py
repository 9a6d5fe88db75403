"""Forecast each coin's next daily closes with one recurrent network shared by all coins.

Spark builds the sequences from snapshots, candles and sentiment, and hashes them into shards of
bounded size. In each epoch every shard trains its own copy of the network, and Spark averages
the weights. The training data is never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.marts import sentiment_by_day
from quotemill.analytics.snapshots import (
    daily_coin_window,
    daily_closes,
    lead_calendar_days,
    log_return,
)
from quotemill.functions.times import date_lit
from quotemill.models.lstm import Lstm
from quotemill.schemas import COIN_DAY_KEY
from quotemill.session import cached, register_module_by_value
from quotemill.sources.files import materialize

register_module_by_value(__name__)

# Input and target log returns are divided by this, then clipped to limit the effect of bad quotes.
_RETURN_SCALE = 0.05
_CLIP_LIMIT = 4.0
_NUM_FEATURES = 7
_SPLITS = ("training", "validation", "test", "between")
# Minimum relative decrease in validation error for an epoch to count as an improvement.
_MIN_IMPROVEMENT = 1e-3


@dataclass(frozen=True)
class Hyperparameters:
    """Lookback window, forecast horizon, network size and training settings."""

    lookback_days: int = 10
    horizon_days: int = 3
    validation_days: int = 28
    test_days: int = 14
    hidden: int = 8
    patience: int = 4
    learning_rate: float = 0.02
    shard_rows: int = 10_000


@dataclass(frozen=True)
class PathModel:
    """A network trained for ``epochs`` epochs. With zero epochs, it predicts no change.

    ``test_error`` is the mean squared error on days held out from training and model selection,
    measured before refitting. ``no_change_error`` is the same metric for the last-close baseline.
    """

    network: Lstm
    weights: np.ndarray
    epochs: int
    test_error: float
    no_change_error: float


def forecast_price_paths(
    market: DataFrame,
    candles: DataFrame,
    sentiment: DataFrame,
    watchlist: DataFrame,
    as_of: datetime,
    params: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Train on the whole history and forecast the days after each coin's last positive close."""
    examples = materialize(
        build_sequences(market, candles, sentiment, watchlist, params), "sequences"
    )
    return forecast(train(examples, params), examples.where("is_latest"), as_of)


def build_sequences(
    market: DataFrame,
    candles: DataFrame,
    sentiment: DataFrame,
    watchlist: DataFrame,
    params: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Build the feature ``history`` and future ``targets`` for each coin and priced day."""
    # One row per calendar day, so it is safe to broadcast.
    daily_sentiment_df = sentiment_by_day(sentiment).select(
        "snapshot_date", "avg_index"
    )
    daily_df = (
        daily_closes(market, "volume")
        .where(F.col("close") > 0)
        .join(_daily_exchange_features(candles, watchlist), list(COIN_DAY_KEY), "left")
        .join(F.broadcast(daily_sentiment_df), "snapshot_date", "left")
        .withColumn("log_return", log_return())
    )

    def log_diff(column: str) -> Column:
        return F.log(column) - F.log(F.lag(column).over(daily_coin_window()))

    scaled_return = _clip(F.col("log_return") / _RETURN_SCALE)
    features = [
        scaled_return,
        F.isnull("log_return").cast("double"),
        _clip(log_diff("volume")),
        _clip(F.col("hourly_range") / _RETURN_SCALE),
        _clip(F.col("hourly_drift") * 24 / _RETURN_SCALE),
        _clip(log_diff("hourly_volume")),
        (F.col("avg_index") - 50) / 50,
    ]
    feature_vector = F.array(
        *[F.zeroifnull(feature).cast("float") for feature in features]
    )
    horizon_steps = range(1, params.horizon_days + 1)
    lookback_features = F.flatten(
        F.collect_list("today").over(daily_coin_window(params.lookback_days))
    )
    return (
        daily_df.withColumn("today", feature_vector)
        .withColumn("recent", lookback_features)
        .select(
            *COIN_DAY_KEY,
            "close",
            _left_pad(F.col("recent"), params.lookback_days * _NUM_FEATURES).alias(
                "history"
            ),
            F.array(
                *[
                    lead_calendar_days(scaled_return, step).cast("float")
                    for step in horizon_steps
                ]
            ).alias("targets"),
            F.isnull(F.lead("close").over(daily_coin_window())).alias("is_latest"),
        )
    )


def train(
    examples: DataFrame, params: Hyperparameters = Hyperparameters()
) -> PathModel:
    """Train with early stopping, evaluate, then refit on all days with the same schedule.

    The latest days form the test split. The validation split precedes it and alone controls early
    stopping. If no epoch beats the untrained network on validation, the model predicts no change.
    """
    network = Lstm(_NUM_FEATURES, params.hidden, params.horizon_days)
    initial_weights = network.initial_weights()
    labelled_df = examples.where(F.isnotnull(F.get("targets", 0)))
    num_examples, last_day = labelled_df.agg(
        F.count("*"), F.max("snapshot_date")
    ).first()
    if not num_examples:
        return PathModel(network, initial_weights, 0, math.nan, math.nan)

    # To prevent leakage, one split's targets must not extend into the next split.
    test_after = last_day - timedelta(days=params.test_days)
    validate_after = test_after - timedelta(days=params.validation_days)
    day = F.col("snapshot_date")
    num_shards = math.ceil(num_examples / params.shard_rows)
    horizon_end = F.date_add(day, params.horizon_days)
    split_df = labelled_df.select(
        "history",
        "targets",
        F.when(horizon_end <= validate_after, "training")
        .when(day > test_after, "test")
        .when((day > validate_after) & (horizon_end <= test_after), "validation")
        .otherwise("between")
        .alias("span"),
        F.xxhash64(*COIN_DAY_KEY).alias("lot"),
        F.pmod(F.xxhash64(*COIN_DAY_KEY), num_shards).alias("shard"),
    )
    num_partitions = min(
        num_shards, int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    with cached(split_df.repartition(num_partitions, "shard")) as sharded:
        run_epoch = partial(_run_epoch, sharded, network)
        rate_schedule, best_weights = _train_with_early_stopping(
            run_epoch, initial_weights, params
        )
        test_errors = [
            run_epoch(weights, scored="test")[0]
            for weights in (best_weights, initial_weights)
        ]
        weights = initial_weights
        for rate in rate_schedule:
            _, weights = run_epoch(weights, rate, trained=_SPLITS)
    return PathModel(network, weights, len(rate_schedule), *test_errors)


def forecast(model: PathModel, examples: DataFrame, as_of: datetime) -> DataFrame:
    """Return the predicted close for each example and day of the forecast horizon.

    ``model`` is ``lstm``, or ``no_change`` if training did not help. ``test_error_ratio`` is below
    1 if the model beat the last-close baseline. ``is_stale`` is true if the last observed close
    predates the ``as_of`` date.
    """
    network, weights = model.network, model.weights
    error_ratio = (
        model.test_error / model.no_change_error if model.no_change_error > 0 else None
    )

    @F.pandas_udf("array<double>")
    def predict_growth(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for histories in batches:
            log_returns = (
                network.predict(weights, _stack_histories(histories)) * _RETURN_SCALE
            )
            yield pd.Series(list(np.exp(log_returns.cumsum(axis=1))))

    paths_df = examples.withColumn("path", predict_growth("history"))
    return paths_df.select(
        "*", F.posexplode_outer("path").alias("step", "growth")
    ).select(
        "coin_id",
        F.col("snapshot_date").alias("last_date"),
        F.col("close").alias("last_close"),
        (F.col("step") + 1).alias("days_ahead"),
        F.date_add("snapshot_date", F.col("step") + 1).alias("forecast_date"),
        (F.col("close") * F.col("growth")).alias("forecast_close"),
        (F.col("snapshot_date") < date_lit(as_of)).alias("is_stale"),
        F.lit("lstm" if model.epochs else "no_change").alias("model"),
        F.lit(error_ratio).cast("double").alias("test_error_ratio"),
    )


def _daily_exchange_features(candles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Average hourly candle range, drift and volume per tracked coin and day, across its pairs."""
    measures = {
        "hourly_range": F.log("high") - F.log("low"),
        "hourly_drift": F.log("close") - F.log("open"),
        "hourly_volume": F.col("volume").cast("double"),
    }
    day = F.to_date("timestamp").alias("snapshot_date")
    return (
        candles.groupBy(F.col("symbol").alias("pair_symbol"), day)
        .agg(*[F.avg(value).alias(name) for name, value in measures.items()])
        .join(watchlist.distinct(), "pair_symbol")
        .groupBy(*COIN_DAY_KEY)
        .agg(*[F.avg(name).alias(name) for name in measures])
    )


def _train_with_early_stopping(
    run_epoch: Callable, weights: np.ndarray, params: Hyperparameters
) -> tuple[list[float], np.ndarray]:
    """Return the learning rate schedule and weights that scored best on the validation split.

    Each epoch without improvement halves the rate. Training stops after ``patience`` such epochs.
    """
    rate_schedule, num_bad_epochs = [], 0
    best_error, best_result = math.inf, ([], weights)
    while num_bad_epochs < params.patience:
        rate = params.learning_rate / 2**num_bad_epochs
        error, updated_weights = run_epoch(
            weights, rate, trained=["training"], scored="validation"
        )
        if error < best_error * (1 - _MIN_IMPROVEMENT):
            best_error = error
            best_result = (list(rate_schedule), weights)
        else:
            num_bad_epochs += 1
        rate_schedule.append(rate)
        weights = updated_weights
    return best_result


def _run_epoch(
    sharded: DataFrame,
    network: Lstm,
    weights: np.ndarray,
    rate: float = 0.0,
    trained: Sequence[str] = (),
    scored: str | None = None,
) -> tuple[float, np.ndarray]:
    """Evaluate on the ``scored`` split and train on the ``trained`` splits in one pass.

    Returns the mean squared error of the input ``weights``, and the updated weights averaged
    across shards in proportion to their training rows.
    """

    def process_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("lot")
        inputs = _stack_histories(shard["history"])
        targets = np.stack(shard["targets"])
        train_mask, eval_mask = (
            shard["span"].isin(splits).to_numpy() for splits in (trained, [scored])
        )
        squared_errors = (
            network.predict(weights, inputs[eval_mask]) - targets[eval_mask]
        ) ** 2
        shard_weights = network.fit(
            weights, inputs[train_mask], targets[train_mask], rate
        )
        metrics = [
            np.nansum(squared_errors),
            np.isfinite(squared_errors).sum(),
            train_mask.sum(),
        ]
        partial_sums = np.concatenate(
            [metrics, (shard_weights - weights) * train_mask.sum()]
        )
        return pd.DataFrame(
            {"slot": np.arange(len(partial_sums)), "value": partial_sums}
        )

    partials_df = sharded.groupBy("shard").applyInPandas(
        process_shard, "slot bigint, value double"
    )
    totals = [
        total for _, total in sorted(partials_df.groupBy("slot").sum("value").collect())
    ]
    sum_squared_error, num_eval_targets, num_train_rows, *weight_deltas = totals
    mse = sum_squared_error / num_eval_targets if num_eval_targets else math.nan
    return mse, weights + np.array(weight_deltas) / max(num_train_rows, 1)


def _clip(value: Column) -> Column:
    return (
        F.when(value > _CLIP_LIMIT, _CLIP_LIMIT)
        .when(value < -_CLIP_LIMIT, -_CLIP_LIMIT)
        .otherwise(value)
    )


def _left_pad(values: Column, length: int) -> Column:
    """Left-pad an array with zeros when a coin's history is shorter than the lookback window."""
    return F.concat(
        F.array_repeat(F.lit(0).cast("float"), length - F.size(values)), values
    )


def _stack_histories(histories: pd.Series) -> np.ndarray:
    return np.concatenate(histories.to_list()).reshape(
        len(histories), -1, _NUM_FEATURES
    )
