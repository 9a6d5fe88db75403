from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.models import anomalies, direction, price_paths, queries, segments
from quotemill.models.lstm import Lstm
from quotemill.sources.dataset import read_table
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    candle,
    make_df,
    reading,
    run_sql,
    snapshot,
    values,
    write_data_set,
)

DIRECTION_EXAMPLES_SQL = """
    WITH closes AS (
      SELECT coin_id, snapshot_time::DATE AS day,
             last(price ORDER BY snapshot_time, source) AS close
      FROM processed_market GROUP BY ALL HAVING close > 0)
    SELECT c.coin_id, c.day, n.close > c.close AS rose, sign(c.close - p.close) AS moved
    FROM closes c JOIN closes p ON (p.coin_id, p.day + 1) = (c.coin_id, c.day)
                  JOIN closes n ON (n.coin_id, n.day - 1) = (c.coin_id, c.day)
    ORDER BY ALL
"""
COIN_FEATURES_SQL = """
    SELECT * FROM (
      SELECT coin_id, ln(avg(market_cap) FILTER (market_cap > 0)) AS log_cap,
             ln(avg(volume) FILTER (volume > 0)) AS log_volume,
             ln(1 + avg(abs(price_change_24h))) AS log_move
      FROM processed_market GROUP BY coin_id)
    WHERE COLUMNS(*) IS NOT NULL
"""


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def market(spark, data_dir):
    return read_table(spark, data_dir, schemas.PROCESSED_MARKET)


def test_direction_model_beats_last_move_baseline_on_test_set(spark, data_dir):
    columns, rows = run_sql(DIRECTION_EXAMPLES_SQL, data_dir)
    examples_pdf = pd.DataFrame(rows, columns=columns)
    is_test = examples_pdf.day >= queries.TEST_FROM
    test_pdf = examples_pdf[is_test]
    baseline = test_pdf.moved.map(examples_pdf[~is_test].groupby("moved").rose.mean())

    predictions = values(queries.price_direction_model(spark, data_dir))
    assert [row[:3] for row in predictions] == list(
        zip(test_pdf.coin_id, test_pdf.day, test_pdf.rose)
    )
    probabilities = np.array([row[3] for row in predictions])
    assert ((0 < probabilities) & (probabilities < 1)).all()
    assert np.mean((probabilities - test_pdf.rose) ** 2) < np.mean(
        (baseline - test_pdf.rose) ** 2
    )


def test_direction_model_has_no_lookahead_bias(market):
    cutoff = queries.TEST_FROM + timedelta(days=5)
    masked_price = F.when(F.to_date("snapshot_time") > cutoff, 1).otherwise(
        F.col("price")
    )

    def get_predictions(df):
        backtest_df = direction.backtest(df, queries.TEST_FROM)
        return values(backtest_df.where(F.col("snapshot_date") <= cutoff).drop("rose"))

    assert get_predictions(market) == get_predictions(
        market.withColumn("price", masked_price).repartition(3)
    )


def test_clusters_converge_with_lower_inertia_than_market_cap_quintiles(
    market, data_dir
):
    cluster_rows = values(segments.cluster_coins(market))
    assert_same_rows(
        [row[:4] for row in cluster_rows], run_sql(COIN_FEATURES_SQL, data_dir)[1]
    )

    points, labels = np.array([row[1:4] for row in cluster_rows]), np.array(
        [row[4] for row in cluster_rows]
    )
    points /= points.std(axis=0)

    def evaluate_clusters(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return (
            squared_distances.argmin(axis=1),
            np.choose(labels, squared_distances.T).sum(),
        )

    nearest_labels, inertia = evaluate_clusters(labels)
    assert set(labels) == set(range(5))
    assert (nearest_labels == labels).mean() >= 1 - segments.CONVERGENCE_TOLERANCE
    assert (
        inertia
        < evaluate_clusters(points[:, 0].argsort().argsort() * 5 // len(points))[1]
    )
    assert values(segments.cluster_coins(market.repartition(5))) == cluster_rows


@pytest.mark.parametrize(
    "volumes, used", [([1] * 60 + [2, 30, 400, 5000], 5), ([1, 1, 9], 2), ([1], 1)]
)
def test_clustering_handles_mostly_identical_coins(spark, volumes, used):
    rows = [
        snapshot(coin_id=f"{n:02}", volume=volume) for n, volume in enumerate(volumes)
    ]
    clusters_df = segments.cluster_coins(make_df(spark, schemas.PROCESSED_MARKET, rows))
    assert set(values(clusters_df, "segment")) == set(range(used))


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Lstm(inputs=3, hidden=4, outputs=2)
    weights = rng.normal(0, 0.5, len(network.initial_weights()))
    inputs = rng.normal(size=(5, 6, 3))
    targets = rng.normal(size=(5, 2))
    targets[0, 1] = np.nan

    def loss(weights):
        return (
            np.nansum((network.predict(weights, inputs) - targets) ** 2)
            / 2
            / len(inputs)
        )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(weights, inputs, targets) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_price_forecast_learns_from_candle_and_sentiment_features(spark):
    # Synthetic returns depend on the candle return lagged one day and sentiment lagged two days.
    rng = np.random.default_rng(0)
    num_coins, num_days = 100, 100
    candle_returns = rng.normal(0, 0.002, (num_coins, num_days))
    sentiment = rng.integers(0, 101, num_days)
    returns = (
        15 * np.roll(candle_returns, 1, axis=1) + (np.roll(sentiment, 2) - 50) / 1000
    )
    closes = 100 * np.exp(returns.cumsum(axis=1))
    coin_days = [
        (str(coin), ago(days=num_days - day), (coin, day))
        for coin, day in np.ndindex(num_coins, num_days)
    ]
    tables = {
        schemas.PROCESSED_MARKET: [
            snapshot(coin_id=coin, snapshot_time=ts, price=f"{closes[index]:.8f}")
            for coin, ts, index in coin_days
        ],
        schemas.PROCESSED_CANDLES: [
            candle(
                symbol=coin,
                timestamp=ts,
                close=f"{100 * np.exp(candle_returns[index]):.8f}",
            )
            for coin, ts, index in coin_days
        ],
        schemas.PROCESSED_SENTIMENT: [
            reading(timestamp=ago(days=num_days - day), index_value=sentiment[day])
            for day in range(num_days)
        ],
        schemas.TRACKED_ASSETS: [
            {"coin_id": coin, "pair_symbol": coin} for coin in range(num_coins)
        ],
    }
    examples_df = price_paths.build_sequences(
        *[make_df(spark, *table) for table in tables.items()]
    )
    model = price_paths.train(examples_df, price_paths.Hyperparameters(shard_rows=4000))
    assert model.test_error < 0.7 * model.no_change_error


def test_price_forecast_beats_baselines_on_test_set(spark, data_dir, market):
    specs = (*schemas.PROCESSED_TABLES, schemas.TRACKED_ASSETS)
    examples_df = price_paths.build_sequences(
        *[read_table(spark, data_dir, spec) for spec in specs]
    )
    model = price_paths.train(examples_df)

    labeled_pdf = examples_df.where("targets[0] IS NOT NULL").toArrow().to_pandas()
    inputs = np.stack(labeled_pdf.history)
    targets = np.stack(labeled_pdf.targets)
    age_days = (labeled_pdf.snapshot_date.max() - labeled_pdf.snapshot_date).map(
        lambda delta: delta.days
    )
    coefficients = np.linalg.lstsq(
        inputs[age_days >= 17], np.nan_to_num(targets[age_days >= 17])
    )[0]
    linear_error = np.nanmean(
        (inputs[age_days < 14] @ coefficients - targets[age_days < 14]) ** 2
    )
    assert model.no_change_error == pytest.approx(
        np.nanmean(targets[age_days < 14] ** 2), rel=1e-4
    )
    assert model.test_error < min(linear_error, model.no_change_error)

    forecast_pdf = price_paths.forecast(
        model, examples_df.where("is_latest"), NOW
    ).toPandas()
    assert (
        len(forecast_pdf)
        == 3 * market.where("price > 0").select("coin_id").distinct().count()
    )
    assert (
        (forecast_pdf.forecast_close / forecast_pdf.last_close.astype(float))
        .between(0.5, 2)
        .all()
    )


@pytest.mark.parametrize("size, model", [("sf0.001", "no_change"), ("sf0.01", "lstm")])
def test_price_forecast_uses_lstm_only_with_enough_training_data(
    spark, data_root, size, model
):
    # The smallest dataset has only a few hundred examples, so every epoch worsens held-out error.
    forecast_pdf = queries.price_forecast_lstm(spark, str(data_root / size)).toPandas()
    uses_lstm = model == "lstm"
    assert set(forecast_pdf.model) == {model}
    assert set(
        forecast_pdf.forecast_close != forecast_pdf.last_close.astype(float)
    ) == {uses_lstm}
    assert set(forecast_pdf.test_error_ratio < 1) == {uses_lstm}


def test_price_forecast_flags_fallback_model_and_stale_input(spark, tmp_path):
    rows = [
        snapshot(snapshot_time=ago(days=days), price=100 + days) for days in range(5)
    ]
    rows.append(snapshot(coin_id="silent", snapshot_time=ago(days=1)))
    data_dir = write_data_set(tmp_path, {schemas.PROCESSED_MARKET: rows})
    forecast_df = queries.price_forecast_lstm(spark, data_dir)
    assert set(
        values(forecast_df, "coin_id", "forecast_close", "model", "is_stale")
    ) == {
        ("bitcoin", 100, "no_change", False),
        ("silent", 100, "no_change", True),
    }


def test_classifies_injected_anomalies(spark, small_chunks):
    rng = np.random.default_rng(0)
    true_prices = 100 * np.exp(np.cumsum(rng.normal(0, 0.005, 300)))
    true_prices[200:] *= 1.8
    rows = [
        snapshot(
            snapshot_time=ago(hours=299 - hour),
            price=f"{price:.8f}",
            market_cap=f"{price * 10:.2f}",
            volume=f"{rng.uniform(900, 1100):.2f}",
        )
        for hour, price in enumerate(true_prices)
    ]
    # Inject synthetic faulty quotes and a volume spike.
    rows[50].update(price=1000, market_cap=None)
    rows[90].update(price=0)
    rows[120].update(volume=9000)
    rows[299].update(price=18)

    scored_df = anomalies.score_snapshots(
        make_df(spark, schemas.PROCESSED_MARKET, rows)
    )
    verdicts = [verdict for _, verdict in values(scored_df, "snapshot_time", "verdict")]
    assert {
        hour: verdict for hour, verdict in enumerate(verdicts) if verdict != "normal"
    } == {
        50: "faulty_quote",
        90: "faulty_quote",
        120: "volume_spike",
        200: "price_spike",
        299: "faulty_quote",
    }


def test_detects_early_faulty_quotes_and_stops_alerting_on_sustained_volume_shift(
    spark,
):
    def make_series(coin, overrides):
        return [
            snapshot(
                coin_id=coin,
                snapshot_time=ago(hours=99 - hour),
                **overrides.get(hour, {}),
            )
            for hour in range(100)
        ]

    # Inject synthetic faulty quotes and a level shift in volume.
    rows = make_series("first", {0: {"price": 1000}}) + make_series(
        "second", {1: {"price": 1000}}
    )
    rows += make_series("shifted", dict.fromkeys(range(70, 100), {"volume": 50}))
    scored_df = anomalies.score_snapshots(
        make_df(spark, schemas.PROCESSED_MARKET, rows)
    )
    assert values(
        scored_df.where("verdict != 'normal'"), "coin_id", "snapshot_time", "verdict"
    ) == [
        ("first", ago(hours=99), "faulty_quote"),
        ("second", ago(hours=98), "faulty_quote"),
        ("shifted", ago(hours=29), "volume_spike"),
        ("shifted", ago(hours=28), "volume_spike"),
    ]


def test_detects_faulty_quotes_without_market_cap(market):
    # Ground truth: a quote is faulty if it is far from the price implied by its market cap.
    implied_price = F.col("market_cap").cast("double") / F.col("circulating_supply")
    labels_df = market.where(
        "price > 0 AND market_cap > 1000 AND circulating_supply > 0"
    ).select(
        *schemas.MARKET_KEY,
        (F.abs(F.log(F.col("price") / implied_price)) > 1).alias("is_faulty"),
    )
    scored_df = anomalies.score_snapshots(market.withColumn("market_cap", F.lit(None)))
    labeled_pdf = scored_df.join(labels_df, list(schemas.MARKET_KEY)).toPandas()
    is_flagged = labeled_pdf.verdict == "faulty_quote"
    assert is_flagged[labeled_pdf.is_faulty].mean() > 0.95
    assert labeled_pdf.is_faulty[is_flagged].mean() > 0.9


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.price_direction_model, "p_rise"),
        (queries.coin_segments, "segment"),
        (queries.price_forecast_lstm, "forecast_close"),
        (queries.snapshot_anomaly_model, "verdict"),
    ],
)
def test_models_return_non_null_predictions_on_edge_case_data(
    spark, tmp_path, query, column
):
    predictions = query(
        spark, write_data_set(tmp_path, generate_edge_case_tables(seed=3))
    ).toPandas()[column]
    assert len(predictions) and predictions.notna().all()
