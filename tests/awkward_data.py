"""A synthetic dataset full of edge cases that are rare in real data.

The data is skewed: one coin has over a third of the snapshots. Values come from short lists, so
ties are common, and timestamps fall on, just before and just after boundaries that affect results.
"""

import json
import random
from datetime import timedelta

from quotemill import schemas
from tests.support import (
    NOW,
    ONE_MICROSECOND,
    ago,
    make_api_call,
    candle,
    reading,
    make_response,
    snapshot,
    make_stage_entry,
)

COINS = ["bitcoin", "ethereum", "", " padded ", "Bitcoin", "～", "\U0001fa99", "peg"]
COINS += [f"coin-{number}" for number in range(20)]
PAIRS = ["BTCUSDT", "ETHUSDT", "btcusdt", ""]
SOURCES = ["coingecko", "binance", "Zeta"]
VALID_NUMBERS = [
    "0",
    "-0",
    "5",
    " 5.5 ",
    "1e2",
    "+7",
    ".5",
    "62.5",
    "0.000000005",
    "0.005",
    "100",
]
INVALID_NUMBERS = [
    None,
    "",
    "abc",
    "NaN",
    "Infinity",
    "1,234.50",
    "-1",
    "-1e-12",
    "4.2e+19",
    "1e40",
]
INVALID_NUMBERS += ["100.4", "-50.01", "999999.99995", "1d", "1e999"]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    return {
        schemas.PROCESSED_MARKET: _deduplicate(
            _random_snapshots(rng), schemas.MARKET_KEY
        ),
        schemas.RAW_MARKET: [_random_raw_snapshot(rng) for _ in range(200)],
        schemas.PROCESSED_CANDLES: _deduplicate(
            [_random_candle(rng) for _ in range(600)], schemas.CANDLE_KEY
        ),
        schemas.PROCESSED_SENTIMENT: _deduplicate(
            _random_readings(rng), schemas.SENTIMENT_KEY
        ),
        schemas.RUN_LOG: [_random_stage_entry(rng) for _ in range(300)] * 2,
        schemas.REQUEST_LOG: [_random_call(rng) for _ in range(400)],
        schemas.TRACKED_ASSETS: [
            {"coin_id": coin, "pair_symbol": rng.choice([*PAIRS[:2], None])}
            for coin in COINS[:9] * 2
        ],
        schemas.MARKET_BATCH: [_random_incoming_snapshot(rng) for _ in range(300)],
        schemas.CANDLE_BATCH: [_random_incoming_candle(rng) for _ in range(300)],
        schemas.SENTIMENT_BATCH: [_random_incoming_reading(rng) for _ in range(200)],
        schemas.API_RESPONSES: [_random_response(rng) for _ in range(150)] * 2,
    }


def _deduplicate(rows, key_cols):
    return list({tuple(row[name] for name in key_cols): row for row in rows}.values())


def _random_timestamp(rng, hours):
    """Return a half-hour boundary within the last ``hours``, offset by at most one microsecond."""
    return (
        ago(minutes=30 * rng.randrange(1, 2 * hours))
        + rng.choice([0, 0, -1, 1]) * ONE_MICROSECOND
    )


def _boundary_timestamps(*day_offsets):
    return [
        ago(days=days) - micros * ONE_MICROSECOND
        for days in day_offsets
        for micros in (0, 1)
    ]


def _maybe_corrupt(rng, value, corrupt_value=None):
    return corrupt_value if rng.random() < 0.06 else value


def _random_number(rng):
    return _maybe_corrupt(rng, rng.choice(VALID_NUMBERS), rng.choice(INVALID_NUMBERS))


def _random_snapshot(rng, coin, timestamp, price):
    return snapshot(
        coin_id=coin,
        symbol=_maybe_corrupt(rng, "SYM", rng.choice(["sym", "", "\U0001fa99", "～"])),
        name=_maybe_corrupt(rng, "Name"),
        price=price,
        market_cap=rng.choice([None, 0, 500, 500, "123449996.01", 10**20]),
        volume=rng.choice([None, 0, "0.01", "7.77", "1000.03", 10**12]),
        price_change_24h=rng.choice(
            [None, 0, 5, 5, 5, -5, 50, "-50.0001", 75, "-0.0001"]
        ),
        snapshot_time=timestamp,
        source=rng.choice(SOURCES),
        processed_time=min(NOW, timestamp + timedelta(hours=rng.choice([0, 0, 30]))),
    )


def _random_snapshots(rng):
    base_prices = [rng.uniform(50, 150) for _ in range(400)]

    def random_price(coin, timestamp):
        price = base_prices[(NOW.date() - timestamp.date()).days] * rng.uniform(
            1, 1 + COINS.index(coin) / 9
        )
        return 1 if coin == "peg" else _maybe_corrupt(rng, f"{price:.8f}", 0)

    quotes = [("bitcoin", _random_timestamp(rng, 24 * 20)) for _ in range(900)]
    quotes += [(coin, ago(days=day)) for coin in COINS[:12] for day in range(60)]
    quotes += [(rng.choice(COINS), _random_timestamp(rng, 60)) for _ in range(400)]
    quotes += [
        (coin, timestamp)
        for coin in COINS[:3]
        for timestamp in _boundary_timestamps(60, 61, 90, 365)
    ]
    return [
        _random_snapshot(rng, *quote, random_price(*quote))
        for quote in quotes
        if _maybe_corrupt(rng, True)
    ]


def _random_raw_snapshot(rng):
    row = _random_snapshot(
        rng,
        rng.choice(COINS[:9]),
        _random_timestamp(rng, 24),
        rng.choice([None, 0, 1, 2, 2]),
    )
    return {
        **row,
        "volume": _maybe_corrupt(rng, 5, -5),
        "created_at": _random_timestamp(rng, 2),
    }


def _random_candle(rng):
    return candle(
        symbol=rng.choice(PAIRS + PAIRS[:1] * 4),
        close=rng.choice([0, 95, 105, 105, "100.00000001"]),
        volume=rng.choice([0, "0.0001", 12]),
        timestamp=_random_timestamp(rng, 72),
        source=rng.choice(SOURCES),
        processed_time=_random_timestamp(rng, 2),
    )


def _random_readings(rng):
    timestamps = [
        _random_timestamp(rng, 24 * 70) for _ in range(150)
    ] + _boundary_timestamps(90)
    index_values = [0, 25, 26, 45, 46, 55, 56, 75, 76, 100]
    return [
        reading(index_value=rng.choice(index_values), timestamp=timestamp)
        for timestamp in timestamps
    ]


def _random_stage_entry(rng):
    return make_stage_entry(
        run_id=rng.choice(["busy", f"run-{rng.randrange(60)}"]),
        stage=rng.choice(["load_raw", "load_processed", "full_pipeline"]),
        status=rng.choice(["success", "success", "success", "failed", "skipped"]),
        rows_processed=rng.randrange(9),
        execution_time=rng.choice([None, "0.005", "1.0049", "2"]),
        error_message=rng.choice([None, "", "two\nlines"]),
        run_time=_maybe_corrupt(
            rng,
            _random_timestamp(rng, 30),
            rng.choice(_boundary_timestamps(7, 30, 90, 95)),
        ),
    )


def _random_call(rng):
    return make_api_call(
        api_name=rng.choice(["fear_greed", "binance_klines"]),
        status=rng.choice(["success", "failed", "failed"]),
        duration=rng.choice([None, "0.0005", "0.1234", "30"]),
        timestamp=_maybe_corrupt(
            rng, _random_timestamp(rng, 24), rng.choice(_boundary_timestamps(7, 90, 95))
        ),
    )


def _random_incoming_snapshot(rng):
    timestamp = _random_timestamp(rng, 2)
    timestamp_strings = [
        str(timestamp),
        f"{timestamp.isoformat()}Z",
        f"{timestamp + timedelta(minutes=330)}+05:30",
    ]
    return snapshot(
        **{name: _random_number(rng) for name in schemas.MARKET_MEASURES},
        coin_id=_maybe_corrupt(rng, rng.choice(COINS[:5])),
        symbol=_maybe_corrupt(rng, "SYM"),
        snapshot_time=_maybe_corrupt(
            rng,
            rng.choice(timestamp_strings),
            rng.choice([None, "", "2025-02-30 10:00:00"]),
        ),
        source=_maybe_corrupt(rng, "coingecko"),
        fetched_at=_random_timestamp(rng, 1),
    )


def _random_incoming_candle(rng):
    return candle(
        **{name: _random_number(rng) for name in ("open", "close", "volume")},
        low=_maybe_corrupt(rng, "0", _random_number(rng)),
        high=_maybe_corrupt(rng, "100", _random_number(rng)),
        symbol=_maybe_corrupt(rng, rng.choice(PAIRS)),
        timestamp=_maybe_corrupt(rng, _random_timestamp(rng, 5)),
        fetched_at=_random_timestamp(rng, 12),
    )


def _random_incoming_reading(rng):
    return reading(
        index_value=rng.choice(VALID_NUMBERS + INVALID_NUMBERS),
        classification=_maybe_corrupt(rng, rng.choice(["Fear", ""])),
        timestamp=_maybe_corrupt(rng, ago(days=10 * rng.randrange(40))),
        fetched_at=_random_timestamp(rng, 1),
    )


def _random_response(rng):
    def drop_random_fields(fields):
        return {
            name: value for name, value in fields.items() if _maybe_corrupt(rng, True)
        }

    def random_coin():
        identifiers = {
            "id": _maybe_corrupt(rng, rng.choice(COINS[:5])),
            "symbol": _maybe_corrupt(rng, "daß"),
        }
        amounts = {
            name: _random_number(rng) for name in ("current_price", "market_cap")
        }
        extra_fields = {
            "total_volume": _maybe_corrupt(rng, 12.5, True),
            "roi": rng.choice([None, {"x": 1}, [1]]),
        }
        return drop_random_fields(
            {
                **identifiers,
                **amounts,
                **extra_fields,
                "market_cap_rank": rng.choice([3, 3.5, None]),
            }
        )

    def random_kline():
        open_time_ms = 1751302800000 + 3600000 * rng.randrange(3)
        return _maybe_corrupt(
            rng,
            [
                open_time_ms,
                _random_number(rng),
                100,
                "0",
                _random_number(rng),
                1.5,
                "extra",
            ],
            [open_time_ms, "1"],
        )

    def random_sentiment():
        value = _maybe_corrupt(rng, rng.choice(["35", 48, "-7", "101"]), "57.5")
        timestamp = str(1751241600 - 86400 * rng.randrange(9))
        return drop_random_fields(
            {
                "value": value,
                "value_classification": _maybe_corrupt(rng, "Fear"),
                "timestamp": timestamp,
            }
        )

    def random_ticker():
        return drop_random_fields(
            {
                "symbol": _maybe_corrupt(rng, rng.choice(PAIRS)),
                "price": _random_number(rng),
            }
        )

    item_indices = range(rng.randrange(5))
    payloads = {
        "coingecko_market": [random_coin() for _ in item_indices],
        "binance_klines": [random_kline() for _ in item_indices],
        "fear_greed": {"data": [random_sentiment() for _ in item_indices]},
        "coingecko_trending": {
            "coins": [
                _maybe_corrupt(rng, drop_random_fields({"item": random_coin()}), 7)
                for _ in item_indices
            ]
        },
        "binance_ticker": [random_ticker() for _ in item_indices],
    }
    api_name = rng.choice(list(payloads))
    body = json.dumps(payloads[api_name], indent=rng.choice([None, 1]))
    malformed_bodies = [
        None,
        "",
        "null",
        "[null]",
        "[1]",
        "<html>",
        '{"code":-1}',
        body[:-1],
        body + "]",
    ]
    return make_response(
        api_name,
        rng.choice(malformed_bodies) if rng.random() < 0.25 else body,
        request_symbol=rng.choice([*PAIRS, *PAIRS[:2], None]),
        status=_maybe_corrupt(rng, "success", "failed"),
        duration=rng.choice([None, "0.25"]),
        fetched_at=_random_timestamp(rng, rng.choice([2, 60])),
    )
