"""Command-line interface. Each subcommand runs one job, either scheduled or started manually."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.functions.times import as_utc, utc_now
from quotemill.named_queries import NAMED_QUERIES
from quotemill.plans import hourly, maintenance, serving
from quotemill.plans.audit import RunLog
from quotemill.plans.refresh import refresh_marts
from quotemill.session import create_session
from quotemill.sources.archive import archive_responses
from quotemill.sources.database import configured_database
from quotemill.sources.dataset import read_batches, read_table
from quotemill.sources.store import Store
from quotemill.streaming.ingest import start_landing_stream
from quotemill.streaming.live_tables import LIVE_TABLES

Arguments = argparse.Namespace


def run(spark: SparkSession, args: Arguments) -> None:
    """Load the captured responses, refresh the marts and check quality."""
    summary = hourly.hourly_run(
        spark,
        args.input,
        args.store,
        args.run_id,
        args.as_of,
        args.history,
        not args.full,
    )
    _print_json(asdict(summary))


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the three flat batches into the raw and processed layers."""
    store, as_of = _store(spark, args), _as_of(args)
    run_log = RunLog(store, args.run_id, as_of)
    _print_json(
        asdict(
            hourly.load_batches(store, read_batches(spark, args.input), run_log, as_of)
        )
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run the pipeline for each micro-batch of new response files."""
    start_landing_stream(
        spark, args.input, args.store, args.as_of, args.history, args.every, args.live
    ).awaitTermination()


def watch(spark: SparkSession, args: Arguments) -> None:
    """Update a live table as files arrive in its source table."""
    LIVE_TABLES[args.table].follow(
        args.input, _store(spark, args), args.every
    ).awaitTermination()


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the marts from the processed layer."""
    refresh_marts(_store(spark, args), _as_of(args), incremental=not args.full)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Upsert the marts into the database at spark.quotemill.jdbc.url."""
    database = configured_database(spark)
    _print_json(
        serving.publish_marts(_store(spark, args), database, _as_of(args), args.since)
    )


def replay(spark: SparkSession, args: Arguments) -> None:
    """Reprocess raw market snapshots that are missing from the processed layer."""
    recovered = maintenance.replay_raw_market(_store(spark, args), _as_of(args))
    _print_json({"recovered_rows": recovered.row_count})


def revise(spark: SparkSession, args: Arguments) -> None:
    """Merge revisions from the flat candle batch into the stored candles and list the changes."""
    batch = read_table(spark, args.input, schemas.CANDLE_BATCH)
    _write_or_show(
        maintenance.merge_candle_revisions(_store(spark, args), batch, _as_of(args)),
        args,
    )


def expire(spark: SparkSession, args: Arguments) -> None:
    """Delete audit rows older than the retention period."""
    maintenance.expire_logs(_store(spark, args), _as_of(args), args.retention_days)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files created by repeated appends."""
    tables = map(_store(spark, args).table, schemas.STORED_TABLES)
    _print_json({table.spec.name: maintenance.compact(table) for table in tables})


def absorb(spark: SparkSession, args: Arguments) -> None:
    """Import the read-only history into the store, partitioned by day."""
    for table in map(_store(spark, args).table, schemas.STORED_TABLES):
        maintenance.import_history(table)


def retired(spark: SparkSession, args: Arguments) -> None:
    """List the paths no longer referenced by any table."""
    for path in _store(spark, args).retired_paths():
        print(path)


def archive(spark: SparkSession, args: Arguments) -> None:
    """Copy the captured responses into a JSON-lines archive."""
    archive_responses(
        read_table(spark, args.input, schemas.API_RESPONSES), args.archive
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL over the store's tables, views, dashboard panels and live tables."""
    referenced_names = set(re.findall(r"\w+", args.statement.lower()))
    store, as_of = _store(spark, args), _as_of(args)
    serving.register_views(store, as_of, referenced_names)
    for name in referenced_names.intersection(LIVE_TABLES):
        LIVE_TABLES[name].read(store, as_of).createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of tables."""
    query_fn = NAMED_QUERIES[args.name]
    if "as_of" in inspect.signature(query_fn).parameters:
        query_fn = partial(query_fn, as_of=_as_of(args))
    _write_or_show(query_fn(spark, args.input), args)


_OPTIONS = {
    "--input": {
        "required": True,
        "help": "folder with each input table as <table>.parquet",
    },
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--history": {
        "help": "read-only folder of <table>.parquet that the store starts from"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the job's time in UTC (default: now)",
    },
    "--run-id": {"help": "repeat an id to log a further attempt of that run"},
    "--full": {
        "action": "store_true",
        "help": "recompute the marts even where nothing changed",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "first day to send (default: all due)",
    },
    "--every": {"help": "keep running at this interval, such as '1 hour'"},
    "--live": {"action": "store_true", "help": "let the live tables follow each load"},
    "--retention-days": {"type": int, "default": maintenance.LOG_RETENTION_DAYS},
    "--archive": {"required": True, "help": "folder of the archive"},
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "table": {"choices": list(LIVE_TABLES)},
    "statement": {"help": "one SQL statement"},
    "name": {
        "choices": sorted(NAMED_QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_STORE_OPTIONS = ("--store", "--history", "--as-of")
_COMMANDS: dict[Callable[[SparkSession, Arguments], None], tuple[str, ...]] = {
    run: ("--input", *_STORE_OPTIONS, "--run-id", "--full"),
    load: ("--input", *_STORE_OPTIONS, "--run-id"),
    stream: ("--input", *_STORE_OPTIONS, "--every", "--live"),
    watch: ("table", "--input", "--store", "--every"),
    refresh: (*_STORE_OPTIONS, "--full"),
    publish: (*_STORE_OPTIONS, "--since"),
    replay: _STORE_OPTIONS,
    revise: ("--input", *_STORE_OPTIONS, "--output"),
    expire: (*_STORE_OPTIONS, "--retention-days"),
    compact: ("--store",),
    absorb: ("--store", "--history"),
    retired: ("--store",),
    archive: ("--input", "--archive"),
    sql: ("statement", *_STORE_OPTIONS, "--output"),
    query: ("name", "--input", "--as-of", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="quotemill")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, history=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or create_session(), args)


def _store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, args.history)


def _as_of(args: Arguments) -> datetime:
    return as_utc(args.as_of or utc_now())


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _print_json(value: object) -> None:
    print(json.dumps(value, default=str))
