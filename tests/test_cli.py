import json

from quotemill.cli import main
from quotemill.sources.database import SETTINGS_PREFIX, configured_database


def test_daily_workflow_end_to_end(spark, configure, data_root, tmp_path, capsys):
    data_dir = str(data_root / "sf0.001")
    store_args = ["--store", str(tmp_path / "store")]
    as_of_args = ["--as-of", "2025-07-01T16:30+02:00"]

    def run_cli(*argv):
        main(argv)
        return capsys.readouterr().out

    run_summary = json.loads(
        run_cli(
            "run", "--input", data_dir, "--history", data_dir, *store_args, *as_of_args
        )
    )
    assert run_summary["started_at"] == "2025-07-01 14:30:00"
    assert run_summary["loaded"]["processed_rows"]["market"] > 0

    # The stream reprocesses the same responses; the store retains its history, so no new rows load.
    run_cli("stream", "--input", data_dir, *store_args, *as_of_args)
    no_new_rows_sql = (
        "SELECT sum(rows_processed) = 0 FROM etl_run_logs WHERE run_id = 'ingest-0'"
    )
    assert "true" in run_cli("sql", no_new_rows_sql, *store_args, *as_of_args)

    assert json.loads(run_cli("compact", *store_args))["etl_run_logs"] == ["2025-07-01"]
    assert "etl_run_logs/data" in run_cli("retired", *store_args)
    run_cli("expire", "--retention-days", "0", *store_args, *as_of_args)
    assert "|8 " in run_cli(
        "sql", "SELECT count(*) FROM etl_run_logs", *store_args, *as_of_args
    )
    assert "bitcoin" in run_cli(
        "sql", "SELECT * FROM dashboard_assets", *store_args, *as_of_args
    )

    configure(
        SETTINGS_PREFIX + "url", configured_database(spark, allow_embedded=True).url
    )
    published = json.loads(
        run_cli("publish", "--since", "2025-07-01", *store_args, *as_of_args)
    )
    assert (
        published["price_history"]
        == published["coin_summary"]
        > published["market_overview"]
    )


def test_load_replay_and_watch_commands(spark, data_root, tmp_path, capsys):
    input_args = ["--input", str(data_root / "sf0.001")]
    store_args = ["--store", str(tmp_path / "store")]

    main(["load", *input_args, *store_args])
    assert json.loads(capsys.readouterr().out)["processed_rows"]["candles"] > 0
    main(["replay", *store_args])
    assert json.loads(capsys.readouterr().out) == {"recovered_rows": 0}

    main(["watch", "latest_quotes", *input_args, *store_args])
    main(["sql", "SELECT coin_id FROM latest_quotes", *store_args])
    assert "bitcoin" in capsys.readouterr().out


def test_query_command_writes_parquet_output(spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "coin_risk",
            "--input",
            str(data_root / "sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() > 0
