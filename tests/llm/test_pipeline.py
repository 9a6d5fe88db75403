"""Test the corpus pipeline on a dataset seeded with known cases. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.llm.workspace import materialize_result, workspace
from quotemill.sources.files import Location
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    preserves_extra_columns,
    generate_text,
)
from tests.llm.test_toxicity import generate_post

INPUT_SCHEMA = "doc_id long, text string, source string"
PASSAGE = generate_text(1001, 100)
ITEM = generate_text(1002, 15)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    texts = [generate_post(n, toxic=n < 20) for n in range(100)]
    texts += [
        texts[50],
        f"{generate_post(101, False)}<{PASSAGE}",
        f"{generate_post(102, False)}>{PASSAGE}",
    ]
    texts += [PASSAGE, f"{generate_post(104, False)} {ITEM}"]
    ids = list(range(len(texts)))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": ["web"] * len(ids),
            "n_chars": list(map(len, texts)),
        },
        "labels": {"doc_id": ids[5:100], "toxic": [int(n < 20) for n in ids[5:100]]},
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_retains_clean_documents(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    clean_texts = {n: generate_post(n, False) for n in range(20, 100)}
    deduped_texts = {
        101: f"{generate_post(101, False)}<",
        102: f"{generate_post(102, False)}>",
    }
    assert {row.doc_id: row.text for row in rows} == clean_texts | deduped_texts
    assert all(row.n_chars == len(row.text) for row in rows)
    assert len(rows) == 82 * 1.5 and {row.epoch for row in rows} == {1, 2}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None), rows[3], (9, generate_text(5, 30_000), None)]
    docs_df = make_corpus_df(spark, rows, INPUT_SCHEMA)
    result_df = stage(spark, docs_df, data_dir)
    actual = result_df.collect()
    assert result_df.dtypes[
        : len(docs_df.dtypes)
    ] == docs_df.dtypes and preserves_extra_columns(actual)
    dropped_rows = (
        {rows[1], rows[2]} if stage is corpus_pipeline.near_duplicates else set()
    )
    assert {row[:3] for row in actual} == set(rows) - dropped_rows
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []


def test_passage_dedup_keeps_first_occurrence_below_byte_threshold(spark, data_dir):
    passage = generate_text(1003, 55)
    assert len(passage) < 400
    texts = [
        f"first\n{passage}",
        f"zwölf\n\nlines\t{passage} stay  apart\n",
        passage,
        "a\n b",
    ]
    rows = [(n, text, len(text)) for n, text in enumerate(texts)]
    docs_df = make_corpus_df(spark, rows, "doc_id long, text string, n_chars int")
    actual = corpus_pipeline.repeated_passages(spark, docs_df, data_dir).collect()
    deduped_text = "zwölf\n\nlines\tstay  apart\n"
    assert sorted(row[:3] for row in actual) == [
        rows[0],
        (1, deduped_text, len(deduped_text)),
        rows[3],
    ]


def test_passage_dedup_avoids_broadcast_joins(spark, data_dir, monkeypatch, capsys):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        writer._df.explain()
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    docs_df = make_corpus_df(spark, [(1, f"one<{PASSAGE}"), (2, f"two>{PASSAGE}")])
    deduped_df = materialize_result(
        corpus_pipeline.repeated_passages(spark, docs_df, data_dir), "cut"
    )
    assert sorted(row[:2] for row in deduped_df.collect()) == [(1, "one<"), (2, "two>")]
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and plans.count("BroadcastExchange") == 0


def test_passage_dedup_uses_one_python_worker_per_task(spark, data_dir, capsys):
    docs_df = make_corpus_df(spark, [(1, "short text")])
    corpus_pipeline.repeated_passages(spark, docs_df, data_dir).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_limits_arrow_batch_size_for_long_texts(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    original_conf = spark.conf.getAll
    text_col = F.rpad(F.col("id").cast("string"), 100_000, "x")
    sizes_df = materialize_result(
        spark.range(300, numPartitions=1).select(batch_bytes(text_col).alias("n")),
        "sizes",
    )
    assert sizes_df.count() == 300 and sizes_df.agg(F.max("n")).first()[0] < 9_000_000
    assert spark.conf.getAll == original_conf


def test_workspace_cleans_up_only_its_intermediate_tables(spark):
    with workspace(spark, "steps") as materialize:
        intermediate_df = materialize(spark.range(3))
        result_df = materialize_result(intermediate_df, "result")
        files = intermediate_df.inputFiles()
    assert files and not any(Location(spark, file).exists() for file in files)
    assert result_df.count() == 3
