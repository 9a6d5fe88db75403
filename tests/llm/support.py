"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "body",
    "finding",
    "new_fields",
    "identity",
    "place",
    "document",
    "lot",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "two words",
    "\x00\x00",
    "ÄÖ 字字 🙂\x0b\x0cZ",
]


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_corpus_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def preserves_extra_columns(rows):
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def find_true_runs(flags):
    """Return the half-open ``(start, end)`` range of each maximal run of true flags."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(flags) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))
