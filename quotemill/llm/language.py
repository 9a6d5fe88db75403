"""Identify a text's language by finding the per-language dictionary that compresses it best."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import struct_udf
from quotemill.llm.corpus import text_bytes, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_EXCERPT_CHARACTERS = 256
# Compress in chunks; otherwise a long text would act as its own dictionary.
_PIECE_BYTES = 4096
_LETTER = regex.compile(r"\p{L}")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content Zstandard dictionary per language, ordered from most to least common."""

    dictionaries: dict[str, bytes]

    def encoded_sizes(self, text: str) -> list[int]:
        """Return the compressed size in bytes of the full normalised text for each dictionary."""
        body = _normalise_text(text)
        chunks = [body[i : i + _PIECE_BYTES] for i in range(0, len(body), _PIECE_BYTES)]
        return [
            sum(len(encoder.compress(chunk)) for chunk in chunks)
            for encoder in self._encoders
        ]

    def __reduce__(self) -> tuple:
        """Pickle only the dictionaries; each task builds its own encoders."""
        return LanguageModel, (self.dictionaries,)

    @cached_property
    def _encoders(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_DFAST,
            window_log=20,
            hash_log=16,
            chain_log=16,
            search_log=1,
            min_match=4,
        )
        encoders = []
        for content in self.dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            encoders.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return encoders


def fit_languages(
    labelled_docs: DataFrame, sample_size: int = 1024, dictionary_bytes: int = 128 << 10
) -> LanguageModel:
    """Build a compression dictionary per language from the ``lang`` and ``text`` columns.

    Each dictionary holds up to ``dictionary_bytes`` of excerpts from up to ``sample_size`` texts.
    Texts and excerpts are sampled by content hash, so duplicates are included only once. Rows with
    a null language or no letters are ignored. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    texts = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER.pattern)
    )
    texts = texts.select("lang", "text", F.xxhash64("text").alias("lot"))
    buckets = texts.groupBy("lang", F.pmod("lot", F.lit(sample_size))).agg(
        F.min("lot").alias("lot"), F.count("*").alias("texts")
    )
    languages = (
        buckets.groupBy("lang")
        .agg(F.sum("texts").alias("texts"), F.collect_list("lot").alias("lots"))
        .orderBy(F.desc("texts"), "lang")
    )
    sample_table = languages.limit(MAX_LANGUAGES + 1).toArrow()
    if len(sample_table) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not len(sample_table):
        return LanguageModel({})

    sampled_hashes = labelled_docs.sparkSession.createDataFrame(sample_table)
    sampled_hashes = sampled_hashes.select("lang", F.explode("lots").alias("lot"))
    excerpts = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_EXCERPT_CHARACTERS}}}"), 0
    )
    hash_order_window = Window.partitionBy("lang").orderBy(
        F.xxhash64("excerpt"), "excerpt"
    )
    contents = (
        texts.join(F.broadcast(sampled_hashes), ["lang", "lot"], "left_semi")
        .select("lang", F.explode(excerpts).alias("excerpt"))
        .distinct()
        .withColumn("end", F.sum(F.octet_length("excerpt")).over(hash_order_window))
        .filter(F.col("end") - F.octet_length("excerpt") < dictionary_bytes)
        .groupBy("lang")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("end", "excerpt")))["excerpt"], ""
            )
        )
    )
    content_by_lang = dict(contents.collect())
    langs = sample_table["lang"].to_pylist()
    return LanguageModel(
        {
            lang: _normalise_text(content_by_lang[lang])[:dictionary_bytes]
            for lang in langs
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add ``best_guess``, ``margin``, ``score`` and ``language`` to every row.

    ``best_guess`` is the language with the smallest compressed size; ties go to the more common
    language. ``margin`` is its relative size reduction over the second best. ``score`` is a
    confidence from 0 to 1, computed against all other languages. ``language`` is ``best_guess``, or
    ``und`` if the margin is below ``min_margin``. Null texts, texts with no letters, and all texts
    when the model is empty get ``und`` with a margin and score of 0.
    """
    langs = list(model.dictionaries)

    def classify(body: bytes) -> tuple:
        text = body.decode(errors="replace")
        if not langs or not _LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0, UNDETERMINED
        sizes = model.encoded_sizes(text)
        min_size, *other_sizes = sorted(sizes)
        prediction = langs[sizes.index(min_size)]
        margin = 1 - min_size / other_sizes[0] if other_sizes else 1.0
        # Random variation in compressed size scales with the square root of the length.
        temperature = max(1.0, math.sqrt(min_size) / 4)
        score = 1 / sum(math.exp((min_size - size) / temperature) for size in sizes)
        return (
            prediction,
            margin,
            score,
            prediction if margin >= min_margin else UNDETERMINED,
        )

    schema = "best_guess string, margin double, score double, language string"
    return with_struct_fields(docs, struct_udf(classify, schema)(text_bytes()))


def _normalise_text(text: str) -> bytes:
    """Lower-case the text and replace each run of ASCII non-letters with a single space.

    Case, digits and ASCII punctuation carry little language signal but break up dictionary matches.
    """
    return b" %b " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    )
