"""Recognise licences by the Dice coefficient of word bigrams, with built-in functions only."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import prepare_for_skew_join, text_key
from quotemill.llm.licence_templates import CONTAINED_IN, TEMPLATES

# What separates paragraphs, lines and sentences.
_PASSAGE_DELIMITERS = (r"\n\s*\n", r"\n", r"[.!?]\s+|\n\s*\n", r"[.!?]\s+|\n")


def scan_licences(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """One row per document: ``doc_id``, its best ``licence`` and ``dice``, and all ``matches``.

    The whole text and each paragraph, line and sentence is lower-cased, stripped of punctuation and
    compared with the ``templates`` whose size allows a coefficient of ``min_dice``. A passage
    counts for its closest template only. ``matches`` has each licence found, its best coefficient
    and that passage, best first. Ties go to the longer passage, and then by the licence's name.

    Without a match, as for a null or empty text, ``licence`` and ``dice`` are null and ``matches``
    is empty. Repeated rows each get their result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    known = [
        (licence, bigrams)
        for licence, wordings in templates.items()
        for wording in wordings
        if (bigrams := _template_bigrams(wording))
    ]
    if not known:
        raise ValueError("at least one template needs two words or more")

    necessary = _select_prefilter_bigrams([bigrams for _, bigrams in known], min_dice)

    def mentions_a_licence(text: Column) -> Column:
        return F.exists(_bigrams(text), lambda bigram: bigram.isin(necessary))

    text = F.col("text")
    cuts = F.concat(
        F.array(text), *(F.split(text, pattern) for pattern in _PASSAGE_DELIMITERS)
    )
    passages = (
        docs.filter(mentions_a_licence(text))
        .select(text_key().alias("key"), F.array_distinct(cuts).alias("cuts"))
        .select("key", F.explode("cuts").alias("passage"))
        .filter(mentions_a_licence(F.col("passage")))
    )
    merit = F.struct(
        "loss", (-F.length("passage")).alias("shortness"), "licence", "passage"
    )
    matches = (
        _match_templates(passages, known, min_dice)
        .groupBy("key", "licence")
        .agg(F.min(merit).alias("best"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("best")).alias("ranked"))
    )
    listed = F.transform(
        F.filter("ranked", _is_not_subsumed),
        lambda match: F.struct(
            match["licence"].alias("licence"),
            (-match["loss"]).alias("dice"),
            match["passage"].alias("passage"),
        ),
    )
    return (
        docs.select("doc_id", text_key().alias("key"))
        .join(prepare_for_skew_join(matches), "key", "left")
        .select("doc_id", F.coalesce(listed, F.array()).alias("matches"))
        .withColumn("best", F.get("matches", 0))
        .select("doc_id", "best.licence", "best.dice", "matches")
    )


def _is_not_subsumed(match: Column) -> Column:
    wider = F.create_map(
        *(F.lit(name) for pair in CONTAINED_IN.items() for name in pair)
    )
    return ~F.array_contains(
        F.col("ranked.licence"), wider[match["licence"]]
    ).eqNullSafe(True)


def _match_templates(
    passages: DataFrame, known: list[tuple[str, list[str]]], min_dice: float
) -> DataFrame:
    """The passages that match a template, with its ``licence`` and negated Dice as ``loss``."""
    listing = json.dumps([{"licence": licence, "own": own} for licence, own in known])
    templates = F.from_json(
        F.lit(listing), "array<struct<licence: string, own: array<string>>>"
    )
    size = F.size("bigrams")

    def is_near_in_size(template: Column) -> Column:
        other = F.size(template["own"])
        return 2 * F.least(size, other) / (size + other) >= min_dice

    def compared(template: Column) -> Column:
        shared = F.size(F.array_intersect("bigrams", template["own"]))
        dice = 2 * shared / (size + F.size(template["own"]))
        return F.struct((-dice).alias("loss"), template["licence"].alias("licence"))

    bigrams = F.array_distinct(_bigrams(F.col("passage")))
    closest = F.array_min(F.transform(F.filter(templates, is_near_in_size), compared))
    # Exploding a one-element array computes a value once, where a projection would be inlined.
    return (
        passages.withColumn("bigrams", F.explode(F.array(bigrams)))
        .select("key", "passage", F.inline(F.array(closest)))
        .filter(-F.col("loss") >= min_dice)
    )


def _bigrams(text: Column) -> Column:
    def pairs_of(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)),
            lambda word, at: F.concat_ws(" ", words[at], word),
        )

    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)
    # As the argument of a lambda, the words are found once and not at every mention.
    return F.transform(F.array(words), pairs_of)[0]


def _template_bigrams(wording: str) -> list[str]:
    words = re.findall(r"[^\W_]+", wording.lower().replace("licenc", "licens"))
    return sorted({f"{first} {second}" for first, second in zip(words, words[1:])})


def _select_prefilter_bigrams(templates: list[list[str]], min_dice: float) -> list[str]:
    """Bigrams of which any matching passage holds at least one; long ones, since those are rare.

    A match may lack only so many of a template's bigrams, and one more than that is chosen.
    """
    chosen = set()
    for bigrams in templates:
        spare = len(bigrams) - math.ceil(
            len(bigrams) * min_dice / (2 - min_dice) - 1e-9
        )
        chosen.update(sorted(bigrams, key=len, reverse=True)[: spare + 1])
    return sorted(chosen)
