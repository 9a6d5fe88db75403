import random

import pytest

from quotemill.llm.licence_templates import TEMPLATES
from quotemill.llm.licences import scan_licences
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_text


def run_licence_scan(spark, texts, **options):
    rows = scan_licences(
        make_corpus_df(spark, list(enumerate(texts))), **options
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def extract_bigrams(text):
    words = text.split()
    return set(zip(words, words[1:]))


def test_detects_every_template_embedded_in_document(spark):
    variants = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    texts = [
        f"{generate_text(1, 300)}\n\n{text.upper()}\n\n{generate_text(2, 40)}"
        for _, text in variants
    ]
    for (name, _), row in zip(variants, run_licence_scan(spark, texts), strict=True):
        assert (row.licence, row.dice) == (name, 1.0)


def test_distinguishes_spdx_tags_and_restrictive_variants(spark):
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main();": "GPL-2.0",
        "# SPDX-License-Identifier: MIT\nimport os": "MIT",
        "# SPDX-License-Identifier: Zlib": None,
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    }
    assert [row.licence for row in run_licence_scan(spark, expected)] == list(
        expected.values()
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(1)
    templates = {f"L{n}": [generate_text(n, 4 + 5 * n, 120)] for n in range(6)}
    texts = [
        " ".join(word for word in text.split() if rng.random() > 0.1)
        + " more" * rng.randrange(3)
        for (text,) in list(templates.values()) * 20
    ]
    for text, row in zip(
        texts, run_licence_scan(spark, texts, templates=templates, min_dice=min_dice)
    ):
        bigrams = extract_bigrams(text)
        neg_dice, name = min(
            (
                -2
                * len(bigrams & extract_bigrams(template))
                / (len(bigrams) + len(extract_bigrams(template))),
                name,
            )
            for name, (template,) in templates.items()
        )
        assert (row.licence, row.dice) == (
            (name, -neg_dice) if -neg_dice >= min_dice else (None, None)
        )


def test_lists_all_licences_in_long_text_by_descending_score(spark):
    text = f"{generate_text(1, 100_000)}. Now released under the MIT licence! All rights reserved. The end."
    (row,) = run_licence_scan(spark, [text])
    assert list(map(tuple, row.matches)) == [
        ("LicenseRef-All-Rights-Reserved", 1.0, "All rights reserved"),
        ("MIT", 8 / 9, "Now released under the MIT licence"),
    ]


def test_handles_edge_case_rows(spark):
    notice = "Licensed under CC BY-NC 4.0."
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "license", "rights reserved all"]),
        *[(None, notice)] * 2,
    ]
    result = scan_licences(make_corpus_df(spark, rows)).collect()
    assert [row.licence for row in result if row.doc_id is None] == ["CC-BY-NC-4.0"] * 2
    assert [row[1:] for row in result if row.doc_id is not None] == [
        (None, None, [])
    ] * 9
    assert run_licence_scan(spark, []) == []
