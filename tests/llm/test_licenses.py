"""Test the filtered similarity join against a brute-force comparison of blocks and templates."""

import random
import re
from itertools import pairwise

import pytest

from cuadre.llm.licenses import PHRASES, TEMPLATES, block_stride, scan_licenses
from cuadre.llm.queries import license_labels
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_license_matches(text, threshold):
    words = split_words(text)
    phrases = []
    notices = []
    for label, phrase in PHRASES:
        pattern = phrase.split()
        phrases += [
            (label, n)
            for n in range(len(words))
            if words[n : n + len(pattern)] == pattern
        ]
    bigrams = list(pairwise(words))
    for template_id, (label, template) in enumerate(TEMPLATES):
        pattern, stride = set(pairwise(split_words(template))), block_stride(
            len(split_words(template)) - 1
        )
        for start in range(0, len(words), stride):
            containment = len(
                pattern.intersection(bigrams[start : start + 2 * stride])
            ) / len(pattern)
            if containment >= (threshold if len(pattern) >= 10 else 1):
                notices.append((label, template_id, start, containment))
    return len(words), sorted(phrases), sorted(notices)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(8)
    rows = [*EDGE_CASE_ROWS, (1000, "cc by"), (1001, "nc CC_BY_NC cc by nc")]
    for n in range(300):
        parts = []
        for _, template in rng.sample(TEMPLATES, 2):
            parts += [generate_text(n, rng.randrange(20))]
            parts += [word for word in template.split() if rng.random() > 0.07]
        rows.append((n, rng.choice([" ", "\n * "]).join(parts)))
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), threshold=threshold
    )
    actual = [
        (*row[:2], sorted(row.phrases), sorted(notice[:4] for notice in row.notices))
        for row in scanned.collect()
    ]
    assert sum(len(row[3]) for row in actual) > 300
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_license_matches(text, threshold))
            for doc_id, text in rows
        ],
    )


def test_labels_match_hand_computed_values(spark, make_corpus):
    rows = [
        (1, "Née: released UNDER the\nMIT-license; or CC BY-NC."),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "This is free and unencumbered code released into the public domain."),
        (4, "The license is under the mitten."),
        (5, None),
    ]
    expected = [
        (1, 10, 2, 2, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (2, 12, 0, None, None, "", "gpl-3", 1.0),
        (3, 11, 0, None, None, "", "unlicense", 8 / 10),
        (4, 6, 0, None, None, "", "", 0.0),
        (5, 0, 0, None, None, "", "", 0.0),
    ]
    assert_same_rows(
        license_labels(spark, make_corpus(documents=documents(spark, rows))), expected
    )


def test_prefers_most_specific_license_and_ignores_scattered_keywords(
    spark, make_corpus
):
    gpl_header = (
        "This program is free software: you can redistribute it and/or modify\n# it under the terms"
        " of the GNU {}General Public License as published by\n# the Free Software Foundation."
    )
    cc_notice = "Creative Commons Attribution{} 4.0 International License"
    expected = {
        cc_notice.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        cc_notice.format("-NoDerivatives"): "cc-by-nd",
        cc_notice.format("-Non-Commercial-Share Alike"): "cc-by-nc-sa",
        cc_notice.format("-NoComercial"): "",
        cc_notice.format(""): "cc-by",
        "MIT researchers released the code under a proprietary license": "",
        "GNU Lesser General Public License, version 2.1": "lgpl",
        "GNU Affero General Public License version 3": "agpl",
        "The tribe reserved fishing rights on all rivers": "",
        "// SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        gpl_header.format(""): "gpl",
        gpl_header.format("Lesser "): "lgpl",
        "Released under the MIT License or the GNU General Public License version 2": "gpl-2,mit",
    }
    corpus = make_corpus(documents=documents(spark, enumerate(expected)))
    actual = license_labels(spark, corpus).select("doc_id", "labels")
    assert_same_rows(actual, list(enumerate(expected.values())))


def test_accepts_templates_as_dataframe(spark):
    rows = [("in-house", "For internal use only")] * 2 + [("none", None)]
    templates = spark.createDataFrame(rows, "label string, text string")
    docs = documents(
        spark, [(1, "FOR INTERNAL\nUSE ONLY."), (2, "All rights reserved.")]
    )
    actual = scan_licenses(docs, templates).selectExpr("doc_id", "notices.label")
    assert_same_rows(actual, [(1, ["in-house"]), (2, [])])


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(documents(spark, []), templates=[("none", "...")])
