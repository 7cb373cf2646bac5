"""Tests for the licence scanner, mostly on notices unseen in training. The notices and their owners are fictional."""

from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlake.llm.licences import summarise_licences, train_licence_scanner
from orderlake.llm.licences.notices import NOTICES
from orderlake.llm.licences.training import _calibrate_model
from orderlake.llm.linear import LinearModel, SparseRows, log_softmax
from orderlake.llm.queries import document_licences
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
    make_edge_case_documents,
)
from tests.support.frames import create_df, collect_sorted_rows

PARAGRAPHS = {
    "The code in this repository is released under the MIT Licence, see the file beside it.": "mit",
    'Copyright 2020 Acme Ltd. Licensed under the Apache License,\nVersion 2.0 (the "License");': "apache",
    "Our tool is licensed under the GNU General Public License, version 2.": "gpl",
    "The parser is licensed under the GNU Lesser General Public License.": "lgpl",
    "REDISTRIBUTION AND USE IN SOURCE AND BINARY FORMS, WITH OR\nWITHOUT MODIFICATION, ARE PERMITTED PROVIDED.": "bsd",
    "Photo by a visitor, licensed under CC BY-SA 3.0.": "cc-by-sa",
    "These slides are licensed under CC BY-NC 3.0.": "cc-by-nc",
    "The figures are licensed under CC BY 4.0 unless noted.": "cc-by",
    "© 2024 Acme Ltd. All Rights Reserved.": "proprietary",
    "He was released under a new name and went to MIT.": None,
    "The general public has rights, and some seats are reserved.": None,
    "You need a license to fish in this lake.": None,
}


@pytest.fixture(scope="module")
def scanner(spark):
    generator = TextGenerator()
    texts = [generator.text(20) for _ in range(200)] + [
        f"{generator.text(2)}. All rights reserved." for _ in range(100)
    ]
    return train_licence_scanner(documents(spark, texts))


def test_detects_licence_families_and_offsets(spark, scanner):
    texts = [
        f"Première ligne 😀.\n{paragraph}\n\nLast line." for paragraph in PARAGRAPHS
    ]
    matches = sorted(
        scanner.scan(documents(spark, texts)).filter("confirmed").collect()
    )
    actual = [
        (texts[row.doc_id][row.start : row.stop].strip(), row.family) for row in matches
    ]
    assert actual == [
        (paragraph, family) for paragraph, family in PARAGRAPHS.items() if family
    ]


def test_terms_reflect_all_notices_in_paragraph(spark, scanner):
    expected = {
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-3.0-or-later": (
            ["gpl", "mit"],
            "share-alike",
        ),
        "Code is released under the MIT License, art licensed under CC BY-NC 3.0.": (
            ["cc-by-nc", "mit"],
            "restricted",
        ),
        "Released under the GNU GPL, the GNU LGPL or the MIT License.": (
            ["gpl", "lgpl", "mit"],
            "share-alike",
        ),
        "This project is licensed under the terms of the GNU General Public License.": (
            ["gpl"],
            "share-alike",
        ),
        "By the Mozilla fans. Licensed under the Apache License, Version 2.0, not the MPL.": (
            ["apache"],
            "permissive",
        ),
    }
    df = documents(spark, expected)
    summary = sorted(summarise_licences(df, scanner.scan(df)).collect())
    assert [(row.families, row.terms) for row in summary] == list(expected.values())


def test_known_notice_pairs_in_one_paragraph_match_exactly_their_families(
    spark, scanner
):
    pairs = list(
        combinations(
            [(notice, family) for family in NOTICES for notice in NOTICES[family]], 2
        )
    )
    matches_df = scanner.scan(
        documents(spark, [f"{first} {second}" for (first, _), (second, _) in pairs])
    )
    expected = {
        (doc_id, family, True)
        for doc_id, pair in enumerate(pairs)
        for _, family in pair
    }
    assert (
        set(collect_sorted_rows(matches_df, "doc_id", "family", "confirmed"))
        == expected
    )


def test_shuffled_notice_is_not_confirmed(spark, scanner):
    shuffled = "charge of free granted hereby is Permission restriction without files documentation associated MIT"
    assert collect_sorted_rows(
        scanner.scan(documents(spark, [shuffled])), "family", "confirmed"
    ) == [("mit", False)]


def test_calibrates_overconfident_model_to_observed_frequencies():
    examples = SparseRows.of(2_000, np.arange(1_000), np.zeros(1_000, int))
    labels = np.repeat([1, 0, 1, 0], [700, 300, 100, 900])
    overconfident_model = LinearModel(np.array([[0.0], [20.0]]), np.array([10.0, 0.0]))
    probabilities = np.exp(
        log_softmax(
            _calibrate_model(overconfident_model, examples, np.eye(2)[labels]).logits(
                examples
            )
        )
    )[:, 1]
    assert (probabilities[0], probabilities[-1]) == pytest.approx((0.7, 0.1), abs=0.01)


def test_handles_edge_case_rows_and_two_notices_at_end_of_long_text(spread_spark):
    long_text = "\n".join([f"{TextGenerator().text(30)}."] * 10_000)
    df = make_edge_case_documents(
        spread_spark,
        f"{long_text}\nReleased under the MIT License.\nAll rights reserved.",
    )
    summary = sorted(
        summarise_licences(df, train_licence_scanner(df).scan(df)).collect()
    )
    assert summary == [
        *((n, [], "unknown", 0, 0) for n in range(5)),
        (5, ["mit", "proprietary"], "restricted", 2, 0),
    ]


def test_training_and_scanning_accept_empty_input(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert (
        summarise_licences(
            empty_df, train_licence_scanner(empty_df).scan(empty_df)
        ).collect()
        == []
    )


def test_detects_all_notices_in_sample(spark, sample):
    markers = {
        "apache": "Apache L",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU G",
        "mit": "MIT L",
        "proprietary": "rights res",
    }
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: [
            family for family, marker in markers.items() if marker in row["text"]
        ]
        for row in rows
    }
    assert {
        row.doc_id: row.families for row in document_licences(spark, sample).collect()
    } == expected
