"""Tests for substring deduplication, checked against a brute-force count of all windows."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm.queries import repeated_passages
from orderlake.llm.substring_dedup import (
    matching,
    remove_repeated_spans,
    repeated_spans,
)
from orderlake.llm.substring_dedup.automaton import SuffixAutomaton
from orderlake.operators import joins
from orderlake.sql_files import statement
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
    make_edge_case_documents,
    sql_rows,
)
from tests.support.frames import assert_same_rows, create_df, collect_sorted_rows

LETTERS = st.text("abc", max_size=30)


def brute_force_spans(texts, width):
    windows = [
        list(zip(*(text.split()[offset:] for offset in range(width)))) for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for doc_id, doc_windows in enumerate(windows):
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            should_merge = spans and spans[-1][0] == doc_id and spans[-1][2] >= start
            spans.append(
                (doc_id, spans.pop()[1] if should_merge else start, start + width)
            )
    return spans


@given(LETTERS, LETTERS, st.integers(1, 4))
def test_suffix_automaton_returns_exactly_the_maximal_matches(source, text, min_length):
    def occurs_in_source(start, stop):
        return start >= 0 and stop <= len(text) and text[start:stop] in source

    spans = [
        (start, stop)
        for stop in range(len(text) + 1)
        for start in range(stop - min_length + 1)
    ]
    maximal = [
        (a, b)
        for a, b in spans
        if occurs_in_source(a, b)
        and not occurs_in_source(a - 1, b)
        and not occurs_in_source(a, b + 1)
    ]
    matches = list(SuffixAutomaton(source, min_length).matches(text))
    assert [(stop - length, stop) for stop, _, length in matches] == maximal
    assert all(
        text[stop - length : stop] == source[end - length : end]
        for stop, end, length in matches
    )


def test_repeated_passages_matches_reference_sql(spark, sample):
    expected = sql_rows(statement("repeated_passages"), sample, "documents")
    assert_same_rows(repeated_passages(spark, sample).collect(), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 600, 2**18])
def test_finds_dense_repeats_regardless_of_broadcast_threshold(
    spread_spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(matching, "VISITING_BYTES_PER_TASK", 2_000)
    monkeypatch.setattr(joins, "BROADCAST_ENTRIES", broadcast_bytes)
    generator = TextGenerator()
    texts = [
        " ".join(generator.choices("abc", k=generator.randrange(150)))
        for _ in range(60)
    ]
    texts += ["x " * 10, "y " * 9, "p q " * 20, texts[3]]
    spans_df = repeated_spans(
        documents(spread_spark, texts),
        9,
        shard_windows=40,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_sorted_rows(spans_df) == brute_force_spans(texts, 9)


def test_span_removal_handles_edge_cases_width_boundary_and_repeat_within_long_text(
    spread_spark,
):
    generator = TextGenerator()
    passage = generator.text(35)
    short_passage = generator.text(34)
    inner_repeat = generator.text(50)
    long_text = generator.text(200_000)
    texts = [
        f"one\n two {passage}  three\xa0four",
        passage.replace(" ", "\t"),
        f" a {short_passage}",
        f"b {short_passage}",
    ]
    result_df = remove_repeated_spans(
        make_edge_case_documents(
            spread_spark, *texts, f"{inner_repeat} begin {long_text} end {inner_repeat}"
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_words", "n_removed") == [
        *[
            (0, "", 0, 0),
            (1, "", 0, 0),
            (2, " \t\n", 0, 0),
            (3, "twice", 1, 0),
            (4, "a winner", 2, 0),
        ],
        *[
            (5, "one\n two\nthree\xa0four", 38, 35),
            (6, "", 35, 35),
            (7, texts[2], 35, 0),
            (8, texts[3], 35, 0),
        ],
        (9, f"begin {long_text} end", 200_102, 100),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
