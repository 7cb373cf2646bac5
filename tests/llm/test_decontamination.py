"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

import re

import pyarrow.parquet as pq
import pytest

from orderlake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from orderlake.llm.queries import benchmark_contamination
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.frames import create_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{a} walks {n} {u} to meet {b}, and then {a} gives {b} {m} of the pears that {c} had picked for {d} today."
QUESTION_ITEM = QUESTION_TEMPLATE.format(
    a="Ada", b="Ben", c="Ada", d="Ben", n=3, u="miles", m=12
)
SHORT_ITEM = "who painted the blue ceiling first"
NUMERIC_ITEM = "Ada 1 Ben 2 Cy 3 Di 4 Ed 5 Flo 6 Gus 7 Hal 8"
OTHER_NUMERIC_TEXT = "Al 9 Bo 8 Cat 7 Dan 6 Eve 5 Fay 4 Gil 3 Hub 2"
RACE_TEMPLATE = (
    "{a} drove {n} {u} in 3 hours and {b} drove {m} {u} in 2 hours. Who was faster?"
)
RACE_ITEM = RACE_TEMPLATE.format(a="Tom", b="Ann", n=120, m=90, u="miles")
SHORT_RACE_ITEM = "Joe ran 12 km in 50 minutes"
RANKING_ITEM = "rank these by score: Ivy 11 Jo 12 Kit 13 Lu 14 Max 15 Ned 16 Olga 17"
CHESS_TEMPLATE = "after {n} games of chess the club wants to know which of its {m} best players should get the cup: {table}"
CHESS_ITEM = CHESS_TEMPLATE.format(
    n=20, m=30, table="Pam 21 Quin 22 Ray 23 Sue 24 Ty 25 Uma 26"
)
BENCHMARK = [
    QUESTION_ITEM,
    SHORT_ITEM,
    "yes it is",
    NUMERIC_ITEM,
    RACE_ITEM,
    SHORT_RACE_ITEM,
    RANKING_ITEM,
    CHESS_ITEM,
]

CASES = {
    "verbatim": (QUESTION_ITEM, (0, 0)),
    "other case and spacing": (
        QUESTION_ITEM.upper().replace(" ", " \n").replace(",", ";"),
        (0, 0),
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            a="Mia Li", b="Omar", c="Mia Li", d="Omar", n="1,250.5", u="km", m="ten"
        ),
        (0, 5),
    ),
    "inconsistent names": (
        QUESTION_TEMPLATE.format(a="Mia", b="Omar", c="Zoe", d="Raj", n=7, u="km", m=9),
        None,
    ),
    "a word where a number belongs": (
        re.sub(r"\d+|Ada|Ben", "some", QUESTION_ITEM),
        None,
    ),
    "thirteen words": (" ".join(QUESTION_ITEM.split()[3:16]), (0, 0)),
    "twelve words": (" ".join(QUESTION_ITEM.split()[3:15]), None),
    "a short item": (SHORT_ITEM, (1, 0)),
    "part of a short item": (SHORT_ITEM.removesuffix(" first"), None),
    "too short to tell": ("yes it is", None),
    "another table of figures": (OTHER_NUMERIC_TEXT, None),
    "the same table of figures": (NUMERIC_ITEM, (3, 0)),
    "many values, one changed": (RACE_ITEM.replace("90", "80"), (4, 1)),
    "many values, most changed": (
        RACE_TEMPLATE.format(a="Raj", b="Mia Li", n=75, m="sixty", u="km"),
        (4, 5),
    ),
    "many values, inconsistent": (
        "Al drove 1 km in 1 km and Al drove 1 km in 1 km. Al was faster?",
        None,
    ),
    "many values in a short item": (SHORT_RACE_ITEM.replace("12", "10"), (5, 1)),
    "only the shape of a short item": ("Eva ran 3 miles in 1 hour", None),
    "a question that is mostly a table": (
        f"rank these by score: {OTHER_NUMERIC_TEXT}",
        (6, 14),
    ),
    "another table after one shared word": (f"score: {OTHER_NUMERIC_TEXT}", None),
    "a question before an inconsistent table": (
        CHESS_TEMPLATE.format(n=40, m=50, table="Al 1 Bo 2 " * 3),
        (7, 6),
    ),
}


@pytest.fixture(scope="module")
def leaks(spread_spark):
    generator = TextGenerator()
    texts = [
        f"{generator.text(30)} {text} {generator.text(30)}"
        for text, _ in CASES.values()
    ]
    benchmark_df = create_df(spread_spark, ITEMS_SCHEMA, list(enumerate(BENCHMARK)))
    return collect_sorted_rows(
        find_leaks(documents(spread_spark, texts), benchmark_df).pairs(),
        "doc_id",
        "item_id",
        "changed_slots",
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_only_expected_leaks(leaks, case):
    actual = [leak[1:] for leak in leaks if leak[0] == list(CASES).index(case)]
    assert actual == ([CASES[case][1]] if CASES[case][1] else [])


def test_handles_edge_case_rows_and_item_at_end_of_long_text(spread_spark):
    df = make_edge_case_documents(
        spread_spark,
        f"{TextGenerator().text(300_000)} {QUESTION_ITEM}",
        f"{QUESTION_ITEM} {QUESTION_ITEM}",
    )
    items = [
        (0, QUESTION_ITEM),
        (0, QUESTION_ITEM),
        (1, QUESTION_ITEM),
        (2, None),
        (3, ""),
        (None, SHORT_ITEM),
    ]
    result = find_leaks(
        df, with_conflicting_columns(create_df(spread_spark, ITEMS_SCHEMA, items))
    )
    word_count = len(QUESTION_ITEM.split())
    clean_rows = [(doc_id, False, 0, 0) for doc_id in range(5)]
    assert collect_sorted_rows(flag_contaminated(df, result)) == [
        *clean_rows,
        (5, True, 2, word_count),
        (6, True, 2, word_count),
    ]
    clean_df = drop_contaminated(df, result)
    assert clean_df.columns == df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(doc_id,) for doc_id in range(5)]


def test_shared_instruction_is_matched_once_per_item(spread_spark):
    generator = TextGenerator()
    num_items = 500
    num_documents = 3_000
    instruction = "read the following passage with care and then choose the answer that fits it best"
    items = [f"{instruction} question {generator.text(20)}" for _ in range(num_items)]
    texts = [
        f"{generator.text(n % 40)} {instruction} although {generator.text(5)}"
        for n in range(num_documents)
    ]
    df = documents(spread_spark, [*texts, items[7], " ".join(instruction.split()[:12])])
    result = find_leaks(
        df, create_df(spread_spark, ITEMS_SCHEMA, list(enumerate(items)))
    )

    instruction_length = len(instruction.split())
    item_length = len(items[7].split())
    assert result.items.count() == 2 * num_items
    expected_by_document = [
        (n, num_items, item_length if n == num_documents else instruction_length)
        for n in range(num_documents + 1)
    ]
    assert collect_sorted_rows(result.per_document()) == expected_by_document
    expected_by_item = [
        (n, num_documents + 1, item_length if n == 7 else instruction_length + 1)
        for n in range(num_items)
    ]
    assert collect_sorted_rows(result.per_item()) == expected_by_item


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            create_df(spark, DOCUMENTS_SCHEMA, []),
            create_df(spark, ITEMS_SCHEMA, [(0, QUESTION_ITEM)]),
        )
        .pairs()
        .collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, [QUESTION_ITEM]), create_df(spark, ITEMS_SCHEMA, [])
        )
        .pairs()
        .collect()
        == []
    )


def test_flags_sample_documents_with_13_gram_overlap(spark, sample):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    expected = sorted(
        (row["doc_id"], not benchmark_ngrams.isdisjoint(extract_ngrams(row["text"])))
        for row in rows
    )
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )
