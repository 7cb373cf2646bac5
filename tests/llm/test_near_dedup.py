"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations

import pyarrow.parquet as pq
import pytest

from orderlake.llm.near_dedup import (
    Similarity,
    components,
    drop_near_duplicates,
    groups,
    near_duplicate_groups,
)
from orderlake.llm.queries import near_duplicates
from orderlake.operators import joins
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
    make_edge_case_documents,
)
from tests.support.frames import create_df, collect_sorted_rows


def brute_force_clusters(texts):
    word_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(labels[:], 2):
        overlap = len(shingles[a] & shingles[b]) if labels[a] != labels[b] else 0
        if overlap and 4 * overlap >= 3 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, label == n) for n, label in enumerate(labels)]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each comparison step."""
    counts = []
    original_compare = groups._PairLinker.compare

    def count_and_compare(linker, pairs):
        counts.append(pairs.count())
        original_compare(linker, pairs)

    monkeypatch.setattr(groups._PairLinker, "compare", count_and_compare)
    return counts


def test_query_matches_brute_force(spark, sample):
    texts = (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_sorted_rows(near_duplicates(spark, sample)) == brute_force_clusters(
        texts
    )


def test_finds_edges_between_non_leaders_with_broadcast_disabled(
    spread_spark, compared, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ENTRIES", -1)
    generator = TextGenerator()
    blocks = [generator.text(25) for _ in range(11)]
    words = generator.words(900)
    composite_texts = [
        " ".join(
            blocks[n]
            for n in sorted(generator.sample(range(11), generator.randint(4, 7)))
        )
        for _ in range(90)
    ]
    sliding_windows = [
        " ".join(words[start : start + 200])
        for start in generator.sample(range(700), 40)
    ]
    texts = (
        composite_texts
        + sliding_windows
        + [
            generator.edited(" ".join(blocks[:6]), generator.randint(2, 7))
            for _ in range(40)
        ]
    )
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spread_spark, texts))
    ) == brute_force_clusters(texts)
    assert len(compared) == 3 and compared[-1]


def test_candidate_pairs_stay_bounded_for_large_groups_and_shared_passage(
    spread_spark, compared
):
    generator = TextGenerator()
    original = generator.text(200)
    passage = generator.text(120)
    texts = [original] * 300 + [generator.edited(original, 3) for _ in range(600)]
    texts += [
        f"{passage} {generator.text(generator.randint(25, 70))}" for _ in range(600)
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(documents(spread_spark, texts)), "doc_id", "component_id"
    )
    assert actual == [
        (doc_id, 0 if doc_id < 900 else doc_id) for doc_id in range(1_500)
    ]
    assert sum(compared) < 5 * len(texts)


def test_handles_edge_case_rows_extreme_lengths_and_threshold_boundary(spread_spark):
    generator = TextGenerator()
    long_text = generator.text(200_000)
    words = [f"w{number}" for number in range(104)]
    texts = [
        "A\tWINNER ",
        "winner a",
        "É",
        "é",
        long_text,
        generator.edited(long_text, 1_000),
    ]
    texts += [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    df = make_edge_case_documents(spread_spark, *texts)
    expected = brute_force_clusters(["", "", "", "twice", "a winner", *texts])
    assert [label for _, _, label, _ in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        11,
        13,
    ]
    assert collect_sorted_rows(near_duplicate_groups(df)) == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    df = make_edge_case_documents(spark, "TWICE")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(doc_id,) for doc_id in range(5)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_rejects_sketch_too_small_for_error_bound():
    assert Similarity().least_agreement() == 29
    with pytest.raises(ValueError, match="sketches"):
        Similarity(sketch_size=8)


def test_contracts_graph_too_large_for_single_task(spark, monkeypatch):
    monkeypatch.setattr(components, "LAST_STEP_EDGES", 30)
    edges_df = create_df(
        spark, "a bigint, b bigint", [(node, node + 2) for node in range(98)]
    )
    assert collect_sorted_rows(
        components.relabel_by_min_id(components.find_document_components(edges_df))
    ) == [(n, n % 2) for n in range(100)]
