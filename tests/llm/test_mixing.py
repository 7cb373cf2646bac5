"""Tests for temperature-based data mixing."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from orderlake.llm.mixing import (
    choose_exponent,
    sample_documents,
    get_sampled_texts,
    measure,
    build_temperature_mixture,
)
from orderlake.llm.queries import END_ID, tempered_mixture
from orderlake.llm.token_files import write_token_files
from orderlake.sources.scratch import materialize
from tests.llm.support import TextGenerator, make_edge_case_documents
from tests.support.frames import create_df, collect_sorted_rows

SIZES_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
TOKENS = np.array([100, 1_000, 50_000])
COUNTS = np.array([2, 1, 1])
TOTAL_TOKENS = int(TOKENS @ COUNTS)


def weights(exponent):
    powers = np.repeat(TOKENS, COUNTS) ** exponent
    return powers / powers.sum()


@pytest.fixture(scope="module")
def sizes(spread_spark):
    generator = TextGenerator()
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    return create_df(
        spread_spark,
        SIZES_SCHEMA,
        [(n, source, generator.randint(1, 100)) for n, source in enumerate(sources)],
    )


@pytest.mark.parametrize("entropy", [0.5, 0.9, 1.0])
def test_exponent_achieves_target_entropy(entropy):
    source_weights = weights(
        choose_exponent(TOKENS, COUNTS, entropy, np.inf, TOTAL_TOKENS)
    )
    assert -source_weights @ np.log(source_weights) == pytest.approx(
        entropy * np.log(4)
    )


def test_epoch_limit_takes_precedence_and_balanced_corpus_is_not_reweighted():
    assert weights(choose_exponent(TOKENS, COUNTS, 0.99, 4, TOTAL_TOKENS))[
        0
    ] * TOTAL_TOKENS / 100 == pytest.approx(4)
    assert choose_exponent(TOKENS, COUNTS, 0.01, 4, TOTAL_TOKENS) == 1


def test_samples_each_source_in_blocks_up_to_quota(sizes):
    mixture = build_temperature_mixture(sizes, entropy=0.9, most_epochs=3.5)
    sampled_rows = sample_documents(sizes, mixture, block_tokens=300).collect()
    assert sum(row.weight for row in mixture.weights.collect()) == pytest.approx(1)
    for allocation in mixture.weights.collect():
        source_rows = sorted(
            (row for row in sampled_rows if row.source == allocation.source),
            key=lambda row: row.progress,
        )
        cumulative_tokens = np.cumsum([0, *(row.n_tokens for row in source_rows)])
        assert (
            abs(cumulative_tokens[-1] - allocation.quota) <= 50
            and allocation.quota <= 3.5 * allocation.tokens + 1
        )
        assert [row.progress for row in source_rows] == pytest.approx(
            cumulative_tokens[:-1] / allocation.quota
        )
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            allocation.quota // allocation.tokens + n for n in (0, 1)
        }

        blocks = [
            key for key, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(blocks) == len(set(blocks))
        if allocation.source == "books":
            first_epoch, second_epoch = (
                [block for epoch, block in blocks if epoch == number]
                for number in (0, 1)
            )
            assert second_epoch and second_epoch != first_epoch[: len(second_epoch)]


def test_sampling_depends_on_seed_but_not_partitioning(sizes):
    mixture = build_temperature_mixture(sizes, budget=10_000)
    baseline = collect_sorted_rows(sample_documents(sizes, mixture, block_tokens=300))
    assert (
        collect_sorted_rows(
            sample_documents(sizes.repartition(5), mixture, block_tokens=300)
        )
        == baseline
    )
    assert {
        row[0]
        for row in collect_sorted_rows(
            sample_documents(sizes, mixture, block_tokens=300, seed=1)
        )
    } != {row[0] for row in baseline}


def test_token_files_ordered_by_progress_preserve_weights_in_each_half(
    spread_spark, encoder, tmp_path
):
    generator = TextGenerator()
    rows = [
        (n, generator.text(8), "web" if n < 360 else "books", -n) for n in range(400)
    ]
    df = create_df(
        spread_spark, "doc_id bigint, text string, source string, progress int", rows
    )
    sizes_df = measure(df, encoder)
    mixture = build_temperature_mixture(sizes_df, entropy=0.8)
    sampled_df = materialize(sample_documents(sizes_df, mixture, block_tokens=200))
    files = write_token_files(
        get_sampled_texts(df, sampled_df),
        str(tmp_path),
        encoder,
        END_ID,
        order_by="progress",
    )

    output_rows = [
        row[1:]
        for row in collect_sorted_rows(files.documents(), "start", "doc_id", "n_tokens")
    ]
    assert output_rows == [
        row[1:]
        for row in sorted(sampled_df.select("progress", "doc_id", "n_tokens").collect())
    ]
    weight = mixture.weights.filter("source = 'books'").first().weight
    for ids, counts in np.array_split(np.array(output_rows).T, 2, axis=1):
        assert counts[ids >= 360].sum() / counts.sum() == pytest.approx(
            weight, abs=0.01
        )


def test_rejects_budget_exceeding_epoch_limit(sizes):
    with pytest.raises(ValueError, match="can't be drawn"):
        build_temperature_mixture(sizes, budget=10**9)


def test_samples_edge_case_documents_with_null_source_once_each(spread_spark, encoder):
    df = make_edge_case_documents(spread_spark, " word" * 300_000).selectExpr(
        "*", "CAST(NULL AS string) AS source"
    )
    sizes_df = measure(df, encoder)
    sampled_rows = collect_sorted_rows(
        sample_documents(sizes_df, build_temperature_mixture(sizes_df)),
        "doc_id",
        "n_tokens",
    )
    assert sampled_rows == [(0, 1), (1, 1), (2, 4), (3, 3), (4, 3), (5, 300_001)]


def test_empty_input_returns_no_samples(spark, encoder):
    sizes_df = measure(
        create_df(spark, "doc_id bigint, text string, source string", []), encoder
    )
    assert (
        sample_documents(sizes_df, build_temperature_mixture(sizes_df)).collect() == []
    )


def test_balanced_sample_is_read_for_exactly_one_epoch(spark, sample):
    assert collect_sorted_rows(tempered_mixture(spark, sample), "doc_id", "epoch") == [
        (doc_id, 0) for doc_id in range(1_000)
    ]
