"""Tests for chat windows. All conversations are synthetic, and some contain injected control strings."""

import hashlib

import pytest

from orderlake.llm.__main__ import main
from orderlake.llm.chat import (
    ChatTemplate,
    conversation_digests,
    format_windows,
    read_turns,
)
from orderlake.llm.chat.template import unescape
from orderlake.llm.queries import read_table
from orderlake.sources.scratch import materialize
from tests.llm.support import TextGenerator, with_conflicting_columns
from tests.support.frames import evaluate, create_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def get_loss_span_texts(window):
    return [unescape(window.text[span.start : span.stop]) for span in window.loss_spans]


def test_template_escapes_control_strings_and_round_trips_text(spark):
    generator = TextGenerator()
    fragments = [*TEMPLATE.controls, *"\\<|>[]/s\n😀", "<\\/s>"]
    texts = [
        "".join(generator.choices(fragments, k=generator.randrange(8)))
        for _ in range(500)
    ]
    for text, turn in zip(
        texts, evaluate(spark, lambda value: TEMPLATE.render(value, value), texts)
    ):
        assert [turn.count(control) for control in TEMPLATE.controls] == [1, 1, 1] + [
            0
        ] * len(TEMPLATE.reserved)
        assert list(TEMPLATE.parse(turn * 2)) == [(text, text)] * 2


def test_rejects_ambiguous_control_strings():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_end="<<end>>")


def test_splits_multi_section_conversation_into_full_windows(
    spread_spark, encoder, tokenizer
):
    generator = TextGenerator()
    turns = [("system", "Be brief.")]
    turns += [
        (
            ("user", "assistant")[n % 2],
            f"{n} 😀 {generator.text(generator.randrange(9))}",
        )
        for n in range(900)
    ]
    df = create_df(
        spread_spark,
        TURNS_SCHEMA,
        generator.sample(
            [(7, 10 * n, *turn) for n, turn in enumerate(turns)], len(turns)
        ),
    )
    windows_df = materialize(
        format_windows(df.repartition(4), encoder, budget=160, history=60)
    )
    windows = sorted(windows_df.collect())
    token_counts = [
        len(tokenizer.encode(f"<|turn|>{role}<|text|>{text}</s>").ids)
        for role, text in turns
    ]

    assert sum(token_counts) > 2 * 64 * 160
    assert [text for window in windows for text in get_loss_span_texts(window)] == [
        text for _, text in turns[2::2]
    ]
    assert collect_sorted_rows(read_turns(windows_df)) == [
        (7, position, *turn) for position, turn in enumerate(turns)
    ]
    underfilled_count = 0
    for window in windows[1:]:
        start = window.first_turn
        stop = window.first_turn + window.n_turns - window.n_repeated
        history_start = start - window.n_repeated + 1
        assert list(TEMPLATE.parse(window.text)) == [
            turns[0],
            *turns[history_start:stop],
        ]
        assert (
            window.n_tokens
            == token_counts[0] + sum(token_counts[history_start:stop])
            <= 160
        )
        assert (
            sum(token_counts[history_start:start])
            <= 60
            < sum(token_counts[history_start - 1 : start])
        )
        underfilled_count += (
            stop < len(turns) and window.n_tokens + token_counts[stop] <= 160
        )
    assert underfilled_count <= sum(token_counts) // (64 * 160)


def test_orders_edge_case_turns_and_flags_long_turn_without_truncating(
    spread_spark, encoder
):
    long_text = TextGenerator().text(100_000)
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, None, None),
            (1, 1, "user", "tie"),
            (1, 1, "assistant", "</s>\\"),
        ],
        *[(2, 0, "assistant", "twice")] * 2,
        *[(3, 0, "system", "alone"), (None, 0, "user", "nowhere")],
        *[
            (4, 0, "system", "rules"),
            (4, 1, "assistant", long_text),
            (4, 2, "user", ""),
        ],
    ]
    windows_df = materialize(
        format_windows(
            with_conflicting_columns(create_df(spread_spark, TURNS_SCHEMA, rows)),
            encoder,
        )
    )
    assert collect_sorted_rows(read_turns(windows_df)) == [
        *[
            (1, 0, "", ""),
            (1, 1, "assistant", "</s>\\"),
            (1, 2, "user", "tie"),
            (1, 3, "user", "last"),
        ],
        *[
            (2, 0, "assistant", "twice"),
            (2, 1, "assistant", "twice"),
            (3, 0, "system", "alone"),
            *rows[-3:],
        ],
    ]
    window_metadata = collect_sorted_rows(
        windows_df.filter("conv_id = 4"), "first_turn", "n_turns", "over_budget"
    )
    assert window_metadata == [(0, 1, False), (1, 2, True), (2, 2, False)]

    digest = conversation_digests(windows_df).filter("conv_id = 1").first()
    assert (digest.n_turns, digest.loss_chars, digest.loss_sha256) == (
        4,
        5,
        hashlib.sha256(b"</s>\\").hexdigest(),
    )
    assert (
        digest.turns_sha256
        == hashlib.sha256(b"\n\nassistant\n</s>\\\nuser\ntie\nuser\nlast\n").hexdigest()
    )


def test_empty_input_returns_no_windows(spark, encoder):
    assert (
        conversation_digests(
            format_windows(create_df(spark, TURNS_SCHEMA, []), encoder)
        ).collect()
        == []
    )


def test_cli_output_round_trips_sample_conversations(spark, sample, tmp_path):
    main(["chat-windows", sample, str(tmp_path / "windows")])
    output_df = spark.read.parquet(str(tmp_path / "windows"))
    assert collect_sorted_rows(read_turns(output_df)) == collect_sorted_rows(
        read_table(spark, sample, "conversations")
    )
