"""Parse formatted windows to verify that each conversation is complete and each target appears exactly once."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from orderlake.llm.chat.template import ChatTemplate, unescape
from orderlake.llm.tasks import map_rows

_DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_windows bigint"""


def read_turns(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct conversations with one row per turn: ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""

    def parse_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, first_turn, n_repeated, text in rows:
            for turn_index, turn in enumerate(
                islice(template.parse(text), n_repeated, None), start=first_turn
            ):
                yield conv_id, turn_index, *turn

    input_df = windows.select("conv_id", "first_turn", "n_repeated", "text")
    return map_rows(
        input_df, parse_windows, "conv_id bigint, turn bigint, role string, text string"
    )


def conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss targets, using only its windows.

    Each turn is hashed as role, newline, text, newline. SHA-256 does not support partial aggregation, so all windows
    of a conversation are streamed through a single task, one window at a time.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_windows in groupby(rows, itemgetter(0)):
            turn_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for _, n_repeated, text, loss_spans in conv_windows:
                for role, content in islice(template.parse(text), n_repeated, None):
                    turn_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    unescape(text[span["start"] : span["stop"]]) for span in loss_spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
                formatted_chars += len(text)
                n_windows += 1
            yield conv_id, n_turns, turn_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows

    sorted_df = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(
        sorted_df.select("conv_id", "n_repeated", "text", "loss_spans"),
        compute_digests,
        _DIGESTS_SCHEMA,
    )
