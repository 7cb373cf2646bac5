"""Split conversations into turn-aligned context windows.

Windows are planned from token counts alone, and the texts are joined in afterwards. Each conversation's prefix sums
are computed over range slices and used to split it into sections of bounded length, which are planned independently.
This handles skew: even a conversation with a large share of all turns is never held by a single task.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from orderlake.llm.chat.template import ChatTemplate
from orderlake.llm.documents import sanitize_text
from orderlake.llm.tasks import map_rows
from orderlake.llm.tokenizing import Encoder
from orderlake.operators.joins import lookup
from orderlake.operators.running import (
    with_range_slices,
    sum_before,
    with_window_functions,
)
from orderlake.sources.scratch import materialize

_BUDGETS_PER_SECTION = 64


class _Turn(NamedTuple):
    conv_id: int
    section: int
    place: int
    before: int
    n_tokens: int
    row: int
    system_row: int | None
    system_tokens: int | None


def format_windows(
    conversations: DataFrame,
    encoder: Encoder,
    template: ChatTemplate = ChatTemplate(),
    *,
    budget: int = 1_024,
    history: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of at most ``budget`` tokens.

    Each window packs as many new turns as fit. They are preceded by the system turn, if the conversation starts with
    one, and by up to ``history`` tokens of complete preceding turns. Tokens are counted per turn. Output columns:

    - ``conv_id`` and ``first_turn``: the zero-based index of the first new turn in its conversation
    - ``text``, its ``n_tokens``, its ``n_turns``, and the number of turns repeated as context (``n_repeated``)
    - ``loss_spans``: ``start:stop`` code point offsets of each new assistant text, so every target is trained on once
    - ``over_budget``: turns are never split, so one that doesn't fit with the system turn makes an oversized window

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and then by the
    MD5 of the text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped. Other columns
    are ignored, and empty input produces no rows.
    """
    if not 0 <= history < budget:
        raise ValueError("The history must be shorter than the budget.")
    turns = _render_turns(conversations, encoder, template)
    plan = _plan_windows(_with_prefix_sums(turns), budget, history)
    return _assemble_windows(
        lookup(plan, turns.drop("conv_id", "turn", "tie"), "row", "inner"),
        template,
        budget,
    )


def _render_turns(
    conversations: DataFrame, encoder: Encoder, template: ChatTemplate
) -> DataFrame:
    """Render each turn and count its tokens. The result is materialized to keep the ``row`` join key stable."""
    sanitized = conversations.select(
        col("conv_id").cast("bigint"), "turn", sanitize_text("role"), sanitize_text()
    )
    turns = sanitized.filter("conv_id IS NOT NULL").select(
        "conv_id",
        struct(isnull("turn").alias("missing"), "turn").alias("turn"),
        "role",
        md5("text").alias("tie"),
        template.render(col("role"), col("text")).alias("text"),
        monotonically_increasing_id().alias("row"),
    )
    return materialize(
        turns.withColumn(
            "n_tokens", encoder.count_tokens(turns.sparkSession, col("text"))
        )
    )


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    order = ["turn", "role", "tie", "row"]
    sliced = with_range_slices(turns.drop("text"), ["conv_id"], order)
    summed = with_window_functions(
        sliced,
        ["conv_id"],
        order,
        place=sum_before(lit(1)),
        before=sum_before("n_tokens"),
    )
    first_turns = sliced.groupBy("conv_id").agg(
        F.min(struct(*order, "n_tokens")).alias("first")
    )
    system_turns = first_turns.filter("first.role = 'system'").select(
        "conv_id",
        col("first.row").alias("system_row"),
        col("first.n_tokens").alias("system_tokens"),
    )
    return lookup(summed, system_turns, "conv_id")


def _plan_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Return one row per window and turn. A section's last turns are replicated to the next section as history."""
    section_size = budget * _BUDGETS_PER_SECTION
    sections = explode(
        expr(
            f"sequence(before DIV {section_size}, (before + {history}) DIV {section_size})"
        )
    )

    def plan_sections(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section), group in groupby(
            map(_Turn._make, rows), lambda turn: turn[:2]
        ):
            for first_turn, window in _iter_section_windows(
                list(group), section * section_size, budget, history
            ):
                yield from (
                    (conv_id, first_turn, turn_index, row_id)
                    for turn_index, row_id in window
                )

    partitioned = (
        turns.withColumn("section", sections)
        .select(*_Turn._fields)
        .repartition("conv_id", "section")
    )
    ordered = partitioned.sortWithinPartitions("conv_id", "section", "place")
    return map_rows(
        ordered,
        plan_sections,
        "conv_id bigint, first_turn bigint, place bigint, row bigint",
    )


def _iter_section_windows(
    turns: list[_Turn], section_start: int, budget: int, history: int
) -> Iterator[tuple[int, list[tuple]]]:
    """For each window in a section, yield the index of its first new turn and the (index, row id) of every turn."""
    starts = [turn.before for turn in turns]
    ends = [turn.before + turn.n_tokens for turn in turns]
    first_new = bisect_left(starts, section_start)
    while first_new < len(turns):
        turn = turns[first_new]
        system_prefix = (
            [(0, turn.system_row)] if turn.place and turn.system_row is not None else []
        )
        system_tokens = turn.system_tokens if system_prefix else 0
        history_budget = max(0, min(history, budget - system_tokens - turn.n_tokens))
        start = bisect_left(
            starts, max(turn.before - history_budget, system_tokens), hi=first_new
        )
        stop = max(
            first_new + 1, bisect_right(ends, starts[start] + budget - system_tokens)
        )
        yield turn.place, system_prefix + [(t.place, t.row) for t in turns[start:stop]]
        first_new = stop


def _assemble_windows(
    window_turns: DataFrame, template: ChatTemplate, budget: int
) -> DataFrame:
    end = F.sum(length("text")).over(
        Window.partitionBy("conv_id", "first_turn").orderBy("place")
    )
    start = col("end") - length("text") + length(template.header(col("role")))
    span = struct(
        start.alias("start"), (col("end") - len(template.turn_end)).alias("stop")
    )
    is_new = col("place") >= col("first_turn")
    windows = window_turns.withColumn("end", end).groupBy("conv_id", "first_turn")
    return windows.agg(
        array_join(sort_array(collect_list(struct("place", "text")))["text"], "").alias(
            "text"
        ),
        F.sum("n_tokens").alias("n_tokens"),
        count("*").alias("n_turns"),
        count_if(~is_new).alias("n_repeated"),
        sort_array(
            collect_list(when(is_new & (col("role") == "assistant"), span))
        ).alias("loss_spans"),
        (F.sum("n_tokens") > budget).alias("over_budget"),
    )
