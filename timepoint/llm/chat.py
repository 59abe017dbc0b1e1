"""Format conversations as training windows within a token budget.

A window contains whole turns. It starts with the conversation's system turn and recent history, which
are repeated from earlier windows and masked from the loss, so every assistant text is a target exactly once.

- Rows with a null ``conv_id`` are dropped. A null role or text is treated as an empty string.
- Rows are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept.
- A turn that exceeds the budget is never truncated: it gets its own window, flagged ``over_budget``.
- Other columns are ignored, and an empty table produces no windows.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lit
from pyspark.sql.pandas.types import from_arrow_schema

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.arrays import rebatch_by_text_size
from timepoint.llm.shuffles import split_by_key_bitmap, prefiltered_anti_join
from timepoint.llm.tokenizing import TextEncoder, broadcast_encoder
from timepoint.operators.ordering import (
    first_per_group,
    with_row_number,
    top_n_per_group,
)
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

# Opening and closing markers for each role. Any other role is written by name between [ROLE] markers.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_CONTROL_TOKENS = [
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    "[ROLE]",
    "[/ROLE]",
]
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")
_NEEDS_ESCAPE_PATTERN = re.compile(rf"\\|(?={_CONTROL_TOKEN_PATTERN.pattern}).")
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)")

# Backslash escape codes for the backslash itself and each character that can start a control token.
_ESCAPES = {"\\": "\\", "<": "l", "[": "b"}
_UNESCAPES = {code: character for character, code in _ESCAPES.items()}

_MAX_TURN = 2**63 - 1
_TURN_SORT_COLUMNS = ("turn", "role", "text")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_WINDOWS_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("conv_id", "segment", "window_no", "n_tokens", "n_repeated")
    ]
    + [("text", pa.string()), ("loss_spans", _SPANS_TYPE)]
)
_DIGESTS_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    + [("loss_chars", pa.int64()), ("loss_sha256", pa.string())]
    + [("formatted_chars", pa.int64()), ("n_windows", pa.int64())]
)


class TokenBudget(NamedTuple):
    """The token limit per window, and the turn and token limits for its repeated history."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384


class _Turn(NamedTuple):
    segment_key: tuple[int, int]
    is_context: bool
    role: str
    rendered: str
    tokens: int


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokenizer_path: str | None = None,
    segment_turns: int = 256,
) -> DataFrame:
    """Split each conversation into training windows, sequenced by ``segment`` and ``window_no``.

    ``text`` holds the rendered turns, of which the first ``n_repeated`` are context. ``loss_spans`` are
    the code-point ranges of the targets. A conversation longer than ``segment_turns`` turns is distributed across
    tasks in segments of that size, each of which starts a new window. Turn numbers are used only for ordering.
    """
    encoder = broadcast_encoder(turns.sparkSession, tokenizer_path)
    rows = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long").alias("conv_id"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    rows = _assign_segments(rows, segment_turns)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            {
                "conv_id": conv_id,
                "segment": segment,
                "window_no": window_no,
                **_build_window(context, new_turns),
            }
            for (conv_id, segment), group in groupby(
                _tokenize_turns(batches, encoder), attrgetter("segment_key")
            )
            for window_no, (context, new_turns) in enumerate(
                _split_into_windows(group, budget)
            )
        )
        return _to_record_batches(windows, _WINDOWS_SCHEMA)

    return (
        rows.withColumn("is_context", lit(False))
        .unionByName(
            _carry_over_context(rows, budget.history_turns).withColumn(
                "is_context", lit(True)
            )
        )
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", *_TURN_SORT_COLUMNS)
        .mapInArrow(format_partition, from_arrow_schema(_WINDOWS_SCHEMA))
        .withColumn("over_budget", col("n_tokens") > budget.max_tokens)
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute counts and digests of the turns and targets parsed from each conversation's windows.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a line feed, and
    ``loss_sha256`` hashes the concatenated targets. A digest must be computed sequentially, so each
    conversation streams through a single task, one window at a time.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in rebatch_by_text_size(batches) for row in batch.to_pylist()
        )
        digests = (
            {"conv_id": key, **_digest_conversation(group)}
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        return _to_record_batches(digests, _DIGESTS_SCHEMA)

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "window_no"
    )
    return sorted_windows.mapInArrow(
        audit_partition, from_arrow_schema(_DIGESTS_SCHEMA)
    )


def render_turn(role: str, text: str) -> str:
    """Wrap a turn in its role markers, escaping embedded control tokens and appending a newline."""
    opener, closer = ROLE_MARKERS.get(role) or (f"[ROLE]{_escape(role)}[/ROLE]", "</s>")
    return f"{opener}{_escape(text)}{closer}\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn formatted by :func:`render_turn`."""
    role_by_opener = {opener: role for role, (opener, _) in ROLE_MARKERS.items()}
    parts = iter(_CONTROL_TOKEN_PATTERN.split(formatted)[1:])
    for opener in parts:
        if (role := role_by_opener.get(opener)) is None:
            role, _ = _unescape(next(parts)), next(parts)
        text, _, _ = next(parts), next(parts), next(parts)
        yield role, _unescape(text)


def _escape(text: str) -> str:
    return _NEEDS_ESCAPE_PATTERN.sub(lambda match: "\\" + _ESCAPES[match[0]], text)


def _unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: _UNESCAPES[match[1]], text)


def _assign_segments(rows: DataFrame, segment_turns: int) -> DataFrame:
    """Add a ``segment`` column, ranking turns only in conversations that need multiple segments."""
    long_convs = materialize(
        rows.groupBy("conv_id").count().where(col("count") > segment_turns)
    )
    if long_convs.isEmpty():
        return rows.withColumn("segment", lit(0).cast("long"))
    long_conv_turns = split_by_key_bitmap(rows, long_convs, "conv_id")[0].join(
        long_convs, "conv_id", "left_semi"
    )
    long_conv_turns = long_conv_turns.withColumn(
        "block", expr(f"turn div {segment_turns}")
    )
    ranked = with_row_number(
        long_conv_turns, ["conv_id"], "block", _TURN_SORT_COLUMNS, "rank"
    )
    ranked = materialize(
        ranked.selectExpr(*rows.columns, f"rank div {segment_turns} AS segment")
    )
    return (
        prefiltered_anti_join(rows, long_convs, "conv_id")
        .withColumn("segment", lit(0))
        .unionByName(ranked)
    )


def _carry_over_context(rows: DataFrame, history_turns: int) -> DataFrame:
    """Copy the conversation's first system turn and the previous segment's last non-system turns to later segments."""
    previous_segment = lag("segment").over(
        Window.partitionBy("conv_id").orderBy("segment")
    )
    segments = rows.select("conv_id", "segment").distinct()
    successors = segments.select(
        "conv_id", col("segment").alias("sequel"), previous_segment.alias("segment")
    )
    successors = materialize(successors.dropna())
    candidates, _ = split_by_key_bitmap(rows, successors, "conv_id")
    system_turns = first_per_group(
        candidates.where("role = 'system'"), ["conv_id"], _TURN_SORT_COLUMNS
    )
    latest_first = [desc(name) for name in _TURN_SORT_COLUMNS]
    history = top_n_per_group(
        candidates.where("role != 'system'"),
        ["conv_id", "segment"],
        latest_first,
        history_turns,
    )
    return (
        system_turns.join(successors.drop("segment"), "conv_id")
        .where("segment < sequel")
        .unionByName(history.drop("rank_no").join(successors, ["conv_id", "segment"]))
        .selectExpr("conv_id", *_TURN_SORT_COLUMNS, "sequel AS segment")
    )


def _tokenize_turns(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], TextEncoder]
) -> Iterator[_Turn]:
    for batch in rebatch_by_text_size(batches):
        columns = batch.to_pydict()
        rendered = list(map(render_turn, columns["role"], columns["text"]))
        token_counts = np.diff(encoder().encode(pa.array(rendered))[1]).tolist()
        keys = zip(columns["conv_id"], columns["segment"])
        yield from map(
            _Turn, keys, columns["is_context"], columns["role"], rendered, token_counts
        )


def _split_into_windows(
    turns: Iterable[_Turn], budget: TokenBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield each window's context and new turns, splitting where the token prefix sum would exceed its limit."""
    system_turns = []
    history = deque(maxlen=budget.history_turns)
    context = []
    new_turns = []
    prefix_sum = 0
    limit = 0
    for turn in turns:
        if not turn.is_context:
            if new_turns and prefix_sum + turn.tokens > limit:
                yield context, new_turns
                new_turns = []
            if not new_turns:
                history_limit = min(
                    budget.history_tokens,
                    budget.max_tokens - _total_tokens(system_turns) - turn.tokens,
                )
                n_history = sum(
                    total <= history_limit
                    for total in accumulate(t.tokens for t in reversed(history))
                )
                context = system_turns + list(history)[len(history) - n_history :]
                limit = prefix_sum + budget.max_tokens - _total_tokens(context)
            new_turns.append(turn)
            prefix_sum += turn.tokens
        if turn.role != "system":
            history.append(turn)
        elif not system_turns:
            system_turns = [turn]
    yield context, new_turns


def _total_tokens(turns: Iterable[_Turn]) -> int:
    return sum(turn.tokens for turn in turns)


def _build_window(context: list[_Turn], new_turns: list[_Turn]) -> dict:
    opener, closer = ROLE_MARKERS["assistant"]
    turns = context + new_turns
    offsets = list(accumulate((len(turn.rendered) for turn in turns), initial=0))
    return {
        "n_tokens": _total_tokens(turns),
        "n_repeated": len(context),
        "text": "".join(turn.rendered for turn in turns),
        "loss_spans": [
            {"start": offsets[i] + len(opener), "end": offsets[i + 1] - len(closer) - 1}
            for i in range(len(context), len(turns))
            if turns[i].role == "assistant"
        ],
    }


def _digest_conversation(windows: Iterable[dict]) -> dict:
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in list(parse_turns(window["text"]))[window["n_repeated"] :]:
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = _unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema) for chunk in batched(rows, 512)
    )
