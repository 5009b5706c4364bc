"""Format conversations as training windows that fit a token budget.

Windows contain only complete turns. Each starts with the conversation's leading system turn, if
there is one, and repeats a few earlier turns as history. Repeated turns are masked out of the
loss, so every assistant turn is a training target exactly once.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from seismolake.llm.chat_template import END, RenderedTurn, parse, render, unescape
from seismolake.llm.words import split_batches
from seismolake.operators.ordered import with_range_slice, with_running_aggregates
from seismolake.operators.sizing import materialize_lookup
from seismolake.storage import materialize

_TEXT_SCHEMA = (
    "first_turn long, repeated_turns int, out_of int, text string, "
    "loss_spans array<struct<start: int, end: int>>"
)
_WINDOW_SCHEMA = f"{_TEXT_SCHEMA}, input_ids array<int>, loss_mask array<boolean>, over_budget boolean"
_AUDIT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class WindowSettings:
    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    """A window repeats as many complete turns as both history limits allow."""
    segment_turns: int = 1024
    """Turns per segment. Longer conversations span tasks; each segment starts a new window."""

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than segment_turns"
            )


def format_conversations(
    turns_df: DataFrame,
    tokenizer: tiktoken.Encoding,
    settings: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Each window has its ``conv_id``, the zero-based index of its first new turn (``first_turn``)
    and the number of ``repeated_turns`` before it. ``loss_spans`` are the character ranges of the
    new assistant messages in ``text``. ``loss_mask`` marks their tokens in ``input_ids``, including
    each end token so that the model learns to stop. A turn too long for any window is never
    truncated; its window is flagged ``over_budget``. ``out_of`` is the conversation's window count,
    or null if the conversation fills a segment and may therefore continue in another task.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input produces an empty result.
    """
    normalized_df = turns_df.selectExpr(
        "struct(conv_id) AS conversation",  # The struct makes the join key null-safe
        "turn IS NULL AS unnumbered",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    sorted_df = (
        _assign_segments(normalized_df, settings)
        .repartition("conversation", "segment")
        .sortWithinPartitions("conversation", "segment", desc("carried"), *_TURN_ORDER)
        .select("conversation.conv_id", "segment", "carried", "role", "text")
    )
    tokenizer_bc = turns_df.sparkSession.sparkContext.broadcast(
        tokenizer
    )  # Large vocabulary

    def build_windows(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, segment), group in groupby(
            rows, itemgetter("conv_id", "segment")
        ):
            for window in _build_segment_windows(
                list(group), segment, tokenizer_bc.value, settings
            ):
                yield {"conv_id": conv_id, **window}

    return _map_sorted_rows(sorted_df, build_windows, _WINDOW_SCHEMA)


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums for reconciling windows with the source.

    ``turns_sha256`` hashes "role, newline, text, newline" for each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the unescaped text of all loss spans, and ``loss_chars`` is its length in
    code points. ``formatted_chars`` is the total length of the ``n_windows`` windows.

    Windows may arrive in any order. A conversation whose windows are contiguous in one partition
    is hashed map-side. Only the remaining conversations have their text shuffled, and they are
    streamed rather than collected in memory.
    """

    def audit_before_shuffle(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, window_count), group in groupby(
            rows, itemgetter("conv_id", "out_of")
        ):
            if (
                window_count
                and len(group := sorted(group, key=itemgetter("first_turn")))
                == window_count
            ):
                yield {"conv_id": conv_id, **_audit_conversation(group)}
            else:
                yield from group

    def audit_after_shuffle(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, audited), group in groupby(
            rows, itemgetter("conv_id", "n_windows")
        ):
            yield (
                next(group)
                if audited
                else {"conv_id": conv_id, **_audit_conversation(group)}
            )

    texts_df = windows_df.select("conv_id", *StructType.fromDDL(_TEXT_SCHEMA).names)
    partial_df = _map_sorted_rows(
        texts_df, audit_before_shuffle, f"{_TEXT_SCHEMA}, {_AUDIT_SCHEMA}"
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_sorted_rows(sorted_df, audit_after_shuffle, _AUDIT_SCHEMA)


def _map_sorted_rows(df: DataFrame, transform, columns_ddl: str) -> DataFrame:
    """Stream each partition through ``transform``, returning ``conv_id`` and the given columns."""
    conv_id_field = StructField("conv_id", df.schema["conv_id"].dataType)
    schema = StructType([conv_id_field, *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        for output_rows in batched(transform(rows), 128):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _assign_segments(df: DataFrame, settings: WindowSettings) -> DataFrame:
    """Add ``segment`` and copy system and history turns to later segments as ``carried`` rows."""
    segment_size = settings.segment_turns
    turn_counts_df = df.groupBy("conversation").count()
    long_ids_df = materialize_lookup(
        turn_counts_df.where(col("count") > segment_size).drop("count")
    )
    single_segment_exprs = (*df.columns, "0L AS segment", "false AS carried")
    if long_ids_df.isEmpty():
        return df.selectExpr(*single_segment_exprs)

    long_convs_df = df.join(long_ids_df, "conversation", "left_semi")
    sliced_df = with_range_slice(long_convs_df, ["conversation"], _TURN_ORDER)
    numbered_df = with_running_aggregates(
        sliced_df, ["conversation"], _TURN_ORDER, totals={"number": lit(1)}
    )
    segmented_df = materialize(
        numbered_df.withColumn("segment", expr(f"(number - 1) div {segment_size}"))
    )
    is_system = expr("number = 1 AND role = 'system'")
    history_df = segmented_df.where(
        ~is_system & (pmod(-col("number"), segment_size) < settings.history_turns)
    )
    later_segments_df = (
        segmented_df.where("segment > 0").select("conversation", "segment").distinct()
    )
    system_turns_df = later_segments_df.join(
        segmented_df.where(is_system).drop("segment"), "conversation"
    )
    return (
        df.join(long_ids_df, "conversation", "left_anti")
        .selectExpr(*single_segment_exprs)
        .union(segmented_df.selectExpr(*df.columns, "segment", "false"))
        .union(history_df.selectExpr(*df.columns, "segment + 1", "true"))
        .union(system_turns_df.selectExpr(*df.columns, "segment", "true"))
    )


def choose_spans(
    lengths: Sequence[int], start: int, token_budget: int, settings: WindowSettings
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(history_start, start, end)`` for each window covering the turns from ``start``."""
    offsets = [0, *accumulate(lengths)]
    while start < len(lengths):
        history_budget = max(
            min(settings.history_tokens, token_budget - lengths[start]), 0
        )
        history_start = max(
            bisect_left(offsets, offsets[start] - history_budget),
            start - settings.history_turns,
        )
        end = max(
            bisect_right(offsets, offsets[history_start] + token_budget) - 1, start + 1
        )
        yield history_start, start, end
        start = end


def _build_segment_windows(
    rows: list[dict],
    segment: int,
    tokenizer: tiktoken.Encoding,
    settings: WindowSettings,
) -> Iterator[dict]:
    turns = [render(row["role"], row["text"], tokenizer) for row in rows]
    n_carried = sum(row["carried"] for row in rows)
    # Later segments always receive their full history, so an extra carried turn is the system turn.
    has_system_turn = (
        n_carried > settings.history_turns if segment else turns[0].role == "system"
    )
    system_turns, turns = (turns[:1], turns[1:]) if has_system_turn else ([], turns)
    token_budget = settings.max_tokens - sum(len(turn.tokens) for turn in system_turns)
    turn_offset = segment * settings.segment_turns - n_carried + len(system_turns)

    lengths = [len(turn.tokens) for turn in turns]
    spans = [
        *choose_spans(
            lengths, max(n_carried - len(system_turns), 0), token_budget, settings
        )
    ] or [(0, 0, 0)]
    window_count = (
        len(spans) if segment == 0 and len(rows) < settings.segment_turns else None
    )
    for history_start, start, end in spans:
        is_first = segment == 0 and start == 0
        n_repeated = 0 if is_first else len(system_turns) + start - history_start
        window = _build_window(system_turns + turns[history_start:end], n_repeated)
        over_budget = len(window["input_ids"]) > settings.max_tokens
        first_turn = 0 if is_first else turn_offset + start
        yield {
            "first_turn": first_turn,
            "out_of": window_count,
            "over_budget": over_budget,
            **window,
        }


def _build_window(turns: list[RenderedTurn], n_repeated: int) -> dict:
    text, spans, tokens, mask = "", [], [], []
    for index, turn in enumerate(turns):
        is_target = turn.role == "assistant" and index >= n_repeated
        text += turn.header
        if is_target:
            spans.append({"start": len(text), "end": len(text) + len(turn.body)})
        text += turn.body + END
        tokens += turn.tokens
        mask += [False] * turn.header_tokens + [is_target] * (
            len(turn.tokens) - turn.header_tokens
        )
    return {
        "repeated_turns": n_repeated,
        "text": text,
        "loss_spans": spans,
        "input_ids": tokens,
        "loss_mask": mask,
    }


def _audit_conversation(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in parse(window["text"])[window["repeated_turns"] :]:
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target_text = unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target_text)
            loss_hash.update(target_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
