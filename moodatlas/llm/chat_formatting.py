"""Render conversations as training text that is verified to round-trip to the original turns."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from moodatlas.llm.batches import Batches
from moodatlas.llm.chat_grammar import ChatTemplate, unescape
from moodatlas.llm.expressions import text_or_empty
from moodatlas.llm.running_totals import compute_running_totals
from moodatlas.operators.execution import with_column_once
from moodatlas.operators.lookups import join_null_safe, lookup_side
from moodatlas.workspace import materialize

DEFAULT_TEMPLATE = ChatTemplate()
MAX_PART_BYTES = 1 << 20
_TURN_OVERHEAD_BYTES = 64

_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RENDERED = pa.struct(
    {"text": pa.string(), "loss_spans": _SPANS, "n_escaped_turns": pa.int32()}
)
_TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_PARSED = pa.struct({"turns": _TURNS, "loss_text": pa.string()})


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    loss_roles: Collection[str] = ("assistant",),
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows, escaping only where needed to round-trip.

    Returns ``conv_id``, ``part``, ``is_whole``, the rendered ``text``, ``n_escaped_turns``, and
    ``loss_spans``: the half-open code point ranges covering the text of ``loss_roles`` turns.
    Each conversation produces one row with ``part`` 0, unless it exceeds ``max_part_bytes``. It is
    then split at turn boundaries into ordered parts of about that size, which are rendered by
    separate tasks. A single turn is never split.

    A null text or role is treated as empty, a null ``turn`` sorts last, and rows with a null
    ``conv_id`` form one conversation. Rows with duplicate turn numbers are all kept, ordered by
    role and text. Extra columns are ignored, and empty input returns an empty result.
    """

    def render_part(rows: list[dict]) -> dict:
        chat, n_escaped = template.render([(row["role"], row["text"]) for row in rows])
        spans = [
            (turn.start, turn.end)
            for turn in template.parse(chat)
            if turn.role in loss_roles
        ]
        return {"text": chat, "loss_spans": spans, "n_escaped_turns": n_escaped}

    @F.arrow_udf(from_arrow_type(_RENDERED))
    def render(parts: pa.Array) -> pa.Array:
        return pa.array([render_part(part.as_py()) for part in parts], _RENDERED)

    normalized = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("is_unnumbered", "turn", "role", "text"))
    )
    keys = ("conv_id", "part", "is_whole")
    parts = (
        _with_parts(normalized, max_part_bytes)
        .groupBy(*keys)
        .agg(sorted_turns.alias("turns"))
    )
    # The generator prevents Spark from collapsing the Python UDF into the aggregate.
    aggregated = with_column_once(parts, "turns", F.col("turns"))
    return aggregated.select(*keys, render("turns").alias("chat")).select(
        *keys, "chat.*"
    )


def _with_parts(df: DataFrame, max_part_bytes: int) -> DataFrame:
    """Add ``part`` and ``is_whole``, limiting each part to roughly ``max_part_bytes``."""
    size = (
        F.octet_length("role").cast("bigint")
        + F.octet_length("text")
        + _TURN_OVERHEAD_BYTES
    )
    chat_sizes = df.groupBy("conv_id").agg(F.sum(size).alias("size"))
    oversized = materialize(
        chat_sizes.where(F.col("size") > max_part_bytes), "long-chats"
    )
    defaults = {"part": F.lit(0).cast("bigint"), "is_whole": F.lit(True)}
    if oversized.isEmpty():
        return df.withColumns(defaults)

    offsets = compute_running_totals(oversized, ["conv_id"], "size").rows
    offsets = lookup_side(
        offsets.select("conv_id", F.col("weight_before").alias("start"))
    )
    # A unique tiebreaker allows even identical rows to be split across parts.
    sized = join_null_safe(df, offsets, ["conv_id"]).withColumns(
        {"size": size, "serial": F.monotonically_increasing_id()}
    )
    totals = compute_running_totals(
        materialize(sized, "long-turns"), [*df.columns, "serial"], "size"
    )
    part = F.floor((F.col("weight_before") - F.col("start")) / max_part_bytes)
    split = totals.rows.select(
        *df.columns, part.alias("part"), F.lit(False).alias("is_whole")
    )
    return (
        join_null_safe(df, offsets, ["conv_id"], "left_anti")
        .withColumns(defaults)
        .union(split)
    )


def parse_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_chats`` using only its ``text`` and ``loss_spans`` columns.

    Adds ``turns``, an array of role and text structs, and ``loss_text``, the unescaped text covered
    by the loss mask. Text that does not match the grammar fails the job.
    """

    def parse_part(chat: str, spans: list[dict]) -> dict:
        return {
            "turns": [(turn.role, turn.text) for turn in template.parse(chat)],
            "loss_text": "".join(
                unescape(chat[span["start"] : span["end"]]) for span in spans
            ),
        }

    @F.arrow_udf(from_arrow_type(_PARSED))
    def parse(texts: pa.Array, masks: pa.Array) -> pa.Array:
        results = [
            parse_part(chat.as_py(), spans.as_py()) for chat, spans in zip(texts, masks)
        ]
        return pa.array(results, _PARSED)

    parsed = parse("text", "loss_spans")
    return chats.withColumns({field.name: parsed[field.name] for field in _PARSED})


def chat_digests(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse each formatted conversation and compute checksums to reconcile against its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line feed, text, line feed per
    turn), ``loss_chars`` and ``loss_sha256`` (over the unescaped text covered by the loss mask) and
    ``formatted_chars``. SHA-256 cannot be computed in parallel, so the parts of a split
    conversation are hashed incrementally, in order.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def compute_digests(parts: DataFrame) -> DataFrame:
        return parts.select(
            "conv_id",
            "n_turns",
            F.sha2("listing", 256).alias("turns_sha256"),
            "loss_chars",
            F.sha2("loss_text", 256).alias("loss_sha256"),
            "formatted_chars",
        )

    def build_digest_inputs(parts: DataFrame) -> DataFrame:
        return parse_chats(parts, template).select(
            "conv_id",
            "part",
            F.array_join(F.transform("turns", serialize_turn), "").alias("listing"),
            "loss_text",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.length("loss_text").cast("bigint").alias("loss_chars"),
            F.length("text").cast("bigint").alias("formatted_chars"),
        )

    unsplit = compute_digests(build_digest_inputs(chats.where("is_whole")))
    parts = build_digest_inputs(chats.where(~F.col("is_whole")))
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit.unionByName(
        sorted_parts.mapInArrow(_digest_parts, unsplit.schema.toNullable())
    )


def _digest_parts(batches: Batches) -> Batches:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["listing"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"]
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], pa.int64()),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
        )
