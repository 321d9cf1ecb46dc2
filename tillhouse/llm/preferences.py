"""Format preference pairs as a shared prompt and two completions with loss masks.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. The two special tokens use the first
ids after the vocabulary. No text encodes to these ids, so message content cannot inject a turn
boundary into the token ids. Turns are encoded independently, so the prompt has the same token ids
for both completions.
"""

from collections.abc import Callable
from functools import cache
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    floor,
    greatest,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.frames import text_or_empty, with_lookup
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import rank_all

Turn = tuple[str, str]
"""A conversation turn as a ``(role, text)`` tuple."""

SIDES = ("chosen", "rejected")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 1024

_PAIRS_PER_CHUNK = 256
_EXAMPLE_SCHEMA = (
    "struct<prompt_turns: int, prompt: string, prompt_ids: array<int>,"
    " chosen: string, chosen_ids: array<int>, chosen_mask: array<boolean>,"
    " rejected: string, rejected_ids: array<int>, rejected_mask: array<boolean>>"
)


def format_preferences(
    turns: DataFrame, tokenizer: Tokenizer, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``pair_id``, ``part`` and the ``build_preference_example`` fields for each pair.

    ``turns`` has one ``(pair_id, side, turn, role, text)`` row per turn of each side. Each pair
    produces one row with ``part`` 0, unless a side has more than ``turns_per_part`` turns. Such
    pairs are split into multiple parts so that no task collects an unbounded conversation.
    Concatenate the parts' prompts and completions to reconstruct the pair.

    Duplicate rows are dropped. Turns are ordered by turn number (nulls first), role and text.
    Rows with a null ``pair_id``, or a ``side`` other than chosen or rejected, are ignored.
    """
    valid_turns = turns.filter(
        col("pair_id").isNotNull() & col("side").isin(*SIDES)
    ).select("pair_id", "side", "turn", "role", text_or_empty().alias("text"))
    is_long = (
        greatest(*(count_if(col("side") == side) for side in SIDES)) > turns_per_part
    )
    long_pairs = (
        valid_turns.groupBy("pair_id").agg(is_long.alias("is_long")).filter("is_long")
    )
    parts = []
    if not long_pairs.isEmpty():
        flagged_turns = with_lookup(valid_turns, col("pair_id"), long_pairs, "is_long")
        parts.append(
            _split_long_pairs(
                flagged_turns.filter("is_long").drop("is_long"), turns_per_part
            )
        )
        valid_turns = flagged_turns.filter(col("is_long").isNull())
    short_pairs = _aggregate_turns(valid_turns.withColumn("part", lit(0).cast("long")))
    parts.append(short_pairs.withColumn("has_forked", lit(False)))
    example = build_preference_example(*map(col, SIDES), tokenizer, col("has_forked"))
    return (
        union_all(parts)
        .withColumn("example", example)
        .select("pair_id", "part", "example.*")
    )


def build_preference_example(
    chosen: Column,
    rejected: Column,
    tokenizer: Tokenizer,
    has_diverged: Column | None = None,
) -> Column:
    """Build a training example from two arrays of turns with ``role`` and ``text`` fields.

    ``prompt`` is the rendered longest common prefix, which has ``prompt_turns`` turns. ``chosen``
    and ``rejected`` are the rendered completions. Each has an ``_ids`` field of token ids, and each
    completion has a ``_mask`` loss mask that is true for the text and end token of assistant turns.
    If ``has_diverged`` is true, the conversations differ in an earlier part and the prompt is empty.

    Roles are trimmed and lowercased; null arrays, roles and texts are treated as empty. Identical
    conversations produce two empty completions. If one conversation is a prefix of the other, its
    completion is empty.
    """
    spark_type = DataType.fromDDL(_EXAMPLE_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def build_examples(
        chosen_turns: pa.Array, rejected_turns: pa.Array, diverged: pa.Array
    ) -> pa.Array:
        sides = [_to_conversations(chosen_turns), _to_conversations(rejected_turns)]
        encode = cache(tokenizer.encode)
        prefix_lengths = [
            0 if pair_diverged else _common_prefix_length(left, right)
            for left, right, pair_diverged in zip(*sides, diverged.to_pylist())
        ]
        prompts = [turns[:length] for turns, length in zip(sides[0], prefix_lengths)]
        fields = [
            pa.array(prefix_lengths, pa.int32()),
            *_render_conversations(prompts, tokenizer, encode)[:2],
        ]
        for side in sides:
            completions = [
                turns[length:] for turns, length in zip(side, prefix_lengths)
            ]
            fields += _render_conversations(completions, tokenizer, encode)
        return pa.StructArray.from_arrays(fields, spark_type.names).cast(arrow_type)

    @arrow_udf(spark_type)
    def render(
        chosen_turns: pa.Array, rejected_turns: pa.Array, diverged: pa.Array
    ) -> pa.Array:
        starts = range(0, len(chosen_turns) or 1, _PAIRS_PER_CHUNK)
        slices = (slice(start, start + _PAIRS_PER_CHUNK) for start in starts)
        return pa.concat_arrays(
            [
                build_examples(chosen_turns[s], rejected_turns[s], diverged[s])
                for s in slices
            ]
        )

    diverged = lit(False) if has_diverged is None else has_diverged
    return render(_normalize_turns(chosen), _normalize_turns(rejected), diverged)


def _split_long_pairs(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long pairs into parts, flagging those whose sides diverged in an earlier part."""
    pair_id, side = col("pair_id"), col("side")
    ranked_turns = rank_all(turns.distinct(), turns.columns)
    min_rank_exprs = (F.min(when(side == name, col("rank"))) for name in SIDES)
    min_ranks = ranked_turns.groupBy(pair_id).agg(array(*min_rank_exprs))
    turn_index = col("rank") - col("firsts")[(side == SIDES[1]).cast("int")]
    joined_turns = with_lookup(ranked_turns, pair_id, min_ranks, "firsts")
    parts = materialize(
        _aggregate_turns(
            joined_turns.withColumn("part", floor(turn_index / turns_per_part))
        )
    )
    differing_parts = parts.filter(
        _normalize_turns(col("chosen")) != _normalize_turns(col("rejected"))
    )
    joined_parts = with_lookup(
        parts, pair_id, differing_parts.groupBy(pair_id).min("part"), "fork"
    )
    return joined_parts.select(
        *parts.columns, (col("part") > col("fork")).alias("has_forked")
    )


def _aggregate_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's distinct turns into a sorted array, with one row per pair and part."""
    turn = struct("turn", "role", "text")
    turn_sets = [collect_set(when(col("side") == side, turn)) for side in SIDES]
    sorted_turns = [
        sort_array(turn_set).alias(side) for turn_set, side in zip(turn_sets, SIDES)
    ]
    return turns.groupBy("pair_id", "part").agg(*sorted_turns)


def _normalize_turns(turns: Column) -> Column:
    def normalize(turn: Column) -> Column:
        role = coalesce(lower(trim(turn.role)), lit(""))
        return struct(role.alias("role"), coalesce(turn.text, lit("")).alias("text"))

    return coalesce(transform(turns, normalize), array())


def _to_conversations(column: pa.Array) -> list[list[Turn]]:
    roles, texts = (
        [
            raw.decode(errors="replace")
            for raw in field.cast(pa.large_binary()).to_numpy(False)
        ]
        for field in column.flatten().flatten()
    )
    turns = list(zip(roles, texts))
    offsets = sizes_to_offsets(column.value_lengths().to_numpy())
    return [turns[start:end] for start, end in pairwise(offsets)]


def _common_prefix_length(left: list[Turn], right: list[Turn]) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))


def _render_conversations(
    conversations: list[list[Turn]],
    tokenizer: Tokenizer,
    encode: Callable[[str], np.ndarray],
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the rendered text, token ids and loss mask of each conversation."""
    start_id, end_id = np.array([[0], [1]], np.uint32) + tokenizer.size
    texts = []
    segments = []
    segment_mask = []
    segment_bounds = [0]
    for turns in conversations:
        texts.append(
            "".join(f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns)
        )
        for role, text in turns:
            segments += (
                start_id,
                encode(f"{role}\n"),
                encode(text),
                end_id,
                encode("\n"),
            )
            segment_mask += (
                False,
                False,
                role == TRAINED_ROLE,
                role == TRAINED_ROLE,
                False,
            )
        segment_bounds.append(len(segments))
    sizes = np.fromiter(map(len, segments), int)
    offsets = sizes_to_offsets(sizes)[segment_bounds].astype(np.int32)
    token_ids = np.concatenate(segments or [[]]).astype(np.int32)
    loss_mask = np.array(segment_mask, bool).repeat(sizes)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, pa.array(values))
        for values in (token_ids, loss_mask)
    )
    return pa.array(texts, pa.string()), *list_arrays
