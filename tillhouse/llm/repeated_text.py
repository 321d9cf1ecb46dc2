"""Deduplicate paragraphs, lines or sentences across a corpus, keeping the first occurrence.

Each unit is normalized to its words, ignoring case, punctuation and whitespace, and hashed to 128
bits. Hashes are aggregated with a map-side minimum, so even the most frequent line shuffles only
one row per task. First occurrences are joined back to their documents; all other units are
duplicates.
"""

from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.arrays import (
    expand_ranges,
    is_run_start,
    build_struct_lists,
    splitmix64,
)
from tillhouse.llm.batches import make_text_udf
from tillhouse.llm.frames import (
    hash_key,
    repartition_if_small,
    text_or_empty,
    with_lookup,
)
from tillhouse.llm.words import FULL_STOP, IDEOGRAPH, NEWLINE, Words
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import unique_column_name

DedupUnit = Literal["paragraph", "line", "sentence", "passage"]

# Shorter sentences are merged into the next one, as they match by chance and may be abbreviations.
MIN_SENTENCE_WORDS = 4

# Runs of at least this many words without a sentence boundary are split by winnowing.
WINNOWING_WINDOW_WORDS = 24

_WINDOWS_PER_CHUNK = 2**16
_UNITS_SCHEMA = (
    "array<struct<high: long, low: long, start: int, end: int, words_so_far: int>>"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def deduplicate_text(
    docs: DataFrame,
    unit: DedupUnit = "line",
    min_words: int = 1,
    rank: str = "doc_id",
    output_col: str = "deduplicated",
    *,
    whole_lines: bool = False,
) -> DataFrame:
    """Add an ``output_col`` struct with the deduplicated ``text`` and the ``removed`` spans.

    Span offsets refer to the original text. The first occurrence of each unit is kept, ordered by
    the ``rank`` column (nulls last, ties broken by document hash) and then by offset. A run of
    consecutive duplicates is removed, along with its trailing separators, if it has at least
    ``min_words`` words.

    ``"sentence"`` also splits lines at sentence boundaries, which detects text copied into the
    middle of a line. ``"passage"`` additionally splits long sentences at content-defined
    boundaries, so all copies are split the same way. The resulting chunks can be short, so use it
    with ``min_words`` greater than ``WINNOWING_WINDOW_WORDS``.

    If ``whole_lines`` is true, duplicate lines are also removed, regardless of length. The struct
    then includes ``removed_lines``: the spans removed only by this rule.

    Units without words are never removed, and null text stays null. Rows with the same id, rank
    and text are treated as one document and get the same result.
    """
    if unit not in get_args(DedupUnit):
        raise ValueError(f"Unknown unit {unit!r}")
    tiebreak = xxhash64("doc_id", text_or_empty())
    empty_spans = array().cast(_SPANS_SCHEMA)
    spans_df = _find_duplicate_spans(docs, unit, min_words, rank, tiebreak).toDF(
        "key", "runs"
    )
    span_fields = {"removed": coalesce("runs", empty_spans)}
    if whole_lines:
        line_spans_df = _find_duplicate_spans(docs, "line", 1, rank, tiebreak).toDF(
            "key", "lines"
        )
        spans_df = spans_df.join(line_spans_df, "key", "full")
        span_fields["removed_lines"] = _subtract_spans(
            coalesce("lines", empty_spans), span_fields["removed"]
        )
    lookup_df = spans_df.select(
        "key", struct(*(field.alias(name) for name, field in span_fields.items()))
    )

    duplicates_col = unique_column_name("found", docs)
    spans_col = unique_column_name("spans", docs)
    removed_spans = [
        coalesce(col(duplicates_col)[name], empty_spans).alias(name)
        for name in span_fields
    ]
    joined_df = with_lookup(
        docs, hash_key(col(rank), tiebreak), lookup_df, duplicates_col
    )
    joined_df = joined_df.withColumn(spans_col, sort_array(concat(*removed_spans)))
    text = when(col(duplicates_col).isNull(), col("text")).otherwise(
        _remove_spans(col(spans_col))
    )
    return joined_df.withColumn(
        output_col, struct(text.alias("text"), *removed_spans)
    ).drop(duplicates_col, spans_col)


def _find_duplicate_spans(
    docs: DataFrame, unit: DedupUnit, min_words: int, rank: str, tiebreak: Column
) -> DataFrame:
    """Find duplicate runs of at least ``min_words`` words, keyed by a hash of rank and tiebreak."""
    units = make_text_udf(lambda texts: _extract_units(texts, unit), _UNITS_SCHEMA)(
        text_or_empty()
    )
    extracted_df = repartition_if_small(docs).select(rank, tiebreak, units)
    units_df = materialize(extracted_df.toDF("rank", "tiebreak", "units"))
    doc_key = struct("rank", "tiebreak").alias("document")
    return (
        units_df.select(doc_key, "units.start", "units.end", "units.words_so_far")
        .dropDuplicates(["document"])
        .join(_find_first_occurrences(units_df), "document", "left")
        .select(
            "document.*", explode(array(_duplicate_run_spans(min_words))).alias("spans")
        )
        .filter(size("spans") > 0)
        .select(hash_key(col("rank"), col("tiebreak")), "spans")
    )


def _subtract_spans(spans: Column, excluded: Column) -> Column:
    """Return the parts of ``spans`` not covered by ``excluded``.

    Spans within each array must not overlap. An output span starts at the start of an input span
    or the end of an excluded span, and ends at the end of an input span or the start of an
    excluded span.
    """
    starts = sort_array(concat(spans.start, excluded.end))
    ends = sort_array(concat(spans.end, excluded.start))
    candidates = zip_with(starts, ends, lambda start, end: struct(start, end)).cast(
        _SPANS_SCHEMA
    )
    return F.filter(candidates, lambda span: span.start < span.end)


def _find_first_occurrences(units_df: DataFrame) -> DataFrame:
    """Return, per ``document``, the sorted indices of the units that are first occurrences."""
    sort_key = struct(
        col("rank").isNull().alias("unranked"), "rank", "tiebreak", "place"
    )
    return (
        units_df.select("rank", "tiebreak", posexplode("units").alias("place", "unit"))
        .groupBy("unit.high", "unit.low")
        .agg(F.min(sort_key).alias("first"))
        .groupBy(struct("first.rank", "first.tiebreak").alias("document"))
        .agg(sort_array(collect_list("first.place")).alias("firsts"))
    )


def _duplicate_run_spans(min_words: int) -> Column:
    """Return the spans of runs between first occurrences that have at least ``min_words`` words."""
    starts = col("start")
    ends = col("end")
    cumulative_words = col("words_so_far")

    def get_spans_between(kept_index: Column, next_kept_index: Column) -> Column:
        first, last = kept_index + 1, next_kept_index - 1
        word_count = get(cumulative_words, last) - coalesce(
            get(cumulative_words, kept_index), lit(0)
        )
        indices = sequence(first, last)
        start_indices = F.filter(
            indices, lambda i: (i == first) | (starts[i] != get(ends, i - 1))
        )
        end_indices = F.filter(
            indices, lambda i: (i == last) | (ends[i] != get(starts, i + 1))
        )
        spans = zip_with(
            start_indices, end_indices, lambda i, j: struct(starts[i], ends[j])
        )
        return when(word_count >= max(min_words, 1), spans)

    first_occurrences = coalesce("firsts", array())
    bounds = array_prepend(first_occurrences, -1), array_append(
        first_occurrences, size(starts)
    )
    return flatten(array_compact(zip_with(*bounds, get_spans_between))).cast(
        _SPANS_SCHEMA
    )


def _remove_spans(spans: Column) -> Column:
    """Remove the given spans from the ``text`` column. The spans must be sorted."""

    def get_preceding_text(span: Column, index: Column) -> Column:
        start = coalesce(get(spans, index - 1).end, lit(0))
        return substr("text", start + 1, span.start - start)

    suffix = substr("text", element_at(spans, -1).end + 1)
    return concat_ws("", transform(spans, get_preceding_text), suffix)


def _extract_units(texts: list[str], unit: DedupUnit) -> pa.Array:
    """Split each text into hashed units with offsets, skipping units that contain no words."""
    words = Words(texts)
    boundaries = np.union1d(words.text_bounds, _find_unit_boundaries(words, unit))
    word_bounds = np.searchsorted(words.starts, boundaries)
    nonempty_units = np.flatnonzero(np.diff(word_bounds))
    first_word = word_bounds[nonempty_units]
    end_word = word_bounds[nonempty_units + 1]
    positional_hashes = words.hashes + splitmix64(
        expand_ranges(np.zeros_like(first_word), end_word - first_word)[1]
    )
    text_indices = words.text_of[first_word]
    text_start = words.text_bounds[text_indices]
    text_end = words.text_bounds[text_indices + 1] - 1
    return build_struct_lists(
        text_indices,
        len(texts),
        high=np.add.reduceat(splitmix64(positional_hashes), first_word).view(np.int64),
        low=np.add.reduceat(splitmix64(~positional_hashes), first_word).view(np.int64),
        start=boundaries[nonempty_units] - text_start,
        end=np.minimum(boundaries[nonempty_units + 1], text_end) - text_start,
        words_so_far=end_word - words.bounds[text_indices],
    )


def _find_unit_boundaries(words: Words, unit: DedupUnit) -> np.ndarray:
    """Return the offsets at which a new unit starts."""
    line_starts = np.flatnonzero(words.kinds == NEWLINE) + 1
    if unit == "line":
        return line_starts
    if unit == "paragraph":
        return line_starts[
            ~is_run_start(np.cumsum(words.kinds > NEWLINE)[line_starts - 1])
        ]
    terminator_ends = np.flatnonzero(words.kinds == FULL_STOP) + 1
    has_space_after = words.kinds[terminator_ends] <= NEWLINE
    sentence_starts = (terminator_ends + has_space_after)[
        has_space_after | (words.kinds[terminator_ends] == IDEOGRAPH)
    ]
    candidates = np.union1d(line_starts, sentence_starts)
    word_counts = np.diff(np.searchsorted(words.starts, candidates), prepend=0)
    boundaries = np.union1d(line_starts, candidates[word_counts >= MIN_SENTENCE_WORDS])
    return (
        boundaries
        if unit == "sentence"
        else np.union1d(boundaries, _find_winnowing_boundaries(words, boundaries))
    )


def _find_winnowing_boundaries(
    words: Words, sentence_boundaries: np.ndarray
) -> np.ndarray:
    """Return the offsets of the words that have the minimum hash in a sliding window.

    Windows contain ``WINNOWING_WINDOW_WORDS`` words and never cross a sentence boundary. As in
    winnowing (Schleimer et al., 2003), selection depends only on nearby words, so duplicate text is
    split the same way wherever it starts.
    """
    word_bounds = np.append(0, np.searchsorted(words.starts, sentence_boundaries))
    _, window_starts = expand_ranges(
        word_bounds[:-1], word_bounds[1:] - WINNOWING_WINDOW_WORDS + 1
    )
    if not len(window_starts):
        return window_starts
    is_boundary = np.zeros(len(words), bool)
    for chunk in np.array_split(
        window_starts, len(window_starts) // _WINDOWS_PER_CHUNK + 1
    ):
        windows = sliding_window_view(words.hashes, WINNOWING_WINDOW_WORDS)[chunk]
        is_boundary[chunk + windows.argmin(axis=1)] = True
    is_boundary[word_bounds[word_bounds < len(words)]] = False
    return words.starts[is_boundary]
