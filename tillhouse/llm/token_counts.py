"""Count tokens by field or section without encoding the parts separately.

Counts for separately encoded parts don't sum to the document total, because tokens merge across
boundaries. Instead, each document is encoded once, every token is mapped back to its character
span, and those spans are interval-joined to the sections. A token that overlaps several sections is
assigned by an explicit attribution rule. Everything runs map-side, with no shuffle.
"""

from collections.abc import Sequence
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    is_run_start,
    build_struct_lists,
    records,
)
from tillhouse.llm.batches import make_text_udf
from tillhouse.llm.tokenizer import Tokenizer

AttributionRule = Literal["first", "last", "majority", "proportional"]

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "struct<n_tokens: long, n_crossing: long, n_unattributed: long,"
    " sections: array<struct<name: string, start: long, end: long, tokens: double>>>"
)


def count_tokens(
    text: Column,
    sections: Column,
    tokenizer: Tokenizer,
    rule: AttributionRule = "majority",
) -> Column:
    """Return a struct of ``n_tokens`` and the ``tokens`` in each ``(name, start, end)`` section.

    ``n_crossing`` counts tokens that overlap multiple sections. ``rule`` attributes each to the
    ``"first"`` or ``"last"`` such section in the list, to the one with the ``"majority"`` of its
    characters (the first on a tie), or to all of them in ``"proportional"`` fractions.
    ``n_unattributed`` counts tokens that overlap no section. Under every rule, the section counts
    and ``n_unattributed`` sum to ``n_tokens``.

    Sections may overlap, leave gaps or be empty, and are clipped to the text. Null offsets count as
    0, a null list as no sections, and a null text as empty.
    """
    if rule not in ("first", "last", "majority", "proportional"):
        raise ValueError(f"Unknown rule {rule!r}")
    attribute_fn = partial(_attribute_tokens, tokenizer=tokenizer, rule=rule)
    return make_text_udf(attribute_fn, _COUNTS_SCHEMA)(
        text, sections.cast(_SECTIONS_SCHEMA)
    )


def concat_fields(
    col_names: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated columns and one section per column. Nulls are treated as empty."""
    fields = [coalesce(col(name).cast("string"), lit("")) for name in col_names]
    sections, start = [], lit(0)
    for name, field in zip(col_names, fields):
        sections.append(_make_section(name, start, start + F.length(field)))
        start = start + F.length(field) + len(separator)
    return concat_ws(separator, *fields), array(*sections)


def split_sections(text: Column) -> Column:
    """Split plain text into contiguous sections: the first sentence, the body and the last line."""
    length = F.length(text)
    lead_end = F.length(regexp_extract(text, r"(?s)\A.*?(?:[.!?] |\n|\z)", 0))
    last_line = when(text.contains("\n"), substring_index(text, "\n", -1)).otherwise("")
    body_end = length - F.length(last_line)
    return array(
        _make_section("lead", lit(0), lead_end),
        _make_section("body", lead_end, body_end),
        _make_section("closing", body_end, length),
    )


def _make_section(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _attribute_tokens(
    texts: list[str], sections: pa.Array, tokenizer: Tokenizer, rule: AttributionRule
) -> pa.Array:
    spans = [tokenizer.spans(text) for text in texts]
    token_counts = np.array([doc_spans.shape[1] for doc_spans in spans])
    lengths = np.array([len(text) for text in texts])
    token_to_doc = np.repeat(np.arange(len(texts)), token_counts)
    token_starts, token_ends = (
        np.hstack(spans) + sizes_to_offsets(lengths)[token_to_doc]
    )

    section_to_doc = np.repeat(
        np.arange(len(texts)), sections.value_lengths().fill_null(0).to_numpy()
    )
    names, *offsets = sections.flatten().flatten()
    local_starts, local_ends = (
        offset.fill_null(0).to_numpy().clip(0, lengths[section_to_doc])
        for offset in offsets
    )
    starts, ends = sizes_to_offsets(lengths)[section_to_doc] + [
        local_starts,
        local_ends,
    ]

    first_token = np.searchsorted(token_ends, starts, "right")
    end_token = np.where(
        starts < ends, np.searchsorted(token_starts, ends), first_token
    )
    section_idx, token_idx = expand_ranges(first_token, end_token)
    sections_per_token = np.bincount(token_idx, minlength=len(token_to_doc))
    is_crossing = sections_per_token[token_idx] > 1
    exclusive_counts = np.bincount(
        section_idx[~is_crossing], minlength=len(section_to_doc)
    )
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]
    overlaps = np.minimum(token_ends[token_idx], ends[section_idx])
    overlaps -= np.maximum(token_starts[token_idx], starts[section_idx])
    crossing_counts = np.bincount(
        section_idx,
        _attribution_weights(rule, token_idx, section_idx, overlaps),
        len(section_to_doc),
    )
    return records(
        n_tokens=token_counts,
        n_crossing=np.bincount(
            token_to_doc[sections_per_token > 1], minlength=len(texts)
        ),
        n_unattributed=np.bincount(
            token_to_doc[sections_per_token == 0], minlength=len(texts)
        ),
        sections=build_struct_lists(
            section_to_doc,
            len(texts),
            name=names,
            start=local_starts,
            end=local_ends,
            tokens=exclusive_counts + crossing_counts,
        ),
    )


def _attribution_weights(
    rule: AttributionRule,
    token_idx: np.ndarray,
    section_idx: np.ndarray,
    overlaps: np.ndarray,
) -> np.ndarray:
    """Return the fraction of a token attributed to each section that it overlaps."""
    if rule == "proportional":
        return overlaps / np.bincount(token_idx, overlaps)[token_idx]
    sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlaps}[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    weights = np.zeros(len(token_idx))
    weights[order] = is_run_start(token_idx[order])
    return weights
