"""Mask personal identifiers and the correlated terms that could re-identify them.

Implements information-theoretic sanitization (Sánchez and Batet, 2016). An entity mentioned in n(e)
of N documents has information content IC(e) = log(N / n(e)). A term discloses
PMI(e; t) = log(N n(e, t) / (n(e) n(t))) of that, where n(t) documents contain the term and n(e, t)
contain it near the entity. A term's disclosure risk is its maximum PMI / IC over all entities. All
counts are exact and cover the whole corpus. There is no minimum pair frequency, so a word that only
occurs near one entity has a risk of 1.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline_outer,
    lit,
    log,
    min_by,
    struct,
    try_divide,
    when,
)

from tillhouse.llm.arrays import (
    expand_ranges,
    first_occurrence_mask,
    build_struct_lists,
    splitmix64,
)
from tillhouse.llm.batches import make_text_udf, iter_text_slices
from tillhouse.llm.frames import (
    hash_key,
    is_broadcastable,
    repartition_if_small,
    text_or_empty,
    with_lookup,
)
from tillhouse.llm.identifiers import normalize_identifier, find_identifiers
from tillhouse.llm.sieve import Sieve
from tillhouse.llm.words import Words, word_hashes
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import unique_column_name

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, mask: string>>"
_MASKED_SCHEMA = f"struct<text: string, spans: {_SPANS_SCHEMA}>"


@dataclass(frozen=True)
class SanitizationPolicy:
    """Protected entities and disclosure risk thresholds for sanitization.

    Attributes:
        generalize_at: minimum risk at which a term is replaced by a broader one.
        remove_at: minimum risk at which a term is removed.
        window: size of the context window, in words on each side of a mention.
        protected_words: single words to protect in addition to identifiers, such as diagnoses.
        taxonomy: mapping from each word to its parent. A term is generalized to its nearest
            ancestor that is neither protected nor risky, falling back to ``[term]``.
        everywhere: whether terms are also masked in documents that mention no protected entity.
    """

    generalize_at: float = 0.9
    remove_at: float = 0.99
    window: int = 10
    protected_words: Sequence[str] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False


def sanitize(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    output_col: str = "sanitized",
) -> DataFrame:
    """Add a struct column ``output_col`` with the sanitized ``text`` and the masked ``spans``.

    A span has a ``kind`` (email, ip, card, phone, protected or term), offsets in the original text
    and its ``mask``. Spans are ordered by start and then kind; where they overlap, the first mask
    covers them all. A null text stays null and has no spans. IDs are not used, so they may be null
    or duplicated, and each row counts as a document.

    If the risky terms are small enough to broadcast, texts are masked map-side regardless of corpus
    size. Otherwise a join locates the terms, and their spans are joined back to the texts.
    """
    term_masks = materialize(_assign_masks(find_risky_terms(docs, policy), policy))
    spans_col = unique_column_name("term_spans", docs)
    input_df = repartition_if_small(docs)
    if is_broadcastable(term_masks):
        masks = term_masks.toArrow().sort_by("term")

        def mask_with_lookup(texts: list[str]) -> list[tuple]:
            scan = _MentionScan(texts, policy, policy.everywhere)
            return _mask_texts(texts, scan.mentions, scan.spans_of(masks))

        masked = make_text_udf(mask_with_lookup, _MASKED_SCHEMA)(text_or_empty())
    else:

        def mask_with_spans(texts: list[str], term_spans: pa.Array) -> list[tuple]:
            return _mask_texts(texts, _find_mentions(texts, policy), term_spans)

        join_key = hash_key(text_or_empty())
        input_df = with_lookup(
            input_df, join_key, _find_term_spans(docs, term_masks, policy), spans_col
        )
        masked = make_text_udf(mask_with_spans, _MASKED_SCHEMA)(
            text_or_empty(), spans_col
        )
    result = struct(
        coalesce(masked.text, "text").alias("text"), masked.spans.alias("spans")
    )
    return input_df.withColumn(output_col, result).drop(spans_col)


def find_risky_terms(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return ``(term, risk)`` for each word hash with a risk of at least ``policy.generalize_at``.

    An entity mentioned in every document has zero information content and contributes no risk.
    """
    texts = repartition_if_small(docs).select(text_or_empty().alias("text"))
    pairs_udf = make_text_udf(
        lambda batch: _MentionScan(batch, policy, everywhere=False).neighbours(),
        "array<struct<entity: long, term: long>>",
    )
    cooccurrences = materialize(
        texts.select(inline_outer(pairs_udf("text")))
        .dropna()
        .groupBy("entity", "term")
        .agg(count("*").alias("together"))
    )
    mention_counts = cooccurrences.filter("term = entity").select("entity", "together")
    candidates = cooccurrences.filter("term != entity")
    if candidates.isEmpty():
        return candidates.select("term", lit(0.0).alias("risk"))
    doc_freqs = _document_frequencies(
        texts, Sieve.of(candidates.select("term")), policy
    )
    candidates = with_lookup(candidates, col("entity"), mention_counts, "mentions")
    candidates = with_lookup(candidates, col("term"), doc_freqs, "uses")
    info_content = log(docs.count() / col("mentions"))
    pmi = info_content + log(col("together") / col("uses"))
    risks = candidates.groupBy("term").agg(
        F.max(try_divide(pmi, info_content)).alias("risk")
    )
    return risks.filter(col("risk") >= policy.generalize_at)


class _MentionScan:
    """Entity mentions and candidate terms (words outside any mention) for a batch of texts.

    Unless ``everywhere`` is set, texts without a mention are treated as empty.
    """

    def __init__(self, texts: list[str], policy: SanitizationPolicy, everywhere: bool):
        self.texts, self.window = texts, policy.window
        self.mentions = _find_mentions(texts, policy)
        in_scope = [
            text if spans or everywhere else ""
            for text, spans in zip(texts, self.mentions)
        ]
        self.words = words = Words(in_scope)
        self.text_of = np.repeat(
            np.arange(len(texts)), [len(spans) for spans in self.mentions]
        )
        offsets = np.array(
            [span[1:] for spans in self.mentions for span in spans], int
        ).reshape(-1, 2)
        starts, ends = offsets.T + words.text_bounds[self.text_of]
        self.first_word = np.searchsorted(words.ends, starts, "right")
        self.end_word = np.searchsorted(words.starts, ends)
        self.is_term = np.ones(len(words), bool)
        self.is_term[expand_ranges(self.first_word, self.end_word)[1]] = False

    def terms_passing(self, prefilter: Sieve) -> np.ndarray:
        return np.flatnonzero(self.is_term & prefilter.passes(self.words.hashes))

    def spans_of(self, masks: pa.Table) -> pa.Array:
        """Return each text's spans for the terms in a ``(term, mask)`` table sorted by term."""
        words = self.words
        term_hashes = masks["term"].to_numpy()
        hashes = words.hashes.view(np.int64)
        positions = np.searchsorted(term_hashes, hashes)
        matches = np.flatnonzero(self.is_term & (positions < len(term_hashes)))
        matches = matches[term_hashes[positions[matches]] == hashes[matches]]
        return build_struct_lists(
            words.text_of[matches],
            len(self.texts),
            kind=pa.repeat("term", len(matches)),
            start=words.within_text(matches, words.starts),
            end=words.within_text(matches, words.ends),
            mask=masks["mask"].take(positions[matches]).combine_chunks(),
        )

    def neighbours(self) -> pa.Array:
        """Return each text's distinct (entity, term) pairs that co-occur within the window.

        Each entity is also paired with itself so that its mentions can be counted.
        """
        words = self.words
        identifiers = (
            normalize_identifier(kind, text[start:end]).encode()
            for text, spans in zip(self.texts, self.mentions)
            for kind, start, end in spans
        )
        entities = np.fromiter(map(xxhash.xxh64_intdigest, identifiers), np.uint64)
        mention_idx, word_idx = expand_ranges(
            np.maximum(self.first_word - self.window, words.bounds[self.text_of]),
            np.minimum(self.end_word + self.window, words.bounds[self.text_of + 1]),
        )
        mention_idx = mention_idx[self.is_term[word_idx]]
        terms = words.hashes[word_idx[self.is_term[word_idx]]]

        mention_idx = np.append(mention_idx, np.arange(len(entities)))
        terms = np.append(terms, entities)
        pair_hashes = splitmix64(entities[mention_idx]) + terms
        unique_idx = np.flatnonzero(
            first_occurrence_mask(self.text_of[mention_idx], pair_hashes)
        )
        unique_idx = unique_idx[np.argsort(mention_idx[unique_idx])]
        return build_struct_lists(
            self.text_of[mention_idx[unique_idx]],
            len(self.texts),
            entity=entities[mention_idx[unique_idx]].view(np.int64),
            term=terms[unique_idx].view(np.int64),
        )


def _find_mentions(
    texts: list[str], policy: SanitizationPolicy
) -> list[list[tuple[str, int, int]]]:
    """Return each text's ``(kind, start, end)`` spans: identifiers first, then protected words."""
    mentions = [find_identifiers(text) for text in texts]
    if policy.protected_words:
        words = Words(texts)
        matches = np.flatnonzero(
            np.isin(words.hashes, word_hashes(policy.protected_words))
        )
        starts, ends = (
            words.within_text(matches, offsets).tolist()
            for offsets in (words.starts, words.ends)
        )
        for text_idx, start, end in zip(words.text_of[matches], starts, ends):
            mentions[text_idx].append(("protected", start, end))
    return mentions


def _document_frequencies(
    texts: DataFrame, prefilter: Sieve, policy: SanitizationPolicy
) -> DataFrame:
    """Return the document frequency of each term that passes the prefilter."""

    def count_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_slice in iter_text_slices(batch["text"]):
                scan = _MentionScan(text_slice, policy, everywhere=True)
                matches = scan.terms_passing(prefilter)
                hashes = scan.words.hashes[matches]
                distinct_per_doc = hashes[
                    first_occurrence_mask(scan.words.text_of[matches], hashes)
                ]
                terms, doc_freqs = np.unique(distinct_per_doc, return_counts=True)
                yield pa.record_batch({"term": terms.view(np.int64), "uses": doc_freqs})

    return (
        texts.mapInArrow(count_by_slice, "term long, uses long")
        .groupBy("term")
        .sum("uses")
    )


def _assign_masks(terms: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return ``(term, mask)``: empty for the riskiest terms, else a safe ancestor or ``[term]``."""
    generalized = lit("[term]")
    if ancestors := list(_iter_ancestors(policy)):
        terms = materialize(terms)
        schema = "term long, height int, ancestor long, name string"
        nearest_ancestors = (
            terms.sparkSession.createDataFrame(ancestors, schema)
            .join(terms.select(col("term").alias("ancestor")), "ancestor", "left_anti")
            .groupBy("term")
            .agg(min_by("name", "height").alias("name"))
        )
        terms = terms.join(nearest_ancestors, "term", "left")
        generalized = coalesce("name", generalized)
    mask = when(col("risk") >= policy.remove_at, "").otherwise(generalized)
    return terms.select("term", mask.alias("mask"))


def _iter_ancestors(policy: SanitizationPolicy) -> Iterator[tuple[int, int, int, str]]:
    """Yield (word hash, height, ancestor hash, ancestor name) for each unprotected ancestor."""
    names = [*policy.taxonomy, *policy.taxonomy.values()]
    hashes = dict(zip(names, word_hashes(names).view(np.int64).tolist()))
    protected = {word.lower() for word in policy.protected_words}
    for word in policy.taxonomy:
        path = [word]
        while (parent := policy.taxonomy.get(path[-1])) and parent not in path:
            path.append(parent)
            if parent.lower() not in protected:
                yield hashes[word], len(path), hashes[parent], parent


def _find_term_spans(
    docs: DataFrame, term_masks: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return the spans of the given terms, keyed by text hash. Texts with no match are omitted."""
    prefilter = Sieve.of(term_masks.select("term"))

    def find_candidates(texts: list[str]) -> pa.Array:
        scan = _MentionScan(texts, policy, policy.everywhere)
        words = scan.words
        matches = scan.terms_passing(prefilter)
        return build_struct_lists(
            words.text_of[matches],
            len(texts),
            term=words.hashes[matches].view(np.int64),
            start=words.within_text(matches, words.starts),
            end=words.within_text(matches, words.ends),
        )

    candidates = make_text_udf(
        find_candidates, "array<struct<term: long, start: int, end: int>>"
    )(text_or_empty())
    keyed_df = repartition_if_small(docs).select(
        hash_key(text_or_empty()).alias("key"), candidates.alias("found")
    )
    candidates_df = materialize(keyed_df.select("key", inline_outer("found")).dropna())
    span = struct(lit("term").alias("kind"), "start", "end", "mask")
    return (
        with_lookup(candidates_df, col("term"), term_masks, "mask")
        .dropna()
        .distinct()
        .groupBy("key")
        .agg(collect_list(span))
    )


def _mask_texts(
    texts: list[str], mentions: list[list[tuple]], term_spans: pa.Array
) -> list[tuple]:
    """Return (masked text, spans) for each text. The masked text is null if there are no spans."""
    spans = [
        sorted(
            [(kind, start, end, f"[{kind}]") for kind, start, end in doc_mentions]
            + [tuple(span.values()) for span in doc_term_spans or ()],
            key=lambda span: span[1],
        )
        for doc_mentions, doc_term_spans in zip(mentions, term_spans.to_pylist())
    ]
    return [
        (_apply_masks(text, doc_spans) if doc_spans else None, doc_spans)
        for text, doc_spans in zip(texts, spans)
    ]


def _apply_masks(text: str, spans: list[tuple[str, int, int, str]]) -> str:
    parts, cursor = [], 0
    for _, start, end, mask in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
