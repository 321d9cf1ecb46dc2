"""Detect benchmark leaks in training text with BM25 retrieval and n-gram overlap verification.

Benchmark items are indexed by word bigrams. Each passage of each document is a query, for which
block-max WAND returns all entries that reach ``min_score`` of their BM25 self-score. Each candidate
item's question and answer are then checked against the text around the passage. The search never
shuffles documents.

An index entry is a chunk of an item, or of its question alone, of at most ``piece_words`` words.
Passages are twice as long and overlap by half, so any copy of a chunk is fully contained in one
passage. Multi-chunk items are also indexed in smaller chunks, so that any span of ``stretch_words``
words contains a complete entry.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    xxhash64,
)

from tillhouse.llm.arrays import rolling_hashes, sorted_distinct
from tillhouse.llm.batches import make_text_udf
from tillhouse.llm.frames import (
    hash_key,
    repartition_if_small,
    text_or_empty,
    with_lookup,
)
from tillhouse.llm.wand import BlockMaxIndex
from tillhouse.llm.words import Words
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import unique_column_name, union_all

BM25_K1, BM25_B = 1.2, 0.75
TERM_WORDS = 2
FULL_SCORE = 2**30

_LEAKS_SCHEMA = (
    "array<struct<item_id: string, score: double,"
    " question_overlap: double, answer_overlap: double, start: int, end: int>>"
)
_ANALYSIS_SCHEMA = (
    "struct<words: array<long>, question_words: int,"
    " entries: array<struct<length: int, terms: array<long>, counts: array<long>>>>"
)


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds and index settings for leak detection.

    Attributes:
        min_score: fraction of an entry's BM25 self-score required to retrieve it.
        run_words: n-gram size. A word overlaps if it is in an n-gram that also occurs in the text.
        min_overlap: fraction of the question's words, or of the whole item's, that must overlap.
        min_words: minimum overlapping words, to exclude chance matches. Shorter items never match.
        piece_words: maximum entry length in words, and the stride between passages.
        shard_words: approximate number of item words per index shard. A task holds one shard, and
            each additional shard takes another pass over the documents.
        stretch_words: number of overlapping words, within a window of twice as many item words,
            that counts as a leak regardless of ``min_overlap``.
    """

    min_score: float = 0.35
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    piece_words: int = 64
    shard_words: int = 1_000_000
    stretch_words: int = 50


def split_benchmark_items(benchmark_df: DataFrame) -> DataFrame:
    """Split ``(item_id, text)`` rows into ``(item_id, question, answer)``.

    The last sentence is the answer. A single-sentence text becomes a question with a null answer.
    """
    trimmed = regexp_replace(text_or_empty(), r"(?<!\s)\s+\z", "")
    sentences = split(trimmed, r"(?<=[.!?:])\s+|\n")
    num_question_sentences = greatest(size(sentences) - 1, lit(1))
    return benchmark_df.select(
        "item_id",
        array_join(F.slice(sentences, 1, num_question_sentences), " ").alias(
            "question"
        ),
        get(sentences, num_question_sentences).alias("answer"),
    )


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add ``output_col``, an array of the ``(item_id, question, answer)`` items each row leaks.

    Each leak has the item ID as a string, its best relative BM25 ``score``, the overlap ratios of
    the question and answer (null if that part is empty), and the ``start`` and ``end`` offsets of
    the overlap in the text. If an item has several matches far apart, the one with the most overlap
    is reported, with ties going to the last.

    Case, punctuation and whitespace are ignored. Null and empty texts have no leaks, items are
    deduplicated, and IDs do not affect matching.
    """
    analysed = materialize(_analyse_items(items, rules))
    shards = math.ceil(
        (analysed.agg(F.sum(size("words"))).first()[0] or 0) / rules.shard_words
    )
    empty_leaks = array().cast(_LEAKS_SCHEMA)
    if not shards:
        return docs.withColumn(output_col, empty_leaks)
    postings = materialize(build_bm25_postings(analysed))

    def search_shard(shard: int) -> Column:
        in_shard = pmod("item", lit(shards)) == shard
        shard_items = analysed.filter(in_shard).drop("entries").toArrow()
        detector = _LeakDetector(
            postings.filter(in_shard).toArrow(), shard_items, rules
        )
        return make_text_udf(detector.find, _LEAKS_SCHEMA)(text_or_empty())

    if shards == 1:
        return repartition_if_small(docs).withColumn(output_col, search_shard(0))
    key = hash_key(text_or_empty())
    shard_dfs = (
        materialize(
            docs.select(key.alias("key"), explode_outer(search_shard(shard))).dropna()
        )
        for shard in range(shards)
    )
    leaks = (
        union_all(shard_dfs)
        .distinct()
        .groupBy("key")
        .agg(sort_array(collect_list("col")))
    )
    return with_lookup(docs, key, leaks, output_col).withColumn(
        output_col, coalesce(output_col, empty_leaks)
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop documents that leak a benchmark item and return the rest unchanged."""
    leaks_col = unique_column_name("leaks", docs)
    return (
        with_leaks(docs, items, rules, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def build_bm25_postings(analysed: DataFrame) -> DataFrame:
    """Build ``(item, entry, term, impact)`` postings; an entry's impacts sum to ``FULL_SCORE``."""
    entries = analysed.select(
        "item", posexplode("entries").alias("place", "piece")
    ).select("item", xxhash64("item", "place").alias("entry"), "piece.*")
    num_entries, mean_length = entries.agg(count("*"), avg("length")).first()
    term_frequencies = inline(arrays_zip("terms", "counts")).alias("term", "tf")
    postings = entries.select("item", "entry", "length", term_frequencies)
    postings = with_lookup(
        postings, col("term"), postings.groupBy("term").count(), "df"
    )
    tf, df = col("tf"), col("df")
    saturation = tf + BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
    weight = (
        log1p((num_entries - df + 0.5) / (df + 0.5)) * tf * (BM25_K1 + 1) / saturation
    )
    normalized_weight = expr("weight / sum(weight) OVER (PARTITION BY entry)")
    return postings.withColumn("weight", ceil(weight * FULL_SCORE)).select(
        "item", "entry", "term", ceil(normalized_weight * FULL_SCORE).alias("impact")
    )


def _analyse_items(items: DataFrame, rules: LeakDetectionConfig) -> DataFrame:
    """Deduplicate and tokenize items into index entries, dropping items that are too short."""
    small_chunk_words = min(math.ceil(rules.stretch_words / 2), rules.piece_words)

    def iter_entries(words: np.ndarray, max_words: int) -> Iterator[dict]:
        for chunk in np.array_split(words, math.ceil(len(words) / max_words)):
            terms, counts = np.unique(
                rolling_hashes(chunk, TERM_WORDS), return_counts=True
            )
            yield {
                "length": len(chunk),
                "terms": terms.view(np.int64),
                "counts": counts,
            }

    def analyse_batch(questions: list[str], answers: pa.Array) -> list[tuple]:
        parts = [
            _tokenize_casefolded(questions),
            _tokenize_casefolded(answers.to_pylist()),
        ]
        results = []
        for question, answer in zip(
            *(np.split(part.hashes, part.bounds[1:-1]) for part in parts)
        ):
            words = np.append(question, answer)
            spans = [words, question] if len(answer) else [words]
            spans = [span for span in spans if len(span) >= rules.min_words]
            entries = [
                entry
                for span in spans
                for entry in iter_entries(span, rules.piece_words)
            ]
            if spans and len(words) > rules.piece_words:
                entries += iter_entries(words, small_chunk_words)
            results.append((words.view(np.int64), len(question), entries))
        return results

    parts = [
        coalesce(col(name).cast("string"), lit("")) for name in ("question", "answer")
    ]
    distinct_df = items.select(col("item_id").cast("string"), *parts).distinct()
    distinct_df = distinct_df.toDF("item_id", "question", "answer")
    analysis = make_text_udf(analyse_batch, _ANALYSIS_SCHEMA)("question", "answer")
    return (
        distinct_df.select(
            "item_id", xxhash64("*").alias("item"), analysis.alias("analysis")
        )
        .select("item_id", "item", "analysis.*")
        .filter(size("entries") > 0)
    )


def _tokenize_casefolded(texts: list[str]) -> Words:
    """Tokenize with full case folding, to match letters that expand in uppercase (e.g. sharp s)."""
    return Words([text.casefold() for text in texts])


class _LeakDetector:
    """Detect leaks using one index shard and its tokenized items."""

    def __init__(self, postings: pa.Table, items: pa.Table, rules: LeakDetectionConfig):
        self.rules = rules
        self.items = items.sort_by([("item_id", "ascending"), ("item", "ascending")])
        item, entry, term, impact = (column.to_numpy() for column in postings.columns)
        _, first_posting, entry_indices = np.unique(
            entry, return_index=True, return_inverse=True
        )
        self.item_of_entry = pc.index_in(
            item[first_posting], self.items["item"]
        ).to_numpy()
        self.index = BlockMaxIndex(term.view(np.uint64), entry_indices, impact)

    def find(self, texts: list[str]) -> list[list[tuple]]:
        words = _tokenize_casefolded(texts)
        stride = self.rules.piece_words
        leaks: list[dict[int, tuple]] = [{} for _ in texts]
        for start, entry, score in self._retrieve(words).tolist():
            doc, item = words.text_of[start], self.item_of_entry[entry]
            item_hashes = self.items["words"][item].values.to_numpy().view(np.uint64)
            low = max(start - len(item_hashes), words.bounds[doc])
            high = min(start + 2 * stride + len(item_hashes), words.bounds[doc + 1])
            question_length = self.items["question_words"][item].as_py()
            if overlap := self._verify(
                item_hashes, question_length, words.hashes[low:high]
            ):
                overlap_count, ratios, positions = overlap
                leak = (
                    overlap_count,
                    ratios,
                    score,
                    tuple(positions + low - words.bounds[doc]),
                )
                leaks[doc][item] = max(leaks[doc].get(item, ()), leak)
        # Case folding can lengthen a word, so take offsets from the original texts.
        original_words = Words(
            [text if hits else "" for text, hits in zip(texts, leaks)]
        )

        def to_record(doc: int, item: int) -> tuple:
            _, ratios, score, positions = leaks[doc][item]
            first, last = original_words.bounds[doc] + positions
            start = original_words.within_text(first, original_words.starts)
            end = original_words.within_text(last, original_words.ends)
            item_id = self.items["item_id"][item].as_py()
            return item_id, round(score / FULL_SCORE, 6), *ratios, start, end

        return [
            [to_record(doc, item) for item in sorted(hits)]
            for doc, hits in enumerate(leaks)
        ]

    def _retrieve(self, words: Words) -> np.ndarray:
        """Return ``(passage, entry, score)`` rows; ``passage`` is the index of its first word."""
        stride = self.rules.piece_words
        vocab_size = max(len(self.index.hashes), 1)
        ngram_starts, hashes = words.ngrams(TERM_WORDS)
        positions, terms = self.index.look_up(hashes)
        text_start = words.bounds[words.text_of[ngram_starts[positions]]]
        passage_start = (
            ngram_starts[positions] - (ngram_starts[positions] - text_start) % stride
        )
        passages = np.stack(
            [passage_start, np.maximum(passage_start - stride, text_start)]
        )
        query_term_keys = sorted_distinct((passages * vocab_size + terms).ravel())
        queries, terms = np.divmod(query_term_keys, vocab_size)
        return self.index.search(
            queries, terms, max(int(self.rules.min_score * FULL_SCORE), 1)
        )

    def _verify(
        self, item: np.ndarray, question_length: int, text: np.ndarray
    ) -> tuple | None:
        """Return overlap statistics if ``text`` leaks the item, otherwise None.

        The result holds the number of overlapping words, the question and answer overlap ratios,
        and the positions in ``text`` of the first and last overlapping words.
        """
        n = min(self.rules.run_words, len(item))
        item_ngrams = rolling_hashes(item, n)
        text_ngrams = rolling_hashes(text, n)
        overlaps = np.convolve(np.isin(item_ngrams, text_ngrams), np.ones(n)) > 0
        question = overlaps[:question_length]
        answer = overlaps[question_length:]
        is_match = np.isin(text_ngrams, item_ngrams)
        meets_min_overlap = any(
            part.sum() >= max(self.rules.min_words, self.rules.min_overlap * len(part))
            for part in (overlaps, question)
        )
        if not meets_min_overlap and not self._has_stretch(overlaps, is_match, n):
            return None
        ratios = tuple(
            part.mean() if len(part) else None for part in (question, answer)
        )
        match_positions = np.flatnonzero(is_match)
        return (
            overlaps.sum(),
            ratios,
            np.array([match_positions[0], match_positions[-1] + n - 1]),
        )

    def _has_stretch(
        self, overlaps: np.ndarray, is_match: np.ndarray, ngram_size: int
    ) -> bool:
        """Check for ``stretch_words`` overlapping words in one window of the item and in the text.

        This excludes common phrases scattered across a long item, and a single phrase it repeats.
        """
        cutoff = max(self.rules.stretch_words, self.rules.min_words)
        if (
            overlaps.sum() < cutoff
            or np.convolve(overlaps, np.ones(2 * cutoff)).max() < cutoff
        ):
            return False
        return np.count_nonzero(np.convolve(is_match, np.ones(ngram_size))) >= cutoff
