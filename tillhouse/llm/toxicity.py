"""Tag toxic spans with a conditional random field, and score documents by its marginals.

The field learns from tagged words. Where annotators have marked spans, those give the tags. Labels
usually cover whole documents, and then the tags are derived: in a toxic document, a word is tagged
if it, or its stem, is significantly and many times commoner in toxic documents than in clean ones.
A document's score rises with the expected number of toxic words in its worst stretch, so clean text
around an outburst doesn't dilute it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest, least, lit

from tillhouse.llm.arrays import (
    first_occurrence_mask,
    is_run_start,
    build_struct_lists,
    records,
    splitmix64,
)
from tillhouse.llm.batches import make_text_udf, iter_text_slices
from tillhouse.llm.crf import FEATURE_BITS, TokenSequences, LinearChainCRF, fit_crf
from tillhouse.llm.training import (
    Calibration,
    TrainingSample,
    SampleLimits,
    fit_calibration,
    draw_training_sample,
)
from tillhouse.llm.words import Words

WINDOW_WORDS = 200
STEM_LENGTHS = (4, 5, 6)
MIN_RATE_RATIO = 15
MIN_LOG_LIKELIHOOD_RATIO = 8
LEXICON_PASSES = 3

_BATCH_BYTES = 2**15
_PREDICTION_SCHEMA = "struct<score: double, toxic_words: double, spans: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted tagger. Its size is fixed by ``FEATURE_BITS``, and it travels with the tasks."""

    field: LinearChainCRF
    calibration: Calibration

    def assess(self, text: Column) -> Column:
        """A struct for the whole text, of which a null or wordless one has no toxic words.

        ``score`` is the probability that it is toxic, ``toxic_words`` the sum of the marginals, and
        ``spans`` the offsets of each run of words that are more likely toxic than not.
        """
        return make_text_udf(self._assess, _PREDICTION_SCHEMA)(text)

    def _assess(self, texts: list[str]) -> pa.Array:
        words = Words(texts)
        chain = extract_word_features(words)
        marginals = self.field.marginals(chain)
        is_toxic = marginals > 0.5
        opens = is_run_start(is_toxic, words.text_of)
        first, last = (
            np.flatnonzero(is_toxic & edge) for edge in (opens, np.roll(opens, -1))
        )
        return records(
            score=self.calibration(_severity(marginals, words.bounds)),
            toxic_words=np.bincount(words.text_of, marginals, len(texts)).round(6),
            spans=build_struct_lists(
                words.text_of[first],
                len(texts),
                start=words.within_text(first, words.starts),
                end=words.within_text(last, words.ends),
            ),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    spans: DataFrame | None = None,
) -> ToxicityModel:
    """Fit on a sample, within ``limits``, of the documents that ``(doc_id, label)`` marks 1 or 0.

    ``spans`` may give ``(doc_id, start, end)`` of the offending text in some or all of the toxic
    documents. In those, just the words that a span touches are tagged. Spans may overlap or repeat
    and are clipped to the text; null and empty ones are ignored.

    If no word is tagged, every text scores the smoothed share of toxic labels. Without any toxic
    label, every text scores 0.
    """
    sample = draw_training_sample(docs, labels, limits)
    lexicon = build_toxic_lexicon(sample)
    marks = (
        np.zeros((3, 0), int) if spans is None else _collect_sample_spans(sample, spans)
    )
    batches, bounds = [], []
    for rows, texts in iter_text_slices(sample.texts, _BATCH_BYTES):
        words = Words(texts)
        row, starts, ends = marks[
            :, slice(*np.searchsorted(marks[0], [rows.start, rows.stop]))
        ]
        tags = np.where(
            np.isin(words.text_of, row - rows.start),
            _span_overlap_mask(words, row - rows.start, starts, ends),
            np.isin(_hash_word_forms(words), lexicon).any(axis=0),
        )
        batches.append(
            (extract_word_features(words), tags * sample.labels[rows][words.text_of])
        )
        bounds.append(words.bounds)
    if not any(tags.any() for _, tags in batches):
        never = LinearChainCRF(
            np.full(2**FEATURE_BITS, -np.inf, np.float32), np.zeros((2, 2))
        )
        share = fit_calibration(np.zeros(len(sample.labels)), sample)
        return ToxicityModel(
            never, share if sample.labels.any() else Calibration(0.0, -np.inf)
        )
    field = fit_crf(batches)
    severity = [
        _severity(field.marginals(chain), at) for (chain, _), at in zip(batches, bounds)
    ]
    return ToxicityModel(field, fit_calibration(np.concatenate(severity), sample))


def build_toxic_lexicon(sample: TrainingSample) -> np.ndarray:
    """The hashes of the words and stems that mark toxic documents, by a likelihood-ratio test.

    The insults of a rare language or topic are in too few toxic documents to stand out among all of
    them. So the test is repeated on just those that no form found so far explains.
    """
    lexicon = np.zeros(0, np.uint64)
    clean_texts, toxic_texts = np.bincount(sample.labels, minlength=2)
    if not (clean_texts and toxic_texts):
        return lexicon
    owner, seen = map(np.concatenate, zip(*_iter_forms_by_text(sample, 1)))
    candidates, in_toxic = np.unique(seen, return_counts=True)
    candidates = candidates[in_toxic > 1]
    in_clean = np.zeros(len(candidates), int)
    for _, forms in _iter_forms_by_text(sample, 0):
        in_clean += _count_occurrences(candidates, forms)

    is_open = np.ones(toxic_texts, bool)
    for _ in range(LEXICON_PASSES):
        in_toxic = _count_occurrences(candidates, seen[is_open[owner]])
        open_texts = is_open.sum()
        apart = _binomial_log_likelihood(
            in_clean, clean_texts
        ) + _binomial_log_likelihood(in_toxic, open_texts)
        evidence = apart - _binomial_log_likelihood(
            in_clean + in_toxic, clean_texts + open_texts
        )
        is_commoner = in_toxic / open_texts >= MIN_RATE_RATIO * in_clean / clean_texts
        found = candidates[
            (in_toxic > 1) & is_commoner & (evidence >= MIN_LOG_LIKELIHOOD_RATIO)
        ]
        lexicon = np.append(lexicon, found)
        is_open[owner[_count_occurrences(seen, found) > 0]] = False
        if not (len(found) and is_open.any()):
            break
    return lexicon


def extract_word_features(words: Words) -> TokenSequences:
    """For each word: itself, its stems, its two neighbours and a constant."""
    opens = is_run_start(words.text_of)
    before = np.where(opens, 0, np.roll(words.hashes, 1))
    after = np.where(np.roll(opens, -1), 0, np.roll(words.hashes, -1))
    kinds = [*_hash_word_forms(words), before, after, np.zeros_like(before)]
    salts = splitmix64(np.arange(len(kinds)))
    shift = np.uint64(64 - FEATURE_BITS)
    features = [
        ((hashes ^ salt) >> shift).astype(np.int32)
        for hashes, salt in zip(kinds, salts)
    ]
    return TokenSequences(np.stack(features), opens)


def _hash_word_forms(words: Words) -> list[np.ndarray]:
    """The hashes of the words, and of their first few letters."""
    stem_ends = (
        np.minimum(words.starts + length, words.ends) for length in STEM_LENGTHS
    )
    return [
        splitmix64(words.hashes),
        *(words.span_hashes(words.starts, ends) for ends in stem_ends),
    ]


def _iter_forms_by_text(
    sample: TrainingSample, label: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slice by slice, the numbers of one class's texts beside their forms, each once per text."""
    for rows, texts in iter_text_slices(sample.texts.filter(sample.labels == label)):
        words = Words(texts)
        forms = _hash_word_forms(words)
        owner = np.tile(words.text_of, len(forms))
        flat = np.concatenate(forms)
        is_first = first_occurrence_mask(owner, flat)
        yield (rows.start + owner[is_first]).astype(np.int32), flat[is_first]


def _count_occurrences(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    among = np.sort(among)
    return np.searchsorted(among, wanted, "right") - np.searchsorted(among, wanted)


def _collect_sample_spans(sample: TrainingSample, spans: DataFrame) -> np.ndarray:
    """Three rows: the ascending places of texts in the sample, and their spans' starts and ends.

    Only the longest span from each character is fetched, so the sample's limits bound them too.
    """
    sizes = pa.array(map(len, sample.texts.to_pylist()), pa.int64())
    drawn = pa.table(
        {"doc_id": sample.ids, "place": np.arange(len(sizes)), "size": sizes}
    )
    toxic = spans.sparkSession.createDataFrame(drawn.filter(sample.labels == 1))
    start = col("start").cast("long")
    end = col("end").cast("long")
    found = (
        spans.select("doc_id", "start", "end")
        .dropna()
        .join(broadcast(toxic), "doc_id")
        .withColumns({"start": greatest(start, lit(0)), "end": least(end, "size")})
        .filter(start < end)
        .groupBy("place", "start")
        .max("end")
    )
    return np.array(
        [column.to_numpy() for column in found.toArrow().sort_by("place").columns]
    )


def _span_overlap_mask(
    words: Words, text: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Whether each word shares a character with any of the spans of its text."""
    first = np.searchsorted(words.ends, words.text_bounds[text] + starts, "right")
    after = np.searchsorted(words.starts, words.text_bounds[text] + ends)
    opened, closed = (
        np.bincount(at, minlength=len(words) + 1).cumsum() for at in (first, after)
    )
    return (opened > closed)[:-1]


def _binomial_log_likelihood(hits: np.ndarray, trials: int) -> np.ndarray:
    """Of so many hits at the rate that fits them best."""
    return sum(
        count * np.log(np.maximum(count, 1) / trials) for count in (hits, trials - hits)
    )


def _severity(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, log(1 + the most expected toxic words in ``STRETCH_WORDS`` words).

    Sums are in whole millionths, so a text's result doesn't depend on its neighbours in the batch.
    """
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    running = np.append(0, np.rint(marginals * 1e6).astype(np.int64).cumsum())
    ends = np.minimum(np.arange(len(marginals)) + WINDOW_WORDS, bounds[text_of + 1])
    worst = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(worst, text_of, running[ends] - running[:-1])
    return np.log1p(worst / 1e6)
