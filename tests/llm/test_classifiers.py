"""Test the quality and toxicity classifiers on held-out data and their solvers against brute force.

The low-quality texts and toxic words are synthetic.
"""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import records
from tillhouse.llm import queries
from tillhouse.llm.arrays import splitmix64
from tillhouse.llm.crf import TokenSequences, LinearChainCRF, fit_crf
from tillhouse.llm.quality import fit_quality_model, fit_linear_svm
from tillhouse.llm.toxicity import fit_toxicity_model, build_toxic_lexicon
from tillhouse.llm.training import TrainingSample, SampleLimits, draw_training_sample
from tillhouse.llm.words import word_hashes
from tillhouse.sources.tables import read_table

TOXIC_WORDS = ("grobnak", "snizzle", "vorpwit")


def make_labels_df(spark, labels: list):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifies_held_out_documents_accurately(
    spark, data_root, query, label, threshold
):
    sf_dir = str(data_root / "sf0.1")
    rows = records(
        query(spark, sf_dir).join(read_table(spark, sf_dir, "labels"), "doc_id", "left")
    )
    assert len(rows) == read_table(spark, sf_dir, "documents").count()
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    for true_label in (0, 1):
        held_out = [row for row in rows if row["held_out"] and row[label] == true_label]
        assert np.mean([row["predicted"] == true_label for row in held_out]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    sf_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(sf_dir / "documents.parquet")
    flipped = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = read_table(spark, str(sf_dir), "labels").withColumn("quality", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    baseline, actual = (
        queries.quality_scores(spark, str(path)) for path in (sf_dir, tmp_path)
    )
    assert records(baseline.orderBy("doc_id")) == records(actual.orderBy("doc_id"))


def test_training_sample_is_bounded_and_skips_duplicates_and_ambiguous_labels(spark):
    texts = [generate_text(n, 40) for n in range(60)] + [
        f"{generate_text(99, 200)} {n}" for n in range(20)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None, "Disputed", "Unlabelled"])
    )
    labels = make_labels_df(spark, [1] * 60 + [0] * 22 + [None]).union(
        spark.sql("SELECT 81, 1")
    )
    sample = draw_training_sample(
        docs, labels, SampleLimits(documents=30, characters=5_000)
    )
    positive_texts = sample.texts.filter(sample.labels == 1).to_pylist()
    assert 4_500 < sum(map(len, positive_texts)) <= 5_000
    assert (sample.labels == 0).sum() == 1
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(60 / 81)


def test_coordinate_descent_minimises_hinge_loss_on_ratio_scaled_features():
    rng = np.random.default_rng(1)
    present = rng.random((80, 12)) < 0.4
    present[:, 11] = True
    labels = (present[:, :3].sum(axis=1) + rng.normal(0, 0.5, 80) > 1).astype(int)
    model = fit_linear_svm([*map(np.flatnonzero, present)], labels, 1.0, 1e-5, 2_000)
    counts = np.array([present[labels == label].sum(axis=0) + 1 for label in (0, 1)])
    ratios = np.log(counts[1] / counts[1].sum() / (counts[0] / counts[0].sum()))
    assert model.ratios[:12] == pytest.approx(ratios, abs=1e-5)
    features = (
        present * ratios / np.linalg.norm(present * ratios, axis=1, keepdims=True)
    )

    def objective(params: np.ndarray) -> float:
        margins = (2 * labels - 1) * (features @ params[:-1] + params[-1])
        return params @ params / 2 + np.maximum(0, 1 - margins).sum()

    fitted_params = np.append(model.weights[:12], model.bias)
    perturbed_params = fitted_params + rng.normal(0, 0.02, (500, 13))
    assert objective(fitted_params) <= min(map(objective, perturbed_params)) + 1e-3


def test_surface_features_detect_low_quality_and_texts_without_words_score_zero(spark):
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: f"{text[:6]} " * 40,
    ]
    texts = [generate_text(n, 40) for n in range(60)]
    texts += [corruptions[n % 2](generate_text(n, 40)) for n in range(60, 120)]
    model = fit_quality_model(
        documents(spark, texts), make_labels_df(spark, [1] * 60 + [0] * 60)
    )
    unseen = [
        generate_text(200, 30),
        generate_text(201, 200_000),
        "Zork " * 50,
        "NEW!! WORDS!! HERE!!",
    ]
    unseen += ["?", "", None]
    scored = documents(spark, unseen).select(model.score(col("text")))
    scores = [row[0] for row in scored.collect()]
    assert scores[0] > 0.7 and 0 <= scores[1] <= 1 and max(scores[2:4]) < 0.3
    assert scores[4:] == [0, 0, 0]


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(2)
    model = LinearChainCRF(rng.normal(0, 2, 30), rng.normal(0, 2, (2, 2)))
    lengths = [1, 6, 2, 9, 1]
    features = rng.integers(30, size=(2, sum(lengths)))
    is_sequence_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    expected = []
    for scores in np.split(
        model.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        tags = np.array(list(itertools.product((0, 1), repeat=len(scores))))
        potentials = np.exp(
            tags @ scores + model.transitions[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        )
        expected += list(potentials @ tags / potentials.sum())
    assert model.marginals(
        TokenSequences(features, is_sequence_start)
    ) == pytest.approx(expected)


def test_crf_learns_tag_transitions():
    tags = np.repeat(np.random.default_rng(3).integers(2, size=200), 9)
    features = np.where(np.arange(len(tags)) % 9 == 4, 2, tags)[None]
    sequences = TokenSequences(features, np.arange(len(tags)) == 0)
    assert ((fit_crf([(sequences, tags)]).marginals(sequences) > 0.5) == tags).all()


def test_detects_toxic_spans_at_end_of_long_text(spark):
    rng = random.Random(4)
    texts = [generate_text(n, 40) for n in range(160)]
    for i in range(40):
        words = texts[i].split() + rng.choices(TOXIC_WORDS, k=3)
        texts[i] = " ".join(rng.sample(words, len(words)))
    model = fit_toxicity_model(
        documents(spark, texts), make_labels_df(spark, [1] * 40 + [0] * 120)
    )
    toxic_text = f"🌿 {generate_text(300, 100_000)} GROBNAK, snizzle bababa vorpwit!"
    unseen = documents(spark, [toxic_text, generate_text(301, 100_000), "", None])
    predictions = unseen.select(model.assess(col("text")))
    toxic, *clean = (row[0] for row in predictions.collect())
    assert [toxic_text[start:end] for start, end in toxic.spans] == [
        "GROBNAK, snizzle",
        "vorpwit",
    ]
    assert toxic.score > 0.5
    assert all(row.score < 0.1 and row.spans == [] for row in clean)


def test_lexicon_includes_rare_toxic_word_that_covers_remaining_documents():
    suffixes = ["grobnak"] * 37 + ["vorpwit"] * 3 + [""] * 160
    texts = pa.array(
        f"{generate_text(n, 40)} {suffix}" for n, suffix in enumerate(suffixes)
    )
    sample = TrainingSample(
        texts, np.repeat([1, 0], [40, 160]), np.ones(200), pa.array(range(200))
    )
    hashes = splitmix64(word_hashes(["grobnak", "vorpwit", "bababa"]))
    assert np.isin(hashes, build_toxic_lexicon(sample)).tolist() == [True, True, False]


def test_learns_toxic_phrase_of_benign_words_from_span_annotations(spark):
    prefixes = [f"🌿 {generate_text(n, 10 + n % 7)}" for n in range(120)]
    texts = [
        f"{prefix} soggy turnip {generate_text(n, 9)}"
        for n, prefix in enumerate(prefixes[:40])
    ]
    texts += [
        f"Soggy {prefix} turnip {generate_text(n, 9)}"
        for n, prefix in enumerate(prefixes[40:])
    ]
    annotations = [
        (n, len(prefix) + 2, len(prefix) + 13) for n, prefix in enumerate(prefixes[:40])
    ]
    edge_cases = [
        annotations[0],
        (0, None, 9),
        (1, 7, 7),
        (2, 9_000, 9_005),
        (None, 0, 9),
        (100, 0, 50),
    ]
    spans = spark.createDataFrame(
        annotations + edge_cases, "doc_id long, start int, end int"
    )
    docs = documents(spark, texts)
    labels = make_labels_df(spark, [1] * 40 + [0] * 80)
    model = fit_toxicity_model(docs, labels, spans=with_conflicting_columns(spans))
    unseen = [
        f"{generate_text(300, 50)} soggy turnip!",
        f"Soggy {generate_text(301, 50)} turnip",
    ]
    predictions = documents(spark, unseen).select(model.assess(col("text")))
    toxic, clean = (row[0] for row in predictions.collect())
    assert [unseen[0][start:end] for start, end in toxic.spans] == ["soggy turnip"]
    assert toxic.score > 0.5 > clean.score and clean.spans == []
    untrained_model = fit_toxicity_model(docs.limit(0), labels, spans=spans)
    assert docs.select(untrained_model.assess(col("text")).score).first()[0] == 0


@pytest.mark.parametrize(
    ("labels", "quality", "toxicity"), [([], 0.5, 0), ([1, 1], 0.75, 0.75)]
)
def test_empty_or_single_class_labels_give_constant_scores(
    spark, labels, quality, toxicity
):
    docs = documents(spark, [generate_text(1, 9), generate_text(2, 9)])
    labels = make_labels_df(spark, labels)
    text = col("text")
    quality_model = fit_quality_model(docs, labels)
    toxicity_model = fit_toxicity_model(docs, labels)
    scores = quality_model.score(text), toxicity_model.assess(text).score
    assert tuple(docs.select(*scores).first()) == pytest.approx((quality, toxicity))
