"""Test that source mixing meets its entropy target or epoch limit and samples rows by weight."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_executed_plan, records, settings
from tillhouse.llm.mixing import MixTarget, mix_sources, compute_source_quotas

SOURCE_TOKEN_COUNTS = {
    "web": 9_000_000,
    "code": 900_000,
    "law": 90_000,
    "poems": 10_000,
}


def collect_quotas(spark, target: MixTarget) -> list[dict]:
    sources = spark.createDataFrame(SOURCE_TOKEN_COUNTS.items(), ["source", "tokens"])
    return records(compute_source_quotas(sources, target))


def make_skewed_corpus(spark):
    sources = ["web"] * 900 + ["code"] * 90 + [None] * 30
    return documents(
        spark, ["word " * (5 + n % 11) for n in range(len(sources))], sources=sources
    )


def test_exponent_bisection_reaches_target_entropy(spark):
    rows = collect_quotas(spark, MixTarget(entropy=0.8, max_epochs=1_000))
    weights = np.array([row["weight"] for row in rows])
    raw_weights = np.array([row["tokens"] for row in rows]) ** rows[0]["exponent"]
    assert weights == pytest.approx(raw_weights / raw_weights.sum())
    assert -(weights * np.log(weights)).sum() / math.log(4) == pytest.approx(
        0.8, abs=1e-8
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = collect_quotas(spark, MixTarget(entropy=1.0, max_epochs=3))
    assert max(row["quota"] / row["tokens"] for row in rows) == 3
    with pytest.raises(ValueError, match="epochs"):
        collect_quotas(spark, MixTarget(max_epochs=2, budget=10**8))


def test_each_source_fills_its_quota_and_reshuffles_after_each_full_epoch(spark):
    target = MixTarget(entropy=0.9, block_documents=4)
    docs = make_skewed_corpus(spark)
    mixed = mix_sources(docs, target)
    assert not any(
        keyword in get_executed_plan(mixed)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    rows = records(mixed.orderBy("position"))
    input_rows = records(docs)
    budget = sum(len(row["text"].split()) for row in input_rows)
    for source, n_docs in Counter(row["source"] for row in input_rows).items():
        source_rows = [row for row in rows if row["source"] == source]
        quota, cumulative_tokens = round(source_rows[0]["weight"] * budget), np.cumsum(
            [row["n_tokens"] for row in source_rows]
        )
        assert cumulative_tokens[-2] < quota <= cumulative_tokens[-1]
        assert [row["position"] * quota for row in source_rows] == pytest.approx(
            [0, *cumulative_tokens[:-1]]
        )
        assert [row["epoch"] for row in source_rows] == [
            n // n_docs for n in range(len(source_rows))
        ]
        assert (
            len({(row["doc_id"], row["epoch"]) for row in source_rows})
            == len(source_rows)
            <= 4 * n_docs
        )
    rare_source_doc_ids = [row["doc_id"] for row in rows if row["source"] is None]
    assert (
        len(rare_source_doc_ids) == 120
        and rare_source_doc_ids[:30] != rare_source_doc_ids[30:60]
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert row_multiset(mix_sources(docs.repartition(5), target)) == row_multiset(
            mixed
        )


def test_handles_duplicate_null_blank_and_oversized_documents(spark):
    texts = ["a b", "a b", None, "", "word " * 300_000, " "]
    docs = documents(
        spark, texts, [1, 1, None, 3, 4, 5], ["s", "s", "s", "s", "", "blank"]
    )
    rows = records(mix_sources(with_conflicting_columns(docs), MixTarget(entropy=0)))
    sampled = sorted((row["doc_id"], row["n_tokens"]) for row in rows)
    assert sampled == [(1, 2), (1, 2), (4, 300_000)]
    assert_conflicting_columns_unchanged(rows)


def test_single_source_is_upsampled_to_budget_using_custom_token_counts(spark):
    mixed = mix_sources(documents(spark, "abc"), MixTarget(budget=60), tokens=lit(10))
    assert row_multiset(mixed, "doc_id", "epoch") == row_multiset(
        [(n, epoch) for n in range(3) for epoch in (0, 1)]
    )


def test_heavily_duplicated_row_is_distributed_evenly_across_blocks(spark):
    texts = ["the same"] * 12_000 + [f"text {n}" for n in range(24_000)]
    docs = documents(spark, texts, [None] * len(texts))
    docs = with_conflicting_columns(docs).withColumn(
        "tags", expr("map('kind', 'plain')")
    )
    mixed = mix_sources(docs)
    assert not any(
        keyword in get_executed_plan(mixed)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    table = mixed.toArrow().sort_by("position")
    assert Counter(table["text"].to_pylist()) == Counter(texts)
    assert np.allclose(table["position"].to_numpy() * len(texts), np.arange(len(texts)))
    is_duplicate = np.array(table["text"].to_pylist()) == "the same"
    assert is_duplicate.reshape(36, -1).mean(axis=1) == pytest.approx(1 / 3, abs=0.08)
    assert_conflicting_columns_unchanged(table.slice(0, 50).to_pylist())
