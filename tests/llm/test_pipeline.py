"""Test that each stage drops or masks only the data it targets. The email address is synthetic."""

import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, records
from tillhouse.llm.identifiers import find_identifiers
from tillhouse.llm.stages import publish_stages
from tillhouse.operators.execution import materialize
from tillhouse.sources.tables import read_table


def test_each_stage_drops_or_masks_expected_documents(spark, data_dir):
    sample, labels, benchmark = (
        read_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    items = [row["text"] for row in records(benchmark)]
    high_quality_docs = (
        sample.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 2000")
        .orderBy("doc_id")
    )
    texts = [row["text"] for row in records(high_quality_docs)]
    clean_texts = [
        t for t in texts if not find_identifiers(t) and not any(i in t for i in items)
    ]
    a, b, c, d = clean_texts[:4]
    cases = [
        (0, a),
        (0, a),
        (None, b),
        (2, a.upper().replace(" ", "!! ")),
        (3, None),
        (4, ""),
        (5, a.replace(" ", "  ", 1)),
        (6, f"{c} {items[0]}"),
        (7, f"{d} zq@mail.example"),
    ]
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in cases
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, sample.schema))
    expected_ids = [
        [0, 0, None, 5, 6, 7],
        [0, None, 6, 7],
        [0, None, 7],
        [0, None, 7],
        [0, None, 7],
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_ids, strict=True
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        actual = records(docs)
        assert sorted((row["doc_id"] for row in actual), key=str) == sorted(
            expected, key=str
        ), name
        assert docs.dtypes[: len(input_docs.dtypes)] == input_docs.dtypes
        assert_conflicting_columns_unchanged(actual)
    identifying_words = set(split_words(d)[-10:]) - set(split_words(f"{a} {b}"))
    redacted = re.sub(
        r"[^\W_]+", lambda m: "" if m[0].lower() in identifying_words else m[0], d
    )
    assert identifying_words and {row["text"] for row in actual} == {
        a,
        b,
        f"{redacted} [email]",
    }
    assert all(row["n_chars"] == len(row["text"]) for row in actual)


@pytest.mark.parametrize("is_empty", [False, True], ids=["sample", "no documents"])
def test_pipeline_runs_end_to_end(spark, data_root, tmp_path, is_empty):
    sf_dir = data_root / "sf0.001"
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(sf_dir / name)
    docs = read_table(spark, str(sf_dir), "documents").filter(lit(not is_empty))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = records(corpus_pipeline.run(spark, str(tmp_path)))
    texts, ids = ({row[name] for row in rows} for name in ("text", "doc_id"))
    assert len(texts) == len(ids) >= docs.count() / 2
    assert not any(find_identifiers(row["text"]) for row in rows)


def test_restart_reruns_only_the_failed_stage(spark, tmp_path, warehouse):
    docs = documents(spark, ["one", "three", None], sources=["web", None, "web"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    executed_stages = []

    def make_filter_stage(name: str, condition: str):
        def stage(spark, docs, data_dir):
            executed_stages.append(name)
            return docs.filter(condition)

        return name, stage

    non_empty_stage = make_filter_stage("filled", "text != ''")
    short_stage = make_filter_stage("short", "length(text) < 4")
    failing_stage = make_filter_stage(
        "short", "assert_true(doc_id = 0, 'lost') IS NULL"
    )
    with pytest.raises(Exception, match="lost"):
        publish_stages(warehouse, str(tmp_path), [non_empty_stage, failing_stage])
    report = publish_stages(warehouse, str(tmp_path), [non_empty_stage, short_stage])
    assert executed_stages == ["filled", "short", "short"]
    assert row_multiset(report) == row_multiset(
        [
            (0, "input", "web", 2, 3),
            (0, "input", None, 1, 5),
            (1, "filled", "web", 1, 3),
            (1, "filled", None, 1, 5),
            (2, "short", "web", 1, 3),
        ]
    )
    with pytest.raises(FileExistsError):
        publish_stages(warehouse, str(tmp_path), [short_stage])
