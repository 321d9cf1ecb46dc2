"""Test text deduplication against a sequential, set-based reference implementation."""

import random
import re

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, records, settings
from tillhouse.llm import queries
from tillhouse.llm.repeated_text import WINNOWING_WINDOW_WORDS, deduplicate_text


def collect_dedup_results(docs, *args) -> list[dict]:
    return records(
        deduplicate_text(docs, *args).orderBy("doc_id").select("deduplicated.*")
    )


@pytest.mark.parametrize(
    "overrides", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_keeps_first_occurrence_of_each_normalized_line(spark, overrides):
    rng = random.Random(1)
    lines = [generate_text(n, 1 + n % 5) for n in range(40)] + [
        "",
        "--",
        "É 🌿 b",
        "é, B!\r",
        "b é",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(30)]
    with settings(spark, overrides):
        results = collect_dedup_results(documents(spark, texts).repartition(3))
    seen = set()
    for text, result in zip(texts, results, strict=True):
        expected = ""
        for line in re.split(r"(?<=\n)", text):
            key = tuple(split_words(line))
            expected += "" if key and key in seen else line
            seen.add(key)
        removed_offsets = {
            i for span in result["removed"] for i in range(span["start"], span["end"])
        }
        assert (
            result["text"]
            == expected
            == "".join(c for i, c in enumerate(text) if i not in removed_offsets)
        )


def test_removes_paragraph_only_when_fully_duplicated(spark):
    texts = ["a b\nc d\n\ne f", "a b\nx y\n \nA b, c d.\n\nz"]
    assert (
        collect_dedup_results(documents(spark, texts), "paragraph")[1]["text"]
        == "a b\nx y\n \nz"
    )


@pytest.mark.parametrize("unit", ["sentence", "passage"])
def test_removes_inline_duplicate_passage_and_keeps_common_sentence(spark, unit):
    passage = generate_text(1, 56)
    common_sentence = generate_text(2, 8)
    long_text = generate_text(5, 200_000)
    texts = [
        f"{common_sentence} It began {passage} {generate_text(3, 30)}",
        f"{long_text} Then {passage} the end",
        f"{generate_text(4, 40)} {common_sentence}",
    ]
    first, second, third = collect_dedup_results(documents(spark, texts), unit, 25)
    assert first["removed"] == third["removed"] == []
    assert second["text"] == f"{long_text} Then {passage.split('. ')[0]}. the end"


def test_removes_interior_of_duplicate_passages_without_usable_sentence_boundaries(
    spark,
):
    def generate_words(seed: int, num_words: int) -> str:
        return " ".join(split_words(generate_text(seed, num_words)))

    passages = [
        generate_words(1, 200),
        ". ".join(split_words(generate_text(2, 200))),
        " ".join(["Go on."] * 100),
    ]
    doc_parts = [
        (generate_words(10 + n, 30 + n), passages[n % 3], generate_words(50 + n, 40))
        for n in range(30)
    ]
    texts = [" ".join(parts) for parts in doc_parts] + [generate_words(99, 5_000)]
    *results, unique_result = collect_dedup_results(
        documents(spark, texts), "passage", 25
    )
    assert [result["removed"] for result in (*results[:2], unique_result)] == [[]] * 3
    # The third passage contains internal duplicates, so even its first occurrence is shortened.
    for (prefix, _, suffix), result in zip(doc_parts[2:], results[2:], strict=True):
        remaining_words = split_words(result["text"])
        context_words = split_words(f"{prefix} {suffix}")
        assert len(remaining_words) <= len(context_words) + 2 * WINNOWING_WINDOW_WORDS
        assert (remaining_words[:20], remaining_words[-20:]) == (
            context_words[:20],
            context_words[-20:],
        )


@pytest.mark.parametrize(
    "overrides", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_query_removes_short_duplicate_lines_and_reports_them_separately(
    spark, tmp_path, overrides
):
    passage = generate_text(1, 56)
    line = generate_text(2, 8)
    texts = [
        f"Home\n{line}\n{passage}\nThe end",
        f"{line}\nOwn words come first. {passage} Then more\nHOME!",
        f"Home\n{passage}\nNew\n--\nNew\nIt only quotes this. {line}",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    with settings(spark, overrides):
        rows = records(
            queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
        )
    expected_texts = [
        "Own words come first. Then more\n",
        f"New\n--\nIt only quotes this. {line}",
    ]
    assert [row["text"] for row in rows] == [texts[0], *expected_texts, None]
    start = texts[1].index(passage)
    end = len(texts[1])
    assert rows[1]["removed_spans"] == f"{start}:{start + len(passage) + 1}"
    assert rows[1]["removed_line_spans"] == f"0:{len(line) + 1},{end - 5}:{end}"
    assert [row["n_removed_line_spans"] for row in rows] == [0, 2, 1, 0]
    for text, row in zip(texts, rows, strict=True):
        total_removed_chars = len(text or "") - len(row["text"] or "")
        assert total_removed_chars == row["removed_chars"] + row["removed_line_chars"]


def test_deduplicates_by_rank_and_handles_nulls_ties_and_duplicate_rows(spark):
    texts = ["a\nb", "a\nb", "a\nc", "t\nx", "t\ny", "n\nn", None, ""]
    docs = documents(spark, texts, [9, 9, 1, 5, 6, None, 7, 8])
    docs = with_conflicting_columns(docs).withColumn(
        "age", when(col("doc_id") > 1, "old")
    )
    result_df = deduplicate_text(docs, rank="age")
    rows = records(result_df)
    actual = row_multiset([(row["deduplicated"]["text"],) for row in rows])
    deterministic = row_multiset(
        [("a\nb",), ("a\nb",), ("c",), ("n\n",), (None,), ("",)]
    )
    assert actual in (
        deterministic + row_multiset([("t\nx",), ("y",)]),
        deterministic + row_multiset([("x",), ("t\ny",)]),
    )
    assert_conflicting_columns_unchanged(rows)
    assert deduplicate_text(docs.limit(0)).isEmpty()
