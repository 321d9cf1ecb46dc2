"""Test retrieval against exhaustive scoring, and leak detection with synthetic benchmark items."""

import math
from collections import Counter

import numpy as np
import pytest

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
from tillhouse.llm.decontamination import (
    LeakDetectionConfig,
    decontaminate,
    split_benchmark_items,
    with_leaks,
)
from tillhouse.llm.wand import BlockMaxIndex
from tillhouse.sources.tables import read_table

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 1_000])
@pytest.mark.parametrize("threshold", [1, 150, 400, 10**6])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    density = rng.random((60, 1)) ** 3
    impacts = rng.geometric(0.03, (60, 200)) * (rng.random((60, 200)) < density)
    query_matrix = rng.random((80, 60)) < rng.random((80, 1))
    term, entry = np.nonzero(impacts)
    index = BlockMaxIndex(
        term.astype(np.uint64), entry, impacts[term, entry], block_size
    )
    query_ids, query_terms = np.nonzero(query_matrix)
    in_index, terms = index.look_up(query_terms.astype(np.uint64))
    scores = query_matrix @ impacts
    expected = [[q, e, scores[q, e]] for q, e in zip(*np.nonzero(scores >= threshold))]
    assert (
        sorted(index.search(query_ids[in_index], terms, threshold).tolist()) == expected
    )


def test_leak_score_is_normalised_by_item_bm25_self_score(spark):
    texts = [
        generate_text(n, 20 + 5 * n) + " Bababa badede bababa badede." for n in range(4)
    ]
    bigram_counts = [
        Counter(zip(split_words(text), split_words(text)[1:])) for text in texts
    ]
    mean_length = np.mean([len(split_words(text)) for text in texts])

    def bm25_weight(bigram: tuple) -> float:
        doc_freq = sum(bigram in item for item in bigram_counts)
        term_freq = bigram_counts[1][bigram]
        norm = 1.2 * (0.25 + 0.75 * len(split_words(texts[1])) / mean_length)
        return (
            math.log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + norm)
        )

    leaked = split_words(texts[1])[6:]
    items = spark.createDataFrame(
        [(n, text, None) for n, text in enumerate(texts)], ITEM_SCHEMA
    )
    ((leak,),) = (
        with_leaks(documents(spark, [" ".join(leaked)]), items).select("leaks").first()
    )
    score = sum(map(bm25_weight, set(zip(leaked, leaked[1:])))) / sum(
        map(bm25_weight, bigram_counts[1])
    )
    end = len(" ".join(leaked))
    assert tuple(leak) == ("1", pytest.approx(score, abs=1e-5), 23 / 29, None, 0, end)


def test_leak_offsets_refer_to_original_text(spark):
    item = f"Große {generate_text(1, 30)} Maße"
    casefold_chars = [
        char for char in map(chr, range(0x20000)) if char.casefold() != char
    ]
    prefixes = [
        "",
        " ".join(f"a{char}a {char}" for char in casefold_chars),
        generate_text(2, 9_000),
    ]
    docs = documents(
        spark,
        [None, *(f"{prefix} 🌿 {item}! {generate_text(3, 40)}" for prefix in prefixes)],
    )
    items = spark.createDataFrame([(1, item.upper(), None)], ITEM_SCHEMA)
    rows = records(with_leaks(docs, items))
    matches = [
        row["text"][leak["start"] : leak["end"]]
        for row in rows
        for leak in row["leaks"]
    ]
    assert matches == [item] * 3


@pytest.mark.parametrize("shard_words", [10**6, 250], ids=["one index", "shards"])
def test_detects_injected_leaks_without_false_positives(spark, shard_words):
    question = "Große " + generate_text(1, 23)
    answer = generate_text(2, 24)
    long_question = generate_text(3, 400)
    rows = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, ""),
        (3, "Yes?", None),
    ]
    items = spark.createDataFrame([*rows, (None, None, None)], ITEM_SCHEMA)
    edited = f"{question} {answer}".split()
    edited[10], edited[30] = "other", "words"
    cases = {
        f"{generate_text(4, 100_000)} {question} {answer}": [("1", 1.0, 1.0)],
        f"{question}\n{answer}".upper().replace(" ", "!! "): [("1", 1.0, 1.0)],
        " ".join(edited): [("1", 23 / 24, 23 / 24)],
        f"{generate_text(5, 61)} {question} {generate_text(6, 90)}": [("1", 1.0, 0.0)],
        f"{question} {answer} {generate_text(7, 33)} {long_question}": [
            ("1", 1.0, 1.0),
            ("2", 1.0, None),
        ],
        " ".join(reversed(f"{question} {answer}".split())): [],
        f"{generate_text(8, 5_000)} Yes?": [],
        "": [],
        None: [],
    }
    docs = with_conflicting_columns(
        documents(spark, [*cases] * 2, [None, 7] * len(cases))
    )
    with settings(spark, NO_BROADCAST_CONF):
        actual = records(
            with_leaks(docs, items, LeakDetectionConfig(shard_words=shard_words))
        )
    assert len(actual) == 2 * len(cases)
    for row in actual:
        leaks = [
            (x["item_id"], x["question_overlap"], x["answer_overlap"])
            for x in row["leaks"]
        ]
        assert leaks == cases[row["text"]]
    assert_conflicting_columns_unchanged(actual)


def test_long_matching_span_is_a_leak_regardless_of_overlap_ratio(spark):
    question = [f"q{n}" for n in range(400)]
    edited = [
        "other" if n % 20 == 10 else word for n, word in enumerate(question[:200])
    ]
    scattered = [
        word for start in range(40, 400, 20) for word in question[start : start + 4]
    ]
    cases = [(question[100:300], [200]), (edited, [190]), (question[100:149], [])]
    cases += [(question[:30] + scattered, [])]
    cases += [(question[start : start + 50], [50]) for start in range(351)]
    texts = [
        f"{generate_text(n, n)} {' '.join(excerpt)} {generate_text(1, 30)}"
        for n, (excerpt, _) in enumerate(cases)
    ]
    items = spark.createDataFrame([(1, " ".join(question), None)], ITEM_SCHEMA)
    rows = records(with_leaks(documents(spark, texts), items).orderBy("doc_id"))
    actual = [
        [round(400 * leak["question_overlap"]) for leak in row["leaks"]] for row in rows
    ]
    assert actual == [word_counts for _, word_counts in cases]


def test_long_matching_span_is_retrieved_despite_low_term_weights(spark):
    question = [
        *(f"q{n}" for n in range(39)),
        *["0"] * 50,
        *(f"r{n}" for n in range(39)),
    ]
    items = spark.createDataFrame([(1, " ".join(question), None)], ITEM_SCHEMA)
    docs = documents(
        spark, [f"{generate_text(1, 40)} {'0 ' * size}" for size in (50, 5)]
    )
    assert row_multiset(decontaminate(docs, items).select("doc_id")) == row_multiset(
        [(1,)]
    )


def test_decontaminate_handles_empty_benchmark_and_empty_corpus(spark):
    items = spark.createDataFrame([(1, generate_text(1, 20), None)], ITEM_SCHEMA)
    assert (
        decontaminate(documents(spark, [generate_text(1, 20)]), items.limit(0)).count()
        == 1
    )
    assert decontaminate(documents(spark, []), items).isEmpty()


def test_split_benchmark_items_uses_last_sentence_as_answer(spark):
    texts = ["One. Two?\nThree. \n", "Only one.", None]
    items = split_benchmark_items(
        documents(spark, texts).withColumnRenamed("doc_id", "item_id")
    )
    assert row_multiset(items) == row_multiset(
        [(0, "One. Two?", "Three."), (1, "Only one.", None), (2, "", None)]
    )


def test_benchmark_leaks_flags_only_documents_containing_an_item(spark, data_dir):
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items = [" ".join(split_words(row["text"])) for row in records(benchmark)]
    rows = records(queries.benchmark_leaks(spark, data_dir).join(docs, "doc_id"))
    normalised = [" ".join(split_words(row["text"])) for row in rows]
    expected = [any(item in text for item in items) for text in normalised]
    assert any(expected) and [row["contaminated"] for row in rows] == expected
