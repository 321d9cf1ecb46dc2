"""Test token attribution against per-token counts from a reference tokenizer's offsets."""

import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import records
from tillhouse.llm import queries
from tillhouse.llm.token_counts import count_tokens, concat_fields
from tillhouse.llm.tokenizer import Tokenizer

SCHEMA = "text string, sections array<struct<name: string, start: int, end: int>>"
VOCABULARIES = (
    "byte_bpe_multi_50k.tiktoken",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
)


def vocabulary(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def other_library() -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return tokenizer


@pytest.mark.parametrize("rule", ["first", "last", "majority", "proportional"])
def test_attribution_rules_match_reference_counts(spark, other_library, rule):
    rng, rows = random.Random(1), []
    for _ in range(150):
        fragments = [
            " international",
            "🌿",
            "山水",
            "é",
            "\n\n",
            " the",
            "<|endoftext|>",
            "  ",
        ]
        text = "".join(rng.choices(fragments, k=rng.randrange(8)))
        bounds = [rng.randrange(-2, len(text) + 3) for _ in range(rng.randrange(6))]
        bounds = sorted(bounds) if rng.random() < 0.7 else bounds
        rows.append((text, [("part", *span) for span in zip(bounds, bounds[1:])]))
    counts = count_tokens(col("text"), col("sections"), Tokenizer.load(), rule)
    results = spark.createDataFrame(rows, SCHEMA).coalesce(1).select(counts).collect()
    for (text, sections), (result,) in zip(rows, results, strict=True):
        expected, overlap_counts = [0.0] * len(sections), []
        for start, end in other_library.encode(text).offsets:
            overlaps = {
                n: min(end, e) - max(start, s) for n, (_, s, e) in enumerate(sections)
            }
            overlaps = {n: size for n, size in overlaps.items() if size > 0}
            overlap_counts.append(len(overlaps))
            for n, size in overlaps.items():
                section_by_rule = {"first": min(overlaps), "last": max(overlaps)}
                assigned_section = section_by_rule.get(
                    rule, max(overlaps, key=overlaps.get)
                )
                expected[n] += (
                    size / sum(overlaps.values())
                    if rule == "proportional"
                    else n == assigned_section
                )
        assert result[:3] == (
            len(overlap_counts),
            sum(n > 1 for n in overlap_counts),
            overlap_counts.count(0),
        )
        assert [section.tokens for section in result.sections] == pytest.approx(
            expected
        )


def test_fields_are_concatenated_before_encoding(spark):
    fields_df = spark.createDataFrame(
        [("inter", None, "national")], "a string, b string, c string"
    )
    counts = count_tokens(*concat_fields(["a", "b", "c"], ""), Tokenizer.load())
    no_sections = count_tokens(col("a"), lit(None), Tokenizer.load())
    concat_result, no_sections_result = fields_df.select(counts, no_sections).first()
    assert {section.name: section.tokens for section in concat_result.sections} == {
        "a": 0,
        "b": 0,
        "c": 1,
    }
    assert tuple(no_sections_result) == (1, 0, 1, [])


def test_query_attributes_all_tokens_in_edge_case_and_long_texts(
    spark, tmp_path, other_library
):
    texts = [
        "One. Two\nThree\nEnd",
        None,
        "",
        "\n",
        "No stop",
        generate_text(1, 100_000),
    ]
    docs = documents(spark, [*texts, " " * 2_000_000 + "a"])
    with_conflicting_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = records(queries.token_counts(spark, str(tmp_path)).orderBy("doc_id"))
    expected = [len(other_library.encode(text or "")) for text in texts] + [2_000_000]
    assert [row["n_tokens"] for row in rows] == expected
    assert [
        sum(section["tokens"] for section in row["sections"]) for row in rows
    ] == expected
    section_texts = [
        texts[0][section["start"] : section["end"]] for section in rows[0]["sections"]
    ]
    assert section_texts == ["One. ", "Two\nThree\n", "End"]
    counts = count_tokens(col("text"), lit(None), Tokenizer.load())
    assert docs.limit(0).select(counts).collect() == []


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pickled_tokenizer_works_without_tillhouse_installed(tmp_path, name):
    tokenizer = Tokenizer.load(vocabulary(name))
    text = "Plain <|endoftext|> text </s>"
    script = (
        "import pickle, sys; sys.modules['tillhouse'] = None;"
        "print(pickle.load(sys.stdin.buffer).encode(sys.argv[1]).tolist())"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script, text],
        input=cloudpickle.dumps(tokenizer),
        cwd=tmp_path,
    )
    assert stdout.decode().strip() == str(tokenizer.encode(text).tolist())


@pytest.mark.parametrize("name", VOCABULARIES)
def test_attributes_tokens_to_fields_for_each_vocabulary_format(spark, name):
    tokenizer = Tokenizer.load(vocabulary(name))
    rows = [
        ("🌿 Große İnsel", "山水 é"),
        ("One", generate_text(1, 20_000)),
        (None, None),
        ("a\n\nb", "c "),
    ]
    fields_df = spark.createDataFrame(rows, "title string, body string").coalesce(1)
    results = fields_df.select(
        count_tokens(*concat_fields(["title", "body"], " "), tokenizer)
    ).collect()
    for (title, body), (result,) in zip(rows, results, strict=True):
        assert result.n_tokens == len(tokenizer.encode(f"{title or ''} {body or ''}"))
        title_tokens, body_tokens = (section.tokens for section in result.sections)
        assert title_tokens == len(tokenizer.encode(title or ""))
        assert title_tokens + body_tokens + result.n_unattributed == result.n_tokens
        assert result.n_unattributed <= 1


def test_vocabulary_formats_match_native_libraries_and_each_other():
    text = "🌿é a  <|endoftext|>\n山"
    tiktoken_tokenizer, json_tokenizer = (
        Tokenizer.load(vocabulary(f"byte_bpe_50k.{s}")) for s in ("tiktoken", "json")
    )
    assert (
        tiktoken_tokenizer.encode(text).tolist() == json_tokenizer.encode(text).tolist()
    )
    assert (
        tiktoken_tokenizer.spans(text).tolist() == json_tokenizer.spans(text).tolist()
    )
    path = vocabulary("piece_bpe_32k.model")
    sp_tokenizer = Tokenizer.load(path)
    assert sp_tokenizer.encode(text).tolist() == sentencepiece.SentencePieceProcessor(
        path
    ).encode(text)
    assert sp_tokenizer.spans(text).T.tolist()[:6] == [[0, 1]] * 5 + [[1, 2]]
    with pytest.raises(ValueError, match="must end in"):
        Tokenizer.load("vocabulary.txt")
