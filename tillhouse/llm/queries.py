"""Predefined jobs with the signature ``query(spark, data_dir)`` over a directory of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from tillhouse.llm.decontamination import split_benchmark_items, with_leaks
from tillhouse.llm.frames import repartition_if_small, text_or_empty
from tillhouse.llm.identifiers import IDENTIFIER_KINDS
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.quality import QualityModel, fit_quality_model
from tillhouse.llm.repeated_text import deduplicate_text
from tillhouse.llm.sanitization import SanitizationPolicy, sanitize
from tillhouse.llm.simhash import simhash_groups
from tillhouse.llm.similar_vectors import embedding_groups
from tillhouse.llm.token_counts import count_tokens, split_sections
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.llm.toxicity import fit_toxicity_model
from tillhouse.llm.training import is_held_out
from tillhouse.sources.tables import read_table

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

# A copied 50-word passage still has this many matching words after its first sentence merges with
# the surrounding text.
MIN_REPEATED_WORDS = 25

# Mask names in all documents: a name identifies a person even where the address doesn't appear.
PRIVACY_POLICY = SanitizationPolicy(everywhere=True)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of its identifier spans, and all masked spans."""
    docs = sanitize(_read_documents(spark, data_dir), PRIVACY_POLICY)
    spans = col("sanitized.spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    fields = ("kind", "start", "end")
    return docs.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        sha2(_format_records(filter_spans(*IDENTIFIER_KINDS), *fields), 256).alias(
            "base_sha256"
        ),
        _format_records(spans, *fields).alias("spans"),
        size(filter_spans("term")).cast("long").alias("n_term"),
        when(size(spans) > 0, col("sanitized.text")).alias("masked_text"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items leaked in each document, with their spans and overlap scores."""
    docs = with_leaks(
        _read_documents(spark, data_dir), benchmark_items(spark, data_dir)
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    return docs.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        _format_records(col("leaks"), "item_id").alias("items"),
        _format_records(col("leaks"), "start", "end").alias("spans"),
        *[
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metrics
        ],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and lines from each document and report their original offsets.

    Duplicate lines are reported separately, excluding any part covered by a removed passage.
    """
    docs = _read_documents(spark, data_dir)
    docs = deduplicate_text(docs, "passage", MIN_REPEATED_WORDS, whole_lines=True)

    def summarize_spans(spans: Column, name: str) -> list[Column]:
        char_count = aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
        return [
            size(spans).cast("long").alias(f"n_{name}_spans"),
            char_count.alias(f"{name}_chars"),
            _format_records(spans, "start", "end").alias(f"{name}_spans"),
        ]

    return docs.select(
        "doc_id",
        *summarize_spans(col("deduplicated.removed"), "removed"),
        *summarize_spans(col("deduplicated.removed_lines"), "removed_line"),
        "deduplicated.text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    score = quality_model(spark, data_dir).score(text_or_empty())
    scored_docs = repartition_if_small(_read_documents(spark, data_dir)).withColumn(
        "score", score
    )
    return scored_docs.select(*_prediction_columns(MIN_QUALITY))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its near-duplicate group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and by section (first sentence, body, last line)."""
    counts = count_tokens(
        text_or_empty(), split_sections(text_or_empty()), Tokenizer.load()
    )
    counts_df = repartition_if_small(_read_documents(spark, data_dir)).withColumn(
        "counts", counts
    )
    return counts_df.select("doc_id", "counts.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the spans of its toxic words."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    scored_docs = repartition_if_small(docs).withColumn(
        "found", model.assess(text_or_empty())
    )
    scores_df = scored_docs.select("doc_id", "found.*")
    spans = _format_records(col("spans"), "start", "end").alias("spans")
    return scores_df.select(*_prediction_columns(MIN_TOXICITY), "toxic_words", spans)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read order of a corpus-sized sample with near-uniform source weights."""
    mixed_docs = mix_sources(_read_documents(spark, data_dir))
    return mixed_docs.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "position"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality classifier on the labeled documents in ``data_dir``."""
    labels = _read_training_labels(spark, data_dir, "quality")
    return fit_quality_model(_read_documents(spark, data_dir), labels)


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_benchmark_items(read_table(spark, data_dir, "benchmark"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))
    return labels.select("doc_id", col(label_col).alias("label"))


def _prediction_columns(threshold: float) -> list[Column]:
    doc_id, score = col("doc_id"), col("score")
    predicted = (score >= threshold).cast("int")
    return [
        doc_id,
        is_held_out(doc_id).alias("held_out"),
        score,
        predicted.alias("predicted"),
    ]


def _format_records(records: Column, *fields: str) -> Column:
    """Format an array of structs as comma-separated records with colon-separated fields."""
    texts = transform(
        records, lambda record: concat_ws(":", *(record[name] for name in fields))
    )
    return array_join(texts, ",")
