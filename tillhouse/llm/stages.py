"""Corpus pipeline stages. Each takes ``(spark, docs, data_dir)`` and returns the next stage's input.

``data_dir`` holds the training and reference tables that the stages use. Every stage except
``mix_sources`` preserves its input columns.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when

from tillhouse.llm import decontamination, mixing, queries, sanitization, simhash
from tillhouse.llm.frames import repartition_if_small, text_or_empty
from tillhouse.operators.execution import RollingMaterializer
from tillhouse.operators.joins import unique_column_name, union_all
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words."""
    score = queries.quality_model(spark, data_dir).score(text_or_empty())
    return repartition_if_small(docs).filter(score >= queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark test item."""
    return decontamination.decontaminate(docs, queries.benchmark_items(spark, data_dir))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask personal identifiers and risky terms, and update ``n_chars``. No rows are dropped."""
    sanitized_col = unique_column_name("sanitized", docs)
    result = col(sanitized_col)
    updates = {"text": result.text}
    if "n_chars" in docs.columns:
        length = F.length(result.text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(size(result.spans) > 0, length).otherwise(
            col("n_chars")
        )
    return (
        sanitization.sanitize(docs, queries.PRIVACY_POLICY, sanitized_col)
        .withColumns(updates)
        .drop(sanitized_col)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the current token count, near-uniformly across sources, and assign an order."""
    return mixing.mix_sources(docs)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, materializing to shared scratch space.

    Each result is released once the next is written, so at most two copies of the corpus are stored.
    """
    docs = read_table(spark, data_dir, "documents")
    materializer = RollingMaterializer()
    for _, stage in stages:
        docs = materializer.store(stage(spark, docs, data_dir))
    return docs


def publish_stages(
    warehouse: Warehouse, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Write each stage's output to a table named after it, and return per-stage statistics.

    Tables are published atomically, so a restarted run resumes from the failed stage. Raises
    ``FileExistsError`` if an existing table was built from different input files or stages.

    The report counts ``documents`` and ``characters`` per ``step``, ``stage`` and ``source``.
    Step 0 is the input, and sources with no remaining documents are omitted.
    """
    docs = read_table(warehouse.spark, data_dir, "documents")
    lineage_hash = hashlib.sha256(repr(sorted(docs.inputFiles())).encode())
    summaries = [_summarize_stage(docs, 0, "input")]
    for step, (name, stage) in enumerate(stages, 1):
        lineage_hash.update(repr(name).encode())
        part_label = lineage_hash.hexdigest()[:16]
        existing_parts = warehouse.parts(name)
        if not existing_parts:
            warehouse.append(name, stage(warehouse.spark, docs, data_dir), part_label)
        elif existing_parts != [part_label]:
            raise FileExistsError(f"The table {name} comes from other files or stages")
        docs = warehouse.read(name)
        summaries.append(_summarize_stage(docs, step, name))
    return union_all(summaries)


def _summarize_stage(docs: DataFrame, step: int, stage: str) -> DataFrame:
    return docs.groupBy(
        lit(step).alias("step"), lit(stage).alias("stage"), "source"
    ).agg(
        count("*").alias("documents"),
        F.sum(F.length(text_or_empty())).alias("characters"),
    )
