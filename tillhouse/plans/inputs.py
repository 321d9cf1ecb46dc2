"""Loaders that lazily derive each lakehouse layer from a directory of raw tables."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.clean_tables import CleanTables
from tillhouse.model.star import DerivedModel
from tillhouse.quality.rules import EntityTables
from tillhouse.sources.tables import read_table

# Read schemas for the auxiliary tables, limited to the columns that queries use.
_SCHEMAS = {
    "known_states": "state_name string",
    "questions": "question_id long, question string",
    "documents": "doc_id long, text string",
    "doc_vectors": "doc_id long, embedding array<float>",
    "query_vectors": "query_id long, embedding array<float>",
    "model_responses": "response_id long, task string, prompt_facts array<string>, response string",
}


def read_auxiliary_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table that is not part of the raw retail data."""
    return read_table(spark, data_dir, table_name, _SCHEMAS[table_name])


def load_raw_tables(spark: SparkSession, data_dir: str) -> EntityTables:
    """Return a memoized loader that opens each raw table on first access."""
    return cache(
        lambda entity: read_table(spark, data_dir, entity.raw_table, entity.raw_schema)
    )


def load_clean_tables(spark: SparkSession, data_dir: str) -> CleanTables:
    """Load the tables of standardized rows that pass all data quality rules."""
    return CleanTables(load_raw_tables(spark, data_dir))


def load_star_model(spark: SparkSession, data_dir: str) -> DerivedModel:
    """Load the dimensional model derived from the clean tables."""
    return DerivedModel(load_clean_tables(spark, data_dir))
