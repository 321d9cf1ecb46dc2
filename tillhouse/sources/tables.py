"""Read input tables stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the table ``name``. With a schema, columns missing from the files are read as null."""
    return read_parquet(spark, [f"{data_dir}/{name}.parquet"], schema)


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet data from all paths, merging their schemas unless a schema is given."""
    if schema is None:
        return spark.read.option("mergeSchema", len(paths) > 1).parquet(*paths)
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)
