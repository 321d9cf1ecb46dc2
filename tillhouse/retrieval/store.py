"""Product text and embedding store, updated incrementally to avoid re-encoding unchanged text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.retrieval.encoders import Encoder, embed
from tillhouse.sources.keyed import BATCH_ID_COLUMN, KeyedTable
from tillhouse.sources.warehouse import Warehouse


def product_vectors(warehouse: Warehouse) -> KeyedTable:
    """Return the vector store, which holds one text and embedding per product ID."""
    schema = "product_id string, action string, text string, embedding array<float>"
    return KeyedTable(warehouse, "product_vectors", ["product_id"], schema)


def upsert_product_vectors(
    warehouse: Warehouse, documents: DataFrame, encoder: Encoder
) -> DataFrame:
    """Embed and upsert documents with a new product ID or changed text.

    Returns the full store, with the ``action`` this update applied to each row: inserted,
    updated or unchanged. Products missing from ``documents`` are left unchanged.
    """
    store = product_vectors(warehouse)
    batch_id = store.next_batch()
    stored_df = store.read(columns=["text"]).withColumnRenamed("text", "stored_text")
    action = when(col("stored_text").isNull(), "inserted").otherwise("updated")
    changed_df = (
        documents.join(stored_df, "product_id", "left")
        .filter(~col("text").eqNullSafe(col("stored_text")))
        .select("product_id", action.alias("action"), "text")
    )
    store.merge(embed(changed_df, "text", encoder), batch_id)
    action = when(col(BATCH_ID_COLUMN) == batch_id, col("action")).otherwise(
        "unchanged"
    )
    current_df = store.read(columns=["action", "text", "embedding", BATCH_ID_COLUMN])
    return current_df.withColumn("action", action).drop(BATCH_ID_COLUMN)
