"""Queries that render, embed, store and search documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    size,
    timestamp_micros,
    unix_micros,
)

from tillhouse.metrics import inventory, vendors
from tillhouse.model.clean_tables import CleanTables
from tillhouse.model.dimensions import PRODUCT
from tillhouse.model.star import DerivedModel, StarModel
from tillhouse.operators.clustering import assign_cells, fit_cells
from tillhouse.operators.execution import materialize, run_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.plans.inputs import (
    load_raw_tables,
    read_auxiliary_table,
    load_star_model,
)
from tillhouse.quality.entities import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    TRANSACTIONS,
    VENDORS,
)
from tillhouse.retrieval import documents, index, learned, search, store
from tillhouse.retrieval.encoders import Encoder, HashingEncoder, embed
from tillhouse.settings import get_configured_encoder
from tillhouse.sources.warehouse import Warehouse


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per product from its catalog attributes and sales."""
    return _build_product_documents(load_star_model(spark, data_dir))


def product_region_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per product-region pair with sales."""
    slow_moving = inventory.slow_moving_products(load_star_model(spark, data_dir))
    return documents.product_region_documents(slow_moving)


def vendor_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per vendor from its sales and returns."""
    return documents.vendor_documents(
        vendors.return_rate_by_vendor(load_star_model(spark, data_dir))
    )


def all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full corpus of product, product-region and vendor documents."""
    return documents.corpus_of(spark, load_star_model(spark, data_dir))


def embed_documents(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Embed all documents and questions with the same encoder."""
    questions = read_auxiliary_table(spark, data_dir, "questions").select(
        lit("question"), "question"
    )
    return embed(all_documents(spark, data_dir).union(questions), "text", encoder)


def retrieval_context(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Assemble the five nearest documents for each question into a numbered context."""
    questions = read_auxiliary_table(spark, data_dir, "questions")
    return search.retrieve(all_documents(spark, data_dir), questions, encoder).select(
        "question_id",
        size("hits").alias("hit_count"),
        "context",
        array_max("hits.distance").alias("last_distance"),
    )


def learned_document_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the five nearest documents per question using an encoder fitted to the corpus."""
    corpus = materialize(all_documents(spark, data_dir))
    encoder = learned.fit_encoder(Warehouse.temporary(spark), corpus)
    return search.search_documents(
        corpus, read_auxiliary_table(spark, data_dir, "questions"), encoder
    )


def semantic_document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the five nearest documents per question using a pretrained sentence encoder.

    Falls back to lexical matching if none is configured for the session. The ``encoder`` column
    records which was used.
    """
    encoder = get_configured_encoder(spark)
    questions = read_auxiliary_table(spark, data_dir, "questions")
    hits = search.search_documents(all_documents(spark, data_dir), questions, encoder)
    return hits.withColumn("encoder", lit(type(encoder).__name__))


def vector_store_upsert(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Seed the product vector store from earlier loads, then upsert the latest load's changes."""
    raw_tables = load_raw_tables(spark, data_dir)
    entities = (CUSTOMERS, ORDERS, TRANSACTIONS, PRODUCTS, VENDORS)
    load_timestamps = union_all(
        raw_tables(entity).select("_load_timestamp") for entity in entities
    )
    latest_micros = load_timestamps.agg(unix_micros(F.max("_load_timestamp"))).first()[
        0
    ]
    is_prior_load = col("_load_timestamp") < timestamp_micros(
        lit(latest_micros).cast("long")
    )
    prior_model = DerivedModel(
        CleanTables(lambda entity: raw_tables(entity).filter(is_prior_load))
    )

    warehouse = Warehouse.temporary(spark)
    _, current_documents = run_concurrently(
        spark,
        lambda: store.upsert_product_vectors(
            warehouse, _build_product_documents(prior_model), encoder
        ),
        lambda: materialize(_build_product_documents(load_star_model(spark, data_dir))),
    )
    return store.upsert_product_vectors(warehouse, current_documents, encoder)


def knn_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest document vectors for each query vector."""
    vectors = read_auxiliary_table(spark, data_dir, "doc_vectors")
    return search.search_vectors(
        vectors, read_auxiliary_table(spark, data_dir, "query_vectors"), k
    )


def ann_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Build and store a document vector index, then query it for approximate nearest neighbors."""
    warehouse = Warehouse.temporary(spark)
    index.build_index(warehouse, read_auxiliary_table(spark, data_dir, "doc_vectors"))
    return index.search_index(
        warehouse, read_auxiliary_table(spark, data_dir, "query_vectors"), k
    )


def vector_index_cells(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Cluster document vectors into index cells, with each vector's distance to its centroid."""
    vectors = search.usable_vectors(
        read_auxiliary_table(spark, data_dir, "doc_vectors"), "doc_id"
    )
    return assign_cells(vectors, fit_cells(vectors, k)).drop("embedding")


def _build_product_documents(model: StarModel) -> DataFrame:
    slow_moving = inventory.slow_moving_products(model)
    return documents.product_documents(model.members(PRODUCT), slow_moving)
