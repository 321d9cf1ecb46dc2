"""Identity resolution: cluster customer IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    least,
    length,
    lit,
    lower,
    to_json,
    trim,
    when,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import HotKeys, skew_join


def build_identity_clusters(clean_customers: DataFrame) -> DataFrame:
    """Map each customer ID to the smallest ID in its cluster and the cluster's size.

    Two IDs are linked if any of their rows share a match key: an email address, or a name, city
    and state. Clusters are the connected components of that graph. Each ID gets an edge only to
    the smallest ID with the same match key, so an address shared by millions of IDs produces one
    edge per ID rather than one per pair.
    """
    email, *name_and_location = (
        lower(trim(name))
        for name in ("customer_email", "customer_name", "city", "state")
    )
    min_length = least(*[coalesce(length(part), lit(0)) for part in name_and_location])
    candidates = array(
        when(email.contains("@"), to_json(array(email))),
        when(min_length > 0, to_json(array(*name_and_location))),
    )
    match_key = explode(candidates).alias("trait")
    match_keys = materialize(clean_customers.select("customer_id", match_key))
    min_ids = (
        match_keys.dropna()
        .groupBy("trait")
        .agg(F.min("customer_id").alias("first_holder"))
    )
    edges = skew_join(
        match_keys.dropna(), min_ids, "trait", hot=HotKeys(match_keys)
    ).drop("trait")

    id_mapping = connected_components(edges).toDF("customer_id", "master_id")
    cluster_sizes = id_mapping.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = (
        match_keys.select("customer_id")
        .distinct()
        .join(id_mapping, "customer_id", "left")
        .withColumn("master_id", coalesce("master_id", "customer_id"))
    )
    return skew_join(
        members, cluster_sizes, "master_id", "left", hot=HotKeys(id_mapping)
    ).select(
        "customer_id",
        "master_id",
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
