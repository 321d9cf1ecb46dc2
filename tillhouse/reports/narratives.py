"""Send rendered prompts to a model, caching completions across runs to avoid repeat costs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2, struct, to_json

from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import skew_join
from tillhouse.reports.generation import generate, spread_calls
from tillhouse.reports.text_models import TextModel, model_name
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.warehouse import Warehouse


def generate_narratives(
    warehouse: Warehouse, prompts_df: DataFrame, model: TextModel
) -> DataFrame:
    """Return ``(task, subject, model, narrative, failed)`` for each rendered prompt.

    Completions are cached in the warehouse. The model is called only for prompts with no successful
    completion, so a rerun pays only for subjects whose metrics changed and retries of failed calls.
    """
    schema = "request string, completion string, failed boolean"
    cache_table = KeyedTable(warehouse, "completions", ["request"], schema)
    cache_key = sha2(to_json(struct("model", "max_tokens", "prompt")), 256)
    requests_df = materialize(
        prompts_df.withColumn("model", lit(model_name(model))).withColumn(
            "request", cache_key
        )
    )
    pending_df = (
        requests_df.select("request", "prompt", "max_tokens")
        .distinct()
        .join(
            cache_table.read(columns=["failed"]).filter("NOT failed"),
            "request",
            "left_anti",
        )
    )
    completions_df = generate(
        spread_calls(materialize(pending_df)), "prompt", model, col("max_tokens")
    )
    cache_table.merge(completions_df, cache_table.next_batch())
    return skew_join(requests_df, cache_table.read(), "request").select(
        "task", "subject", "model", col("completion").alias("narrative"), "failed"
    )
