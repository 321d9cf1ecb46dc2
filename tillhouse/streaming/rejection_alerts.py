"""Monitor the row rejection rate by entity and load date."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions import exact
from tillhouse.functions.dates import utc_date
from tillhouse.quality.accounting import flag_all
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runs import run_available_now, read_raw_streams

ALERTS_TABLE = "rejection_alerts"


def compute_rejection_rates(flagged_df: DataFrame, threshold_pct: float) -> DataFrame:
    """Compute row counts and rejection rates by entity and UTC load date.

    An alert is flagged when the unrounded rate exceeds ``threshold_pct``.
    """
    total_count = col("raw_rows")
    rejected_count = col("rejected_rows")
    return (
        flagged_df.groupBy("entity", utc_date("_load_timestamp").alias("load_date"))
        .agg(
            count("*").alias("raw_rows"),
            count_if("has_any_failure").alias("rejected_rows"),
        )
        .withColumn("rejection_rate_pct", exact.percent("rejected_rows", "raw_rows"))
        .withColumn(
            "is_alert", rejected_count * 100 > total_count * Decimal(str(threshold_pct))
        )
    )


def update_rejection_alerts(
    warehouse: Warehouse, threshold_pct: float = 5, max_files: int | None = None
) -> DataFrame:
    """Aggregate new raw rows, republish the monitoring table after each batch, and return it.

    There is no watermark, so late rows always update their load date. State is two counts per
    entity and day, and tasks shuffle only partial counts, so one state store partition is enough.
    """
    read_raw = read_raw_streams(
        warehouse.with_settings({"spark.sql.shuffle.partitions": 1}), max_files
    )
    rates_df = compute_rejection_rates(flag_all(read_raw), threshold_pct)

    def publish_rates(all_rates_df: DataFrame, batch_id: int) -> None:
        warehouse.replace(ALERTS_TABLE, all_rates_df)

    run_available_now(
        warehouse,
        ALERTS_TABLE,
        rates_df.writeStream.outputMode("complete").foreachBatch(publish_rates),
    )
    return warehouse.read(ALERTS_TABLE, rates_df.schema)
