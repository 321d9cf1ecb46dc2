"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and mix."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages
from tillhouse.settings import session_builder
from tillhouse.sources.warehouse import Warehouse

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("pii_sanitization", stages.mask_personal_data),
    ("source_mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output and a ``stage_report`` table. Rerun to resume after a failure."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--warehouse", required=True, help="gets one table for each stage"
    )
    args = parser.parse_args(argv)
    warehouse = Warehouse(session_builder().getOrCreate(), args.warehouse)
    report = stages.publish_stages(warehouse, args.data, STAGES)
    report_by_stage = warehouse.replace("stage_report", report).groupBy("step", "stage")
    report_by_stage.sum("documents", "characters").orderBy("step").show(truncate=False)


if __name__ == "__main__":
    main()
