"""Extract answers from a log of raw model responses and validate them for publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    lit,
    size,
)

from tillhouse.functions.replies import first_text_block
from tillhouse.functions.text import ascii_lower
from tillhouse.reports.prompts import QUALITY_EXPLANATION

# Words that an explanation for business readers must not use.
JARGON = ("null", "parse failure", "schema", "boolean")


def extract_answers(responses_df: DataFrame) -> DataFrame:
    """Extract each response's first text block, skipping reasoning; fall back to the raw response."""
    return (
        _with_answer(responses_df)
        .select("response_id", "answer", "has_text_block")
        .distinct()
    )


def review_answers(responses_df: DataFrame) -> DataFrame:
    """Check that each answer cites all of its ``prompt_facts`` and avoids jargon where required."""
    answer = col("answer")
    facts = array_distinct(array_compact(coalesce("prompt_facts", array())))
    missing_fact_count = size(
        F.filter(facts, lambda fact: ~answer.contains(ascii_lower(fact)))
    )
    uses_jargon = answer.rlike(f"(?<![a-z])({'|'.join(JARGON)})(?![a-z])")
    violates_jargon_rule = col("uses_jargon") & col("task").eqNullSafe(
        QUALITY_EXPLANATION.name
    )
    # Deduplicate last, once each response has been reduced to its small validation result.
    return (
        _with_answer(responses_df)
        .withColumn("answer", ascii_lower(coalesce(answer, lit(""))))
        .withColumns(
            {"missing_fact_count": missing_fact_count, "uses_jargon": uses_jargon}
        )
        .withColumn(
            "passed",
            (answer != "") & (col("missing_fact_count") == 0) & ~violates_jargon_rule,
        )
        .select("response_id", "task", "missing_fact_count", "uses_jargon", "passed")
        .distinct()
    )


def _with_answer(responses_df: DataFrame) -> DataFrame:
    return responses_df.withColumn(
        "block", first_text_block(col("response"))
    ).withColumns(
        {
            "answer": coalesce("block", "response"),
            "has_text_block": col("block").isNotNull(),
        }
    )
