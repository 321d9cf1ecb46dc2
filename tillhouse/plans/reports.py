"""Queries that call a language model, render its prompts or validate its responses.

An offline stub is used unless a model is provided. Reports are published to a temporary warehouse
and read back, so downstream actions never repeat a model call.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.jobs import reporting
from tillhouse.jobs.publishing import METRIC_TABLES, publish_report
from tillhouse.metrics.returns import customer_return_history
from tillhouse.model.star import SharedModel
from tillhouse.operators.execution import materialize, run_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.plans import metrics
from tillhouse.plans.inputs import (
    load_clean_tables,
    load_raw_tables,
    read_auxiliary_table,
)
from tillhouse.plans.retrieval import all_documents
from tillhouse.quality.accounting import quarantine_all
from tillhouse.quality.entities import ENTITIES
from tillhouse.reports import (
    advice,
    answers,
    flagged_customers,
    insights,
    prompts,
    quality_audit,
    review,
)
from tillhouse.reports.generation import generate, spread_calls
from tillhouse.reports.narratives import generate_narratives
from tillhouse.reports.text_models import DigestModel, TextModel, offline_model
from tillhouse.retrieval.documents import corpus_of
from tillhouse.retrieval.encoders import Encoder, HashingEncoder
from tillhouse.retrieval.search import retrieve
from tillhouse.settings import get_configured_encoder, get_configured_model
from tillhouse.sources.warehouse import Warehouse


def dq_audit_report(
    spark: SparkSession, data_dir: str, model: TextModel = offline_model
) -> DataFrame:
    """Report each type of data quality failure with its rate, sample records and an explanation."""
    report = quality_audit.audit_report(*_load_quality_inputs(spark, data_dir), model)
    return publish_report(Warehouse.temporary(spark), reporting.QUALITY_REPORT, report)


def flagged_return_customers(
    spark: SparkSession, data_dir: str, model: TextModel = offline_model
) -> DataFrame:
    """Generate an investigation brief for each customer with an anomaly score of 40 or more."""
    report = flagged_customers.briefs(
        metrics.customer_return_history(spark, data_dir), model
    )
    return publish_report(Warehouse.temporary(spark), reporting.FRAUD_REPORT, report)


def rag_query_history(
    spark: SparkSession,
    data_dir: str,
    model: TextModel = offline_model,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Retrieve the five nearest documents for each question and generate an answer from them."""
    questions = read_auxiliary_table(spark, data_dir, "questions")
    report = answers.answer_questions(
        all_documents(spark, data_dir), questions, encoder, model
    )
    return publish_report(Warehouse.temporary(spark), reporting.QUESTION_LOG, report)


def business_insights(
    spark: SparkSession, data_dir: str, model: TextModel = offline_model
) -> DataFrame:
    """Generate three executive summaries, each with its KPIs as nested JSON."""
    star_model = SharedModel(load_clean_tables(spark, data_dir))
    report = insights.summaries(spark, _build_insight_inputs(star_model), model)
    return publish_report(
        Warehouse.temporary(spark), reporting.EXECUTIVE_REPORT, report
    )


def render_prompts(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Render the prompts of all four reports for review or offline batch inference."""
    questions = read_auxiliary_table(spark, data_dir, "questions")
    star_model = SharedModel(load_clean_tables(spark, data_dir))
    findings, suspicious_customers, contexts, kpis = run_concurrently(
        spark,
        lambda: quality_audit.findings(*_load_quality_inputs(spark, data_dir)),
        lambda: flagged_customers.suspects(customer_return_history(star_model)),
        lambda: retrieve(corpus_of(spark, star_model), questions, encoder),
        lambda: insights.figures(spark, _build_insight_inputs(star_model)),
    )
    return union_all(
        [
            prompts.QUALITY_EXPLANATION.render(findings),
            prompts.FRAUD_BRIEF.render(suspicious_customers),
            prompts.PRODUCT_ANSWER.render(contexts),
            prompts.EXECUTIVE_SUMMARY.render(kpis),
        ]
    )


def hosted_model_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all explanations, briefs, answers and summaries with the session's hosted model.

    Falls back to the offline stub if none is configured. The ``model`` column records which
    was used.
    """
    requests = render_prompts(spark, data_dir, get_configured_encoder(spark))
    return generate_narratives(
        Warehouse.temporary(spark), requests, get_configured_model(spark)
    )


def sql_region_assessment(
    spark: SparkSession, data_dir: str, model: TextModel = offline_model
) -> DataFrame:
    """Assess each region's revenue and profit using a model called from SQL."""
    return advice.assess_regions(metrics.kpi_revenue_by_region(spark, data_dir), model)


def sql_vendor_recommendation(
    spark: SparkSession, data_dir: str, model: TextModel = offline_model
) -> DataFrame:
    """Recommend whether to keep, renegotiate or drop each vendor using a model called from SQL."""
    return advice.recommend_vendors(
        metrics.return_rate_by_vendor(spark, data_dir), model
    )


def batch_generate(
    spark: SparkSession, data_dir: str, model: TextModel = DigestModel()
) -> DataFrame:
    """Generate and store a completion per ``documents`` row. A failed call affects only its row."""
    documents = spread_calls(read_auxiliary_table(spark, data_dir, "documents"))
    completions = generate(documents, "text", model).drop("text")
    return publish_report(Warehouse.temporary(spark), "completions", completions)


def extract_response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer from each logged model response, excluding the reasoning."""
    return review.extract_answers(
        read_auxiliary_table(spark, data_dir, "model_responses")
    )


def generated_text_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged answer cites its facts and, for business readers, avoids jargon."""
    return review.review_answers(
        read_auxiliary_table(spark, data_dir, "model_responses")
    )


def _load_quality_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the quarantined records and the row count of each raw table."""
    raw_tables = load_raw_tables(spark, data_dir)
    entity_df = union_all(
        raw_tables(entity).select(lit(entity.name).alias("entity"))
        for entity in ENTITIES
    )
    row_counts = entity_df.groupBy("entity").agg(count("*").alias("bronze_count"))
    return quarantine_all(raw_tables), row_counts


def _build_insight_inputs(model: SharedModel) -> insights.MetricTables:
    def build_metric_table(name: str) -> DataFrame:
        metric_df = METRIC_TABLES[name](model)
        return materialize(metric_df) if name in insights.READ_TWICE else metric_df

    return build_metric_table
