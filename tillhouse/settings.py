"""Configure the Spark session and select the language model and encoder from its settings."""

import logging

from pyspark.sql import SparkSession

from tillhouse.reports.text_models import ChatEndpoint, TextModel, offline_model
from tillhouse.retrieval.encoders import DIMENSION, Encoder, HashingEncoder
from tillhouse.retrieval.pretrained import SentenceEncoder

CHAT_URL = "spark.tillhouse.chat.url"
CHAT_MODEL = "spark.tillhouse.chat.model"
CHAT_KEY_VARIABLE = "spark.tillhouse.chat.keyVariable"
ENCODER_DIR = "spark.tillhouse.encoder.dir"
ENCODER_DIMENSION = "spark.tillhouse.encoder.dimension"

# One refresh generates about 1,000 classes. By default Spark caches only 100, does not share them
# across streaming sessions, and captures a Python call site for every column expression.
# It also allows generated methods over 8,000 bytes, which the JVM never JIT-compiles.
SESSION_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_log = logging.getLogger(__name__)


def session_builder() -> SparkSession.Builder:
    """Return a session builder for an application that runs only these jobs.

    The settings must be applied before the application starts.
    """
    return SparkSession.builder.appName("tillhouse").config(map=SESSION_SETTINGS)


def get_configured_model(spark: SparkSession) -> TextModel:
    """Return the configured hosted model, falling back to the offline model."""
    if url := spark.conf.get(CHAT_URL, None):
        key_variable = spark.conf.get(CHAT_KEY_VARIABLE, None)
        return ChatEndpoint(url, spark.conf.get(CHAT_MODEL), key_variable)
    _log.warning("%s is not set, so texts come from the offline stand-in", CHAT_URL)
    return offline_model


def get_configured_encoder(spark: SparkSession) -> Encoder:
    """Return the configured pretrained sentence encoder, falling back to the hashing encoder."""
    if model_dir := spark.conf.get(ENCODER_DIR, None):
        return SentenceEncoder(
            model_dir, int(spark.conf.get(ENCODER_DIMENSION, str(DIMENSION)))
        )
    _log.warning(
        "%s is not set, so texts are matched by shared words, not meaning", ENCODER_DIR
    )
    return HashingEncoder()
