"""Error handling for malformed input that a reader must skip or cannot parse reliably."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

LOG = logging.getLogger(__name__)

STRICT_INPUT_KEY = "spark.cohortloom.strictInput"


class MalformedInputError(ValueError):
    """Raised for malformed input, only when strict input mode is enabled."""


def report(spark: SparkSession, message: str) -> None:
    """Log a warning, or raise ``MalformedInputError`` if ``spark.cohortloom.strictInput=true``."""
    if spark.conf.get(STRICT_INPUT_KEY, "false").lower() == "true":
        raise MalformedInputError(message)
    LOG.warning(message)
