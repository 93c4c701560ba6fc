"""Standard criteria for the type 2 diabetes phenotype. Codes are strings, so ``250.3`` and ``250.30`` are distinct."""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.frames import create_small_table
from cohortloom.sources.schemas import CODE_LISTS_SCHEMA

# ICD-9 codes for type 1 diabetes, type 2 diabetes and related conditions, plus the medications for each type.
STANDARD_CRITERIA = {
    "t1_dx": (
        "250.01",
        "250.03",
        "250.11",
        "250.13",
        "250.21",
        "250.23",
        "250.31",
        "250.33",
        "250.41",
        "250.43",
        "250.51",
        "250.53",
        "250.61",
        "250.63",
        "250.71",
        "250.73",
        "250.81",
        "250.83",
        "250.91",
        "250.93",
    ),
    "t2_dx": (
        "250.00",
        "250.02",
        "250.2",
        "250.22",
        "250.3",
        "250.32",
        "250.4",
        "250.42",
        "250.5",
        "250.52",
        "250.6",
        "250.62",
        "250.7",
        "250.72",
        "250.8",
        "250.82",
        "250.9",
        "250.92",
    ),
    "related_dx": (
        "256.4",
        "277.7",
        "648",
        "648.01",
        "648.02",
        "648.03",
        "648.04",
        "648.81",
        "648.82",
        "648.83",
        "648.84",
        "790.2",
        "790.21",
        "790.22",
        "790.29",
        "791.5",
        "V77.1",
    ),
    "t1_med": (
        "insulin aspart",
        "insulin detemir",
        "insulin glargine",
        "insulin lente",
        "insulin nph",
        "insulin reg",
        "insulin,ultralente",
        "lantus",
    ),
    "t2_med": (
        "acarbose",
        "acetohexamide",
        "actos",
        "amaryl",
        "avandia",
        "chlorpropamide",
        "diabanase",
        "diabeta",
        "diabetamide",
        "diabinase",
        "diabinese",
        "exenatide",
        "glimepiride",
        "glipizide",
        "glucatrol",
        "glucotrol",
        "glucotrol xl",
        "glyburide",
        "glynase",
        "metformin",
        "micronase",
        "miglitol",
        "nateglinide",
        "pioglitazone",
        "prandin",
        "repaglinide",
        "rosiglitazone",
        "sitagliptin",
        "tolazamide",
        "tolbutamide",
        "troglitazone",
    ),
}

# Results at or above these thresholds are abnormal. Units are percent for HbA1c and mg/dL for glucose.
ABNORMAL_LAB_THRESHOLDS = {
    "hba1c": 6.0,
    "hemoglobin a1c": 6.0,
    "fasting blood": 110.0,
    "fasting blood glucose": 110.0,
    "glucose": 110.0,
    "glucose, serum": 110.0,
}


def standard_criteria(
    spark: SparkSession, except_for: Container[str] = ()
) -> DataFrame:
    """Return the standard criteria as code lists, excluding the caller's overrides named in ``except_for``."""
    rows = [
        (name, code)
        for name, codes in STANDARD_CRITERIA.items()
        if name not in except_for
        for code in codes
    ]
    return create_small_table(spark, CODE_LISTS_SCHEMA, *zip(*rows))
