"""Run any analysis or job from the command line: ``python -m cohortloom NAME ARGUMENTS``.

Each command's arguments and options are derived from the signature of the function with the same name.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortloom.plans import (
    classification,
    clusters,
    evaluation,
    feature_etl,
    features,
    feeds,
    health_records,
    merges,
    phenotypes,
    prediction,
    samples,
    statistics,
    training,
    windows,
)
from cohortloom.scratch import scratch_released
from cohortloom.session import build_session
from cohortloom.streaming import (
    alerts,
    daily_refresh,
    model_quality,
    online_learning,
    patient_summary,
    phenotype_labels,
    window_features,
)

MODULES = (
    statistics,
    windows,
    features,
    feature_etl,
    feeds,
    merges,
    samples,
    training,
    evaluation,
    classification,
    prediction,
    health_records,
    phenotypes,
    clusters,
    alerts,
    daily_refresh,
    model_quality,
    online_learning,
    patient_summary,
    window_features,
    phenotype_labels,
)
# Parameters of any other type, such as lists and mappings, are parsed as JSON.
CONVERTERS = {"int": int, "float": float, "str": str}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take a SparkSession and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortloom", description="Clinical cohort analytics on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet instead of showing it",
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    master, command, output_path, num_rows = (
        options.pop(key) for key in ("master", "command", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cohortloom").setLevel(logging.INFO)
    spark = build_session(master)
    with scratch_released(spark):
        result = discover_commands()[command](spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=80)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    else:
        converter = CONVERTERS.get(
            parameter.annotation.removesuffix(" | None"), json.loads
        )
        parser.add_argument(
            option,
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )
