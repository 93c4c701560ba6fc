"""Quality filters for repetition within a document and boilerplate lines shared across a host's documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.exchange import shuffles_released
from cohortloom.llm.texts import WORD_PATTERN, filter_valid_ids, let, sanitize_text
from cohortloom.operators.frames import compute_once
from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import pin, materialize_with_size

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and detecting boilerplate lines.

    A document fails outright if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them are
    in repeated five-word windows. A line is removed if it appears in more than ``max_line_documents`` documents from
    the same host, regardless of the host's size. A document is flagged as ``depleted`` if removing those lines leaves
    fewer than ``min_words`` words or less than the fraction ``min_left_share`` of its original words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    min_left_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute each document's quality metrics and mark it ``kept`` unless it is ``base_failed`` or ``depleted``.

    Words are delimited by ASCII whitespace. In addition to ``doc_id`` and these flags, each row has ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words``,
    ``removed_lines`` (zero-based line indices) and ``n_words_left``.

    Lines are compared across documents after normalizing case, numbers and whitespace. Blank lines are preserved. Null
    text has no words and fails. Null hosts are grouped as one host. Rows that share an id each get a result but count
    as one document. Rows without an id are dropped.
    """
    return _apply_quality_rules(docs, rules, host_col).drop("version")


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all columns and boilerplate removed from ``text``."""
    changes = _apply_quality_rules(docs, rules, host_col).filter(
        "not kept or size(removed_lines) > 0"
    )
    changes = changes.select("doc_id", "version", "kept", "removed_lines").distinct()
    df = filter_valid_ids(docs).select(
        "doc_id", _row_fingerprint(host_col), F.struct("*").alias("row")
    )
    accepted = lookup_join(df, changes, ["doc_id", "version"], "left").filter(
        F.coalesce("kept", F.lit(True))
    )

    def remove_boilerplate(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    text = F.when(
        F.col("kept"), let(F.split("row.text", "\n"), remove_boilerplate)
    ).otherwise(F.col("row.text"))
    return accepted.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _row_fingerprint(host_col: str) -> Column:
    """Hash the host and text to distinguish rows that share an id."""
    return F.xxhash64(F.isnull(host_col), host_col, "text").alias("version")


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    with shuffles_released(docs.sparkSession):
        metrics = pin(_compute_metrics(filter_valid_ids(docs), host_col))
        boilerplate = materialize_with_size(_find_boilerplate_lines(metrics, rules))
    df = lookup_join(
        metrics.select("doc_id", "version", *METRIC_COLUMNS),
        boilerplate,
        ["doc_id", "version"],
        "left",
    )
    num_words = F.col("n_words")
    num_remaining = num_words - F.coalesce("lost_words", F.lit(0))
    base_failed = (num_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * num_words
    )
    is_depleted = (num_remaining < num_words) & (
        (num_remaining < rules.min_words)
        | (num_remaining < rules.min_left_share * num_words)
    )
    return df.select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        num_remaining.alias("n_words_left"),
        "version",
    )


def _compute_metrics(docs: DataFrame, host_col: str) -> DataFrame:
    """Compute document metrics and each line's hash and word count in a single pass over the text."""
    df = docs.select(
        "doc_id",
        _row_fingerprint(host_col),
        F.xxhash64(host_col).alias("host"),
        sanitize_text(),
    )
    words_by_line = F.transform(
        F.split("text", "\n"),
        lambda line: F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0),
    )
    df = compute_once(df, by_line=words_by_line)

    def summarize_line(words: Column) -> Column:
        normalized = F.regexp_replace(F.lower(F.concat_ws(" ", words)), "[0-9]+", "0")
        return F.struct(
            F.xxhash64(normalized).alias("line"), F.size(words).alias("words")
        )

    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda _, i: F.size(F.col("by_line")[i]) > 0
    )
    words = F.flatten("by_line")
    metric_exprs = (
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        let(words, _words_in_repeated_windows),
    )
    metric_cols = (
        expr.cast("long").alias(name)
        for name, expr in zip(METRIC_COLUMNS, metric_exprs, strict=True)
    )
    return df.select(
        "doc_id",
        "version",
        "host",
        *metric_cols,
        F.transform("by_line", summarize_line).alias("lines"),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows. Windows are sorted only for the few texts that have a repeat."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        indexed = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        num_repeated = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), num_repeated
        ).otherwise(0)

    window_starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    windows = F.transform(
        window_starts,
        lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(windows, count_repeated_words)
    ).otherwise(0)


def _find_boilerplate_lines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the indices and total word count of the boilerplate lines in each document that has any."""
    lines = metrics.select(
        "doc_id", "version", "host", F.posexplode("lines").alias("number", "summary")
    )
    lines = lines.select("doc_id", "version", "host", "number", "summary.*").filter(
        "words > 0"
    )
    doc_frequencies = lines.groupBy("host", "line").agg(
        F.count_distinct("doc_id").alias("documents")
    )
    boilerplate = doc_frequencies.filter(F.col("documents") > rules.max_line_documents)
    removed = lookup_join(
        lines, boilerplate.select("host", "line"), ["host", "line"], "left_semi"
    )
    sorted_lines = F.sort_array(F.collect_set(F.struct("number", "words")))
    removed_by_doc = removed.groupBy("doc_id", "version").agg(
        sorted_lines.alias("lost")
    )
    num_removed_words = F.aggregate("lost.words", F.lit(0), lambda acc, x: acc + x)
    return removed_by_doc.select(
        "doc_id",
        "version",
        F.col("lost.number").alias("removed_lines"),
        num_removed_words.alias("lost_words"),
    )
