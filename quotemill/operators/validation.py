"""Split a batch into valid and rejected rows, with rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotemill.feeds import PRICE_SPIKE_THRESHOLD, Feed
from quotemill.functions.numbers import parse_number
from quotemill.operators.frames import any_of, with_column_evaluated_once

SPIKE_LABEL = "Price spike anomalies detected"
_SEPARATOR = "; "


@dataclass(frozen=True)
class ValidationResult:
    """Result of validating a batch. Every input row is in ``valid`` or ``rejected``, unchanged."""

    is_valid: bool
    valid: DataFrame
    rejected: DataFrame
    errors: list[str] = field(default_factory=list)
    warnings: list[str] = field(default_factory=list)


def missing_columns(df: DataFrame, feed: Feed) -> list[str]:
    """Return the required columns that are missing from ``df``."""
    present = set(df.columns)
    return [name for name in feed.required if name not in present]


def require_columns(df: DataFrame, feed: Feed) -> ValidationResult:
    """Reject the entire batch, without raising, if a required column is missing."""
    missing = missing_columns(df, feed)
    if missing:
        error = f"Missing required columns: {', '.join(missing)}"
        return ValidationResult(False, valid=df.limit(0), rejected=df, errors=[error])
    return ValidationResult(True, valid=df, rejected=df.limit(0))


def validate(
    df: DataFrame, feed: Feed, spike_threshold: float = PRICE_SPIKE_THRESHOLD
) -> ValidationResult:
    """Validate a batch against a feed's rules.

    Rejected rows get two extra columns: ``failed_rules``, the names of the rules they violate, and
    ``rejection_reason``, the error summary for the entire batch. Spikes only produce a warning.
    """
    column_check = require_columns(df, feed)
    if not column_check.is_valid:
        return column_check

    annotated_df, report = judge(df, feed, spike_threshold)
    is_valid = F.size("failed_rules") == 0
    return ValidationResult(
        report.is_valid,
        valid=annotated_df.filter(is_valid).select(*df.columns),
        rejected=annotated_df.filter(~is_valid),
        errors=report.errors.split(_SEPARATOR) if report.errors else [],
        warnings=[report.warnings] if report.warnings else [],
    )


def judge(
    df: DataFrame, feed: Feed, spike_threshold: float = PRICE_SPIKE_THRESHOLD
) -> tuple[DataFrame, Row]:
    """Return all rows with ``failed_rules`` and ``rejection_reason``, plus the batch report."""
    report = validation_report(df, feed, by=(), spike_threshold=spike_threshold).first()
    parsed_df, violations = _evaluate_rules(df, feed)
    annotated_df = parsed_df.select(
        *df.columns, true_condition_names(violations).alias("failed_rules")
    )
    reason = F.when(F.size("failed_rules") > 0, F.lit(report.errors).cast("string"))
    return annotated_df.withColumn("rejection_reason", reason), report


def validation_report(
    df: DataFrame,
    feed: Feed,
    by: Sequence[str] = ("fetched_at",),
    spike_threshold: float = PRICE_SPIKE_THRESHOLD,
) -> DataFrame:
    """Return row counts, error messages, the spike warning and validation status per group."""
    parsed_df, violations = _evaluate_rules(df, feed)
    is_rejected = any_of(violations.values())
    has_spike = F.lit(False)
    if feed.spike_measure in df.columns:
        has_spike = is_spike(F.col("_numbers")[feed.spike_measure], spike_threshold)

    errors = [_count_message(rule.label, violations[rule.name]) for rule in feed.rules]
    report_df = parsed_df.groupBy(*by).agg(
        F.count_if(~is_rejected).alias("valid_rows"),
        F.count_if(is_rejected).alias("rejected_rows"),
        F.nullif(F.concat_ws(_SEPARATOR, *errors), F.lit("")).alias("errors"),
        _count_message(SPIKE_LABEL, has_spike).alias("warnings"),
    )
    all_rejected = (F.col("valid_rows") == 0) & (F.col("rejected_rows") > 0)
    failed = all_rejected & F.lit(feed.needs_valid_rows)
    return report_df.select(
        F.lit(feed.name).alias("feed"), "*", (~failed).alias("is_valid")
    )


def price_spikes(df: DataFrame, threshold: float = PRICE_SPIKE_THRESHOLD) -> DataFrame:
    """Return the market rows, valid or not, whose reported 24-hour change exceeds ``threshold``."""
    change = F.col("price_change_24h")
    return (
        df.withColumn("price_change_24h", parse_number(change))
        .filter(is_spike(change, threshold))
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )


def is_spike(pct_change: Column, threshold: float = PRICE_SPIKE_THRESHOLD) -> Column:
    """Check whether the absolute percentage change strictly exceeds ``threshold`` (a fraction)."""
    return F.abs(pct_change) > round(threshold * 100, 10)


def with_parsed_measures(
    df: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse ``measures`` to doubles once. Return the DataFrame and its columns by name."""
    columns = {name: F.col(name) for name in df.columns}
    present = [name for name in measures if name in columns]
    parsed_measures = F.struct(
        *[parse_number(columns[name]).alias(name) for name in present]
    )
    columns.update({name: F.col("_numbers")[name] for name in present})
    return with_column_evaluated_once(df, "_numbers", parsed_measures), columns


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true, in order."""
    joined = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.array_remove(F.split(joined, ","), "")


def _evaluate_rules(df: DataFrame, feed: Feed) -> tuple[DataFrame, dict[str, Column]]:
    parsed_df, columns = with_parsed_measures(df, feed.measures)
    return parsed_df, {rule.name: rule.is_broken(columns) for rule in feed.rules}


def _count_message(label: str, condition: Column) -> Column:
    """Build an aggregate that yields ``<label>: <n> rows``, or null if no rows match."""
    match_count = F.nullif(F.count_if(condition), F.lit(0))
    return F.concat(F.lit(f"{label}: "), match_count.cast("string"), F.lit(" rows"))
