"""Declarative data quality checks, evaluated together in one pass over each checked table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.columns import union_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. All checks except ``not_null`` ignore nulls.

    Attributes:
        parent: for ``relationships``, the referenced table, which must contain each value in a
            column of the same name.
        severity: ``fail`` stops a job; ``warn`` is only reported.
    """

    table: str
    column: str
    name: Literal["unique", "not_null", "relationships"]
    parent: str | None = None
    severity: Literal["fail", "warn"] = "fail"

    def __post_init__(self) -> None:
        if self.name not in ("unique", "not_null", "relationships"):
            raise ValueError(f"unknown check {self.name!r}")
        if self.severity not in ("fail", "warn"):
            raise ValueError(f"unknown severity {self.severity!r}")
        if (self.name == "relationships") != (self.parent is not None):
            raise ValueError(
                "a relationships check needs a parent table, and no other has one"
            )


class ChecksFailedError(RuntimeError):
    """Raised when at least one check with severity ``fail`` has violations."""


def find_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each ``value`` that violates a check, with its ``row_count``."""
    return _count_violations(tables, checks).select(
        *_label_columns(checks), "value", "row_count"
    )


def check_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``failures`` and ``status`` (``pass``, ``warn`` or ``fail``).

    ``unique`` counts duplicated values; the other checks count rows.
    """
    violations_df = _count_violations(tables, checks)
    failure_count = F.when(_is_check_type(checks, "unique"), 1).otherwise(
        F.col("row_count")
    )
    all_checks_df = violations_df.sparkSession.range(len(checks), numPartitions=1).toDF(
        "check"
    )
    failures_df = (
        violations_df.select("check", failure_count.alias("failures"))
        .unionByName(all_checks_df.withColumn("failures", F.lit(0)))
        .groupBy(F.col("check").cast("int").alias("check"))
        .agg(F.sum("failures").alias("failures"))
    )
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    return failures_df.select(*_label_columns(checks), "failures").withColumn(
        "status", status
    )


def enforce_checks(report_df: DataFrame) -> None:
    """Log the warnings in a :func:`check_report`, and raise if any check has failed."""
    errors = []
    for row in report_df.filter("status != 'pass'").collect():
        message = f"{row.check_name} on {row.table_name}.{row.column_name}: {row.failures} failures"
        if row.status == "fail":
            errors.append(message)
        else:
            log.warning(message)
    if errors:
        raise ChecksFailedError("; ".join(sorted(errors)))


def _count_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return violations as ``check`` (an index into ``checks``), ``value`` and ``row_count``."""

    def unpivot_values(role: Literal["table", "parent"]) -> list[DataFrame]:
        structs_by_table: dict[str, list[Column]] = {}
        for index, check in enumerate(checks):
            if table := getattr(check, role):
                check_struct = F.struct(
                    F.lit(index).alias("check"), _checked_value(check).alias("value")
                )
                structs_by_table.setdefault(table, []).append(check_struct)
        return [
            tables[name].select(F.inline(F.array(*structs)))
            for name, structs in structs_by_table.items()
        ]

    # Aggregate before joining to the parent tables, so a hot key joins as a single row.
    counts_df = (
        union_all(unpivot_values("table"))
        .filter(F.col("value").isNull() == _is_check_type(checks, "not_null"))
        .groupBy("check", "value")
        .agg(F.count("*").alias("row_count"))
        .filter(~_is_check_type(checks, "unique") | (F.col("row_count") > 1))
    )
    parent_dfs = unpivot_values("parent")
    return (
        counts_df.join(union_all(parent_dfs), ["check", "value"], "left_anti")
        if parent_dfs
        else counts_df
    )


def _checked_value(check: Check) -> Column:
    """Cast the checked value to string. ``not_null`` only needs an empty-string placeholder."""
    value = F.col(check.column)
    return (
        F.when(value.isNotNull(), "")
        if check.name == "not_null"
        else value.cast("string")
    )


def _is_check_type(checks: Sequence[Check], name: str) -> Column:
    return F.col("check").isin(
        [index for index, check in enumerate(checks) if check.name == name]
    )


def _label_columns(checks: Sequence[Check]) -> list[Column]:
    labels = {
        "table_name": [check.table for check in checks],
        "column_name": [check.column for check in checks],
        "check_name": [check.name for check in checks],
        "severity": [check.severity for check in checks],
    }
    return [
        F.get(F.lit(values), "check").alias(name) for name, values in labels.items()
    ]
