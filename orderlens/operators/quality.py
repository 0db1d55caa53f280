"""Quality rules as data, their violation sets, a report and a gate.

A rule names a table, a column and a kind.  All rules on a table are counted
in one pass over it: row rules (not NULL, accepted values, positive) as
counters, folded into the grouping a uniqueness rule needs when there is one.
The report is a small DataFrame; only it, and at most a few sample rows of
the first failing rule, ever reach the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
POSITIVE = "positive"

@dataclass(frozen=True)
class Rule:
    position: int
    table_name: str
    check_name: str
    kind: str
    column: str
    message: str
    values: tuple[str, ...] = field(default=())
    allow_null: bool = True

    def row_condition(self) -> Column:
        """True for a row that breaks a row rule."""
        c = F.col(self.column)
        if self.kind == NOT_NULL:
            return c.isNull()
        if self.kind == ACCEPTED_VALUES:
            outside = c.isNotNull() & ~c.isin(*self.values)
            return outside if self.allow_null else (c.isNull() | outside)
        if self.kind == POSITIVE:
            bad = c.isNotNull() & (c <= 0)
            return bad if self.allow_null else (c.isNull() | bad)
        raise ValueError(f"{self.kind} is not a row rule")


class DataQualityError(Exception):
    """A quality rule failed.  Not a transient error: retrying cannot fix the data."""

    def __init__(self, rule: Rule, violations: int, sample: list[dict]):
        self.rule = rule
        self.violations = violations
        self.sample = sample
        lines = "\n".join(json.dumps(r, default=str, ensure_ascii=False) for r in sample)
        super().__init__(
            f"check {rule.position} {rule.table_name}.{rule.check_name} failed: {rule.message}; "
            f"{violations} violation(s); sample:\n{lines}"
        )


def violations(df: DataFrame, rule: Rule) -> DataFrame:
    """The violation set of one rule; empty means the rule passes.

    Row rules give the offending rows.  A uniqueness rule gives one row per
    repeated value, NULL counting as one value, with its row count ``n``.
    """
    if rule.kind == UNIQUE:
        return duplicate_values(df, rule.column)
    return df.where(rule.row_condition())


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """``(column, n)`` for every value on more than one row; NULL rows form one group."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def violation_count(df: DataFrame, rule: Rule) -> DataFrame:
    """One row, one column ``violations``: the size of the rule's violation set."""
    return violations(df, rule).agg(F.count(F.lit(1)).alias("violations"))


def sample_violations(df: DataFrame, rule: Rule, limit: int = 5) -> DataFrame:
    """Up to ``limit`` violating rows, in a repeatable order (a bounded top-k, never a full sort)."""
    v = violations(df, rule)
    return v.orderBy(*[F.col(c).asc_nulls_first() for c in v.columns]).limit(limit)


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``position, table_name, check_name, violations, passed``.

    Each table is read once.  When the table has a uniqueness rule, its row
    rules are counted inside the same grouping by the unique column (each
    group carries its row count and per-rule counters, combined map-side),
    so the one shuffle the uniqueness rule needs serves all of them.
    Otherwise the row rules fold into a single global aggregate.
    """
    parts: list[DataFrame] = []
    for table_name in dict.fromkeys(r.table_name for r in rules):
        df = tables[table_name]
        row_rules = [r for r in rules if r.table_name == table_name and r.kind != UNIQUE]
        unique_rules = [r for r in rules if r.table_name == table_name and r.kind == UNIQUE]
        counters = [F.count(F.when(r.row_condition(), F.lit(1))).alias(f"v{r.position}") for r in row_rules]
        if unique_rules:
            first, rest = unique_rules[0], unique_rules[1:]
            grouped = df.groupBy(first.column).agg(F.count(F.lit(1)).alias("_n"), *counters)
            totals = grouped.agg(
                F.count(F.when(F.col("_n") > 1, F.lit(1))).alias(f"v{first.position}"),
                *[F.coalesce(F.sum(f"v{r.position}"), F.lit(0)).alias(f"v{r.position}") for r in row_rules],
            )
            counted = [first] + row_rules
        else:
            rest = []
            totals = df.agg(*counters) if counters else None
            counted = row_rules
        if totals is not None:
            stacked = ", ".join(
                f"{r.position}, '{r.table_name}', '{r.check_name}', v{r.position}" for r in counted
            )
            parts.append(
                totals.selectExpr(
                    f"stack({len(counted)}, {stacked}) AS (position, table_name, check_name, violations)"
                )
            )
        for r in rest:
            parts.append(
                violation_count(df, r).select(
                    F.lit(r.position).alias("position"),
                    F.lit(r.table_name).alias("table_name"),
                    F.lit(r.check_name).alias("check_name"),
                    "violations",
                )
            )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        F.col("position").cast("int").alias("position"),
        "table_name",
        "check_name",
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def first_failure(report_rows: Sequence, rules: Sequence[Rule]) -> tuple[Rule, int] | None:
    """The failing rule with the lowest position, from collected report rows."""
    by_position = {r.position: r for r in rules}
    failing = sorted((row["position"], row["violations"]) for row in report_rows if not row["passed"])
    if not failing:
        return None
    position, count = failing[0]
    return by_position[position], int(count)


def enforce(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    report: DataFrame,
    sample_size: int = 5,
) -> list:
    """Collect the report (one row per rule) and raise on the first failing rule.

    Raises ``DataQualityError`` carrying the rule, its count and up to
    ``sample_size`` violating rows.  Returns the report rows when all pass.
    """
    rows = report.orderBy("position").collect()
    failed = first_failure(rows, rules)
    if failed is not None:
        rule, count = failed
        sample = [r.asDict() for r in sample_violations(tables[rule.table_name], rule, sample_size).collect()]
        raise DataQualityError(rule, count, sample)
    return rows


def samples_of_failing(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    limit: int = 5,
) -> DataFrame:
    """Up to ``limit`` rows per rule as JSON text, for every rule with a violation.

    Each branch is a bounded top-k over the rule's violation set, so a rule with
    millions of violations still sends only ``limit`` rows per task; the rank
    is then taken over those few rows.
    """
    out = None
    for r in rules:
        s = sample_violations(tables[r.table_name], r, limit)
        order = [F.col(c).asc_nulls_first() for c in s.columns]
        ranked = s.select(
            F.lit(r.position).cast("int").alias("position"),
            F.lit(r.table_name).alias("table_name"),
            F.lit(r.check_name).alias("check_name"),
            F.row_number().over(Window.orderBy(*order)).alias("sample_rank"),
            F.to_json(F.struct(*s.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out
