"""Data-quality rules: warn, drop or fail, with per-rule counts.

A rule is a name, a SQL predicate and an action.  A NULL predicate counts as a
violation.  Every rule is evaluated on the same rows before anything is
dropped, so a fail rule fires even on a row a drop rule would remove, and a
failed run writes nothing.

Counting is one aggregate of ``count_if`` columns: a single pass that Spark
combines map-side, so the counts cost one scan of the checked columns and a
one-row shuffle, whatever the data size or skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.columns import KNOWN_REGIONS

WARN = "warn"
DROP = "drop"
FAIL = "fail"
ACTIONS = (WARN, DROP, FAIL)


@dataclass(frozen=True)
class Rule:
    """One expectation: rows should satisfy ``condition`` (a SQL predicate)."""

    name: str
    condition: str
    action: str = WARN

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}; use one of {ACTIONS}")

    def ok(self) -> Column:
        """True when the row passes; NULL results fail."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule has violations; nothing has been written."""

    def __init__(self, rule: str, failed: int):
        super().__init__(f"expectation {rule!r} failed on {failed} row(s)")
        self.rule = rule
        self.failed = failed


# The three stacked rules of the order pipeline's silver stage.
ORDER_RULES = (
    Rule("order_id must not be null", "order_id IS NOT NULL", FAIL),
    Rule("amount must be positive", "amount > 0", DROP),
    Rule("region is known", "region IN (" + ", ".join(f"'{r}'" for r in KNOWN_REGIONS) + ")", WARN),
)


def rule_named(rules: Sequence[Rule], name: str) -> Rule:
    for r in rules:
        if r.name == name:
            return r
    raise KeyError(name)


def metrics(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str | Column] = ()) -> DataFrame:
    """Passed and failed counts per rule (and per group, if given).

    Columns: the group columns, rule, action, rows_processed, passed, failed.
    """
    aggs = [F.count(F.lit(1)).alias("rows_processed")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(~r.ok()).alias(f"_failed_{i}"))
    grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.col(f"_failed_{i}").alias("failed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    ).alias("_r")
    keys = [c for c in grouped.columns if c != "rows_processed" and not c.startswith("_failed_")]
    out = grouped.select(*keys, "rows_processed", stacked)
    return out.select(
        *keys,
        F.col("_r.rule").alias("rule"),
        F.col("_r.action").alias("action"),
        "rows_processed",
        (F.col("rows_processed") - F.col("_r.failed")).alias("passed"),
        F.col("_r.failed").alias("failed"),
    )


def flag(df: DataFrame, rule: Rule, name: str = "violated") -> DataFrame:
    """Keep every row and add a boolean column that is true on violations."""
    return df.withColumn(name, ~rule.ok())


def keep_passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every drop rule (warn rows stay, fail rules were checked)."""
    out = df
    for r in rules:
        if r.action == DROP:
            out = out.filter(r.ok())
    return out


def check_fail_rules(counts: dict[str, int], rules: Sequence[Rule]) -> None:
    """Raise for the first fail rule with violations."""
    for r in rules:
        if r.action == FAIL and counts.get(r.name, 0) > 0:
            raise ExpectationFailed(r.name, counts[r.name])


def count_rows_and_failures(df: DataFrame, rules: Sequence[Rule]) -> tuple[int, dict[str, int]]:
    """Row count and failure count per rule, in one pass (one small row to the driver)."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(~r.ok()).alias(f"f{i}") for i, r in enumerate(rules)]
    ).first()
    return int(row["rows"]), {r.name: int(row[f"f{i}"]) for i, r in enumerate(rules)}


def count_failures(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Failure counts per rule, computed in one pass (one small row to the driver)."""
    if not rules:
        return {}
    return count_rows_and_failures(df, rules)[1]


def enforce(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, dict[str, int]]:
    """Check all rules, abort on a failing fail rule, then drop per drop rules.

    Returns the surviving rows (lazily) and the failure count per rule.  The
    count pass runs before anything downstream can write.
    """
    counts = count_failures(df, rules)
    check_fail_rules(counts, rules)
    return keep_passing(df, rules), counts
