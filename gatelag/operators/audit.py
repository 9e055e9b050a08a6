"""Validate rows against named data quality rules."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import all_of
from gatelag.operators.reshape import pad_slots, slot_name, stack_expressions
from gatelag.workspace import materialize


class AuditResult(NamedTuple):
    """``summary`` has ``n_checked``, ``n_failed`` and ``first_id`` per rule; ``findings`` lists every violation."""

    summary: DataFrame
    findings: DataFrame


def run_audit(df: DataFrame, id_col: str, rules: Mapping[str, Column]) -> AuditResult:
    """Evaluate all rules in a single scan. A rule is true if the row passes and null if it cannot be evaluated.

    Rows with no violations get a null ID, so partial aggregation collapses them before the shuffle.
    """
    results_df = df.select(id_col, *[rule.alias(name) for name, rule in rules.items()])
    failing_id = F.when(~all_of(map(F.col, rules)), F.col(id_col)).alias(id_col)
    counts_df = materialize(
        results_df.groupBy(failing_id, *rules).agg(F.count("*").alias("n"))
    )

    checks_df = stack_expressions(counts_df, map(F.col, rules), [id_col, "n"])
    passed = F.col("value")
    rule_name = slot_name(rules).alias("rule_name")
    by_rule = pad_slots(checks_df, len(rules)).groupBy(rule_name)
    summary_df = by_rule.agg(
        F.sum(F.when(passed.isNotNull(), F.col("n")).otherwise(0)).alias("n_checked"),
        F.sum(F.when(~passed, F.col("n")).otherwise(0)).alias("n_failed"),
        F.min(F.when(~passed, F.col(id_col))).alias("first_id"),
    )
    return AuditResult(summary_df, checks_df.filter(~passed).select(id_col, rule_name))
