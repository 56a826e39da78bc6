"""Ordered data quality rules for any table.

Applying a rule set produces validation results: each distinct input row, its occurrence count in
``copies``, and its first failed check in ``rule_id`` (null if all pass). Clean rows, quarantined
rows and all metrics are filters or aggregates of that DataFrame, so a table is shuffled once
regardless of the number of rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tallyhouse.functions.missing import is_true
from tallyhouse.functions.ratios import percent
from tallyhouse.functions.reshape import stack
from tallyhouse.operators.keys import (
    count_copies,
    count_duplicates_by_hash,
    repeat_rows,
)
from tallyhouse.operators.profiling import build_profile_aggregates


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """Rejects a row if ``passes`` evaluates to false or null on its original values."""

    rule_id: str
    passes: Column
    action = "reject"


@dataclass(frozen=True, eq=False)
class FillNullRule:
    """Fills nulls in ``column`` with ``value``."""

    rule_id: str
    column: str
    value: object
    action = "repair"


@dataclass(frozen=True, eq=False)
class RuleSet:
    """Drops exact duplicates as ``copies_rule``, then applies each rule to the remaining rows."""

    columns: Sequence[str]
    copies_rule: str
    rules: Sequence[ValidationRule | FillNullRule]

    @property
    def checks(self) -> list[ValidationRule]:
        return [rule for rule in self.rules if isinstance(rule, ValidationRule)]

    @property
    def rule_ids(self) -> list[str]:
        return [self.copies_rule, *(rule.rule_id for rule in self.rules)]

    def through(self, rule_id: str) -> "RuleSet":
        """Return a rule set with the rules up to and including ``rule_id``."""
        return replace(self, rules=self.rules[: self.rule_ids.index(rule_id)])

    def passes(self) -> Column:
        """Return a predicate that is true for rows that pass every check."""
        return reduce(and_, (check.passes for check in self.checks), lit(True))

    def first_failure(self) -> Column:
        """Return the id of a row's first failed check, or null if all pass."""
        failures = (
            when(~is_true(check.passes), check.rule_id) for check in self.checks
        )
        return coalesce(*failures, lit(None).cast("string"))

    def repair(self, rows: DataFrame) -> DataFrame:
        """Apply every :class:`FillNullRule` to ``rows``."""
        fill_rules = [rule for rule in self.rules if isinstance(rule, FillNullRule)]
        return rows.withColumns(
            {r.column: coalesce(r.column, lit(r.value)) for r in fill_rules}
        )

    def clean(self, rows: DataFrame) -> DataFrame:
        """Return the valid rows, deduplicated and repaired.

        Duplicates always have the same validation result, so checks run before the shuffle.
        """
        valid_rows = rows.filter(self.passes()).select(*self.columns)
        return self.repair(count_duplicates_by_hash(valid_rows).select(*self.columns))

    def verdicts(self, rows: DataFrame) -> DataFrame:
        """Return each distinct row with its ``copies`` and first failed ``rule_id``, if any."""
        return count_copies(rows).withColumn("rule_id", self.first_failure())

    def accepted(self, validation_results: DataFrame) -> DataFrame:
        """Return the rows with no rule violation, with fill rules applied."""
        return self.repair(validation_results.filter(col("rule_id").isNull())).select(
            *self.columns
        )

    def charges(self, validation_results: DataFrame) -> DataFrame:
        """Attribute each result's input rows to a ``rule_id``, with the count in ``rows``.

        The first occurrence keeps its ``rule_id`` (null if accepted); the rest get ``copies_rule``.
        """
        original = {"rule_id": col("rule_id"), "rows": 1}
        duplicates = {"rule_id": self.copies_rule, "rows": col("copies") - 1}
        return validation_results.select(
            *self.columns, stack([original, duplicates])
        ).filter(col("rows") > 0)

    def rejected(self, validation_results: DataFrame) -> DataFrame:
        """Return one row per rejected input row, including dropped duplicates."""
        violations = validation_results.filter(
            col("rule_id").isNotNull() | (col("copies") > 1)
        )
        rejection_counts = self.charges(violations).filter(col("rule_id").isNotNull())
        return repeat_rows(rejection_counts, col("rows")).select(
            *self.columns, "rule_id"
        )

    def summary(self, validation_results: DataFrame, *group_cols: str) -> DataFrame:
        """Return profile metrics, affected row counts per rule and the pass rate for each group."""
        affected_counts = {}
        is_valid = lit(True)
        for rule in self.rules:
            if isinstance(rule, FillNullRule):
                affected_counts[rule.rule_id] = count_if(
                    is_valid & col(rule.column).isNull()
                )
            else:
                fails_rule = col("rule_id").eqNullSafe(rule.rule_id)
                affected_counts[rule.rule_id] = count_if(fails_rule)
                is_valid &= ~fails_rule
        metrics = {
            **build_profile_aggregates(self.columns),
            **affected_counts,
            "clean_rows": count_if(is_valid),
            "accepted_rows": count_if(col("rule_id").isNull()),
        }
        counts = validation_results.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        return counts.withColumns(
            {
                self.copies_rule: col("duplicate_rows"),
                "rejected_rows": col("row_count") - col("clean_rows"),
                "pass_rate": percent(col("clean_rows"), col("row_count")),
            }
        )

    def funnel(self, validation_results: DataFrame) -> DataFrame:
        """Return one row per rule with its input, removed or repaired, and output row counts."""
        actions = ["deduplicate", *(rule.action for rule in self.rules)]
        steps = []
        rows_in = col("row_count")
        for rule_id, action in zip(self.rule_ids, actions, strict=True):
            rows_out = (
                rows_in if action == FillNullRule.action else rows_in - col(rule_id)
            )
            steps.append(
                {
                    "rule_id": rule_id,
                    "action": action,
                    "rows_in": rows_in,
                    "rows_affected": col(rule_id),
                    "rows_out": rows_out,
                }
            )
            rows_in = rows_out
        return self.summary(validation_results).select(stack(steps))
