"""Validate records against required-field and key constraints. An invalid record does not affect other records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.merging import prune_by_batch_keys
from chalkreel.operators.skew import with_group_totals


@dataclass(frozen=True)
class Check:
    """Constraint violated when the SQL condition ``broken_if`` is true for a record."""

    name: str
    broken_if: str

    def flag(self, records: DataFrame, flag_column: str) -> DataFrame:
        return records.withColumn(flag_column, F.expr(self.broken_if))


@dataclass(frozen=True)
class ForeignKey:
    """Constraint violated when a non-null ``column`` has no matching ``id`` in ``parent``."""

    name: str
    column: str
    parent: DataFrame

    def flag(self, records: DataFrame, flag_column: str) -> DataFrame:
        joined = _left_join_ids(records, self.column, self.parent)
        return joined.withColumn(
            flag_column, F.expr(f"{self.column} IS NOT NULL AND _match IS NULL")
        ).drop("_match")


@dataclass(frozen=True)
class NotExists:
    """Constraint violated when ``column`` matches an existing ``id`` in ``table``."""

    name: str
    column: str
    table: DataFrame

    def flag(self, records: DataFrame, flag_column: str) -> DataFrame:
        return (
            _left_join_ids(records, self.column, self.table)
            .withColumn(flag_column, F.isnotnull("_match"))
            .drop("_match")
        )


@dataclass(frozen=True)
class Unique:
    """Constraint violated by all records with a duplicate non-null ``column``. ``position`` identifies each record."""

    name: str
    column: str
    position: Sequence[str]

    def flag(self, records: DataFrame, flag_column: str) -> DataFrame:
        return with_group_totals(
            records,
            [self.column],
            {flag_column: F.count("*") > 1},
            self.position,
            flag_column,
            "left",
        )


Rule = Check | ForeignKey | NotExists | Unique


def check_constraints(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``broken_rules``: the names of the rules that each record violates, in the order given."""
    flag_columns = [f"_breaks_{index}" for index in range(len(rules))]
    for rule, flag_column in zip(rules, flag_columns):
        records = rule.flag(records, flag_column)
    violations = F.array(
        *(
            F.when(F.col(flag_column), rule.name)
            for rule, flag_column in zip(rules, flag_columns)
        )
    )
    return records.withColumn("broken_rules", F.array_compact(violations)).drop(
        *flag_columns
    )


def with_reject_reason(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reject_reason``: the name of the first violated rule, or null for a valid record."""
    checked = check_constraints(records, rules)
    return checked.withColumn("reject_reason", F.get("broken_rules", 0)).drop(
        "broken_rules"
    )


def _left_join_ids(records: DataFrame, column: str, table: DataFrame) -> DataFrame:
    ids = prune_by_batch_keys(
        table.select("id"), records.selectExpr(f"{column} AS id"), ["id"]
    )
    return records.join(
        ids.selectExpr("id AS _match"), F.expr(f"{column} = _match"), "left"
    )
