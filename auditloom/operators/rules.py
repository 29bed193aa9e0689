"""Data quality rules and suites, defined as named Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_get,
    coalesce,
    col,
    expr,
    lit,
    sequence,
    shiftleft,
    when,
)

from auditloom.functions.columns import all_null, any_of, null_as_false, literal_at


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level expectation. A row violates it when ``expect`` is false; null passes.

    ``label`` is a short form of the message for charts. Rules that share a message are counted
    together.
    """

    rule_id: str
    message: str
    expect: Column
    label: str | None = None

    @cached_property
    def broken(self) -> Column:
        """True where the rule is violated; never null."""
        return null_as_false(~self.expect)


@dataclass(frozen=True, eq=False)
class TableRule(Rule):
    """A table-level or group-level expectation, where ``expect`` is an aggregate expression."""


def _to_expression(violation: Column | str) -> Column:
    return expr(violation) if isinstance(violation, str) else violation


def custom_row_rule(rule_id: str, violation: Column | str, message: str) -> Rule:
    """Create a row rule that fails where ``violation`` (SQL, a Column or a pandas UDF call) is true."""
    return Rule(rule_id, message, ~_to_expression(violation))


def custom_table_rule(rule_id: str, violation: Column | str, message: str) -> TableRule:
    """Create a table rule that fails when the aggregate ``violation`` is true."""
    return TableRule(rule_id, message, ~_to_expression(violation))


@dataclass(frozen=True, eq=False)
class Suite:
    """A set of rules evaluated in a single pass over a table.

    Rules are numbered by position from 1, with row rules before table rules. Reports that keep one
    error per row use the lowest-numbered violation. A row whose ``blank_columns`` are all null is
    treated as a blank spreadsheet row and passes all row rules.
    """

    name: str
    rules: Sequence[Rule]
    table_rules: Sequence[TableRule] = ()
    blank_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        rule_ids = [rule.rule_id for rule in self.all_rules]
        if len(set(rule_ids)) != len(rule_ids):
            raise ValueError(f"Suite {self.name!r} uses a rule id twice: {rule_ids}")

    @property
    def all_rules(self) -> list[Rule]:
        return [*self.rules, *self.table_rules]

    @property
    def labels(self) -> dict[str, str]:
        """The chart label for each message, defaulting to the message itself."""
        return {rule.message: rule.label or rule.message for rule in self.all_rules}

    def only(self, rule_ids: Iterable[str]) -> Suite:
        """Return a copy of the suite containing only the given rules."""
        selected_ids = set(rule_ids)
        return replace(
            self,
            rules=[rule for rule in self.rules if rule.rule_id in selected_ids],
            table_rules=[
                rule for rule in self.table_rules if rule.rule_id in selected_ids
            ],
        )

    def plus(self, *rules: Rule) -> Suite:
        """Return a copy of the suite with the given row rules appended."""
        return replace(self, rules=[*self.rules, *rules])

    def is_blank(self, df: DataFrame) -> Column:
        available_columns = set(df.columns)
        return all_null(
            [name for name in self.blank_columns if name in available_columns]
        )

    def breaks(self, df: DataFrame) -> dict[str, Column]:
        """Return the violation condition for each row rule, keyed by rule id."""
        is_not_blank = ~self.is_blank(df)
        return {rule.rule_id: rule.broken & is_not_blank for rule in self.rules}

    def breaks_any(self, df: DataFrame) -> Column:
        return self._any_broken & ~self.is_blank(df)

    def broken_numbers(self, df: DataFrame) -> Column:
        """Return each row's violated rule numbers in ascending order; empty for a passing row."""
        return when(self.is_blank(df), array()).otherwise(self._broken_numbers)

    def broken_bits(self, df: DataFrame) -> Column:
        """Encode violations as a bitmask, with rule 1 in the lowest bit, for cheap grouping and merging.

        Intended for fixed suites of up to 63 rules. Use :meth:`broken_numbers` for arbitrary suites.
        """
        if len(self.rules) > 63:
            raise ValueError(
                f"Suite {self.name!r} has too many rules for one 64-bit integer"
            )
        return when(self.is_blank(df), 0).otherwise(self._broken_bits)

    def recorded_in(self, bitmask_column: str) -> Suite:
        """Return a suite whose row rules read their results from a :meth:`broken_bits` column."""
        bitmask = col(bitmask_column)
        rules = [
            replace(rule, expect=bitmask.bitwiseAND(1 << i) == 0)
            for i, rule in enumerate(self.rules)
        ]
        return Suite(self.name, rules)

    def numbers_in(self, bitmask_column: str) -> Column:
        """Decode a :meth:`broken_bits` column into an array of rule numbers."""
        rule_numbers = sequence(lit(1), lit(len(self.rules)))
        return F.filter(
            rule_numbers,
            lambda rule_number: bit_get(bitmask_column, rule_number - 1) == 1,
        )

    def first_broken_number(self, df: DataFrame) -> Column:
        """Return the lowest violated rule number, or null. Short-circuits at the first violation."""
        return when(~self.is_blank(df), coalesce(*self._numbers_if_broken))

    def rule_id_of(self, rule_number: Column | str) -> Column:
        return literal_at((rule.rule_id for rule in self.all_rules), rule_number)

    def message_of(self, rule_number: Column | str) -> Column:
        return literal_at((rule.message for rule in self.all_rules), rule_number)

    @cached_property
    def names(self) -> dict[str, Column]:
        """The ``rule_id`` and ``error`` columns derived from a ``rule_no`` column."""
        return {
            "rule_id": self.rule_id_of("rule_no"),
            "error": self.message_of("rule_no"),
        }

    @cached_property
    def _any_broken(self) -> Column:
        return any_of([lit(False), *(rule.broken for rule in self.rules)])

    @cached_property
    def _broken_bits(self) -> Column:
        bits = (
            shiftleft(rule.broken.cast("bigint"), i)
            for i, rule in enumerate(self.rules)
        )
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    @cached_property
    def _numbers_if_broken(self) -> list[Column]:
        rule_numbers = [
            when(rule.broken, rule_number)
            for rule_number, rule in enumerate(self.rules, 1)
        ]
        return rule_numbers or [lit(None).cast("int")]

    @cached_property
    def _broken_numbers(self) -> Column:
        # Use array_remove because it supports whole-stage code generation, unlike array_compact.
        zero = lit(0)
        return array_remove(
            array(*(coalesce(n, zero) for n in self._numbers_if_broken)), 0
        )
