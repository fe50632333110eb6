"""Declarative data-quality rules compiled to native Spark column expressions.

A rule is a frozen dataclass that compiles to a boolean :class:`Column` which is true only
when the row passes: a null or NaN value fails every rule that reads it. A
:class:`RuleSet` combines rules into one filter (so Catalyst can push it into the scan and
fuse it into generated code) and can name the first rule a row breaks, for quarantine.

Two profiles are defined. ``STRICT`` is the default for the medallion pipeline;
``RELAXED`` is the looser rule set of the CSV report job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Present:
    """The column is not null (an empty string counts as present)."""

    column: str
    reason: str = ""

    def check(self) -> Column:
        return F.col(self.column).isNotNull()

    @property
    def name(self) -> str:
        return self.reason or f"{self.column}_missing"


@dataclass(frozen=True)
class InRange:
    """``low <(=) column <(=) high``; null and NaN fail. ``None`` leaves a side open."""

    column: str
    low: float | None = None
    high: float | None = None
    low_closed: bool = True
    high_closed: bool = True
    reason: str = ""

    def check(self) -> Column:
        c = F.col(self.column)
        cond = c.isNotNull() & ~F.isnan(c.cast("double"))
        if self.low is not None:
            cond = cond & ((c >= self.low) if self.low_closed else (c > self.low))
        if self.high is not None:
            cond = cond & ((c <= self.high) if self.high_closed else (c < self.high))
        return cond

    @property
    def name(self) -> str:
        return self.reason or f"{self.column}_out_of_range"


Rule = Present | InRange


@dataclass(frozen=True)
class RuleSet:
    """An ordered conjunction of rules."""

    rules: tuple[Rule, ...]

    def passes(self) -> Column:
        """True exactly when every rule passes; never null."""
        if not self.rules:
            return F.lit(True)
        return F.coalesce(reduce(lambda a, b: a & b, (r.check() for r in self.rules)), F.lit(False))

    def first_failure(self) -> Column:
        """Name of the first rule the row breaks, or null when it passes them all."""
        expr = None
        for rule in self.rules:
            failed = ~F.coalesce(rule.check(), F.lit(False))
            expr = F.when(failed, F.lit(rule.name)) if expr is None else expr.when(failed, F.lit(rule.name))
        return expr if expr is not None else F.lit(None).cast("string")

    def apply(self, df: DataFrame) -> DataFrame:
        """Rows passing every rule."""
        return df.filter(self.passes())

    def split(self, df: DataFrame, reason_column: str = "reason") -> tuple[DataFrame, DataFrame]:
        """(passing rows, failing rows with the first broken rule in ``reason_column``).

        Both sides are lazy filters over the same input; every input row lands in exactly
        one of them.
        """
        tagged = df.withColumn(reason_column, self.first_failure())
        passing = tagged.filter(F.col(reason_column).isNull()).drop(reason_column)
        failing = tagged.filter(F.col(reason_column).isNotNull())
        return passing, failing


@dataclass(frozen=True)
class Profile:
    """Rule sets for the four silver entities."""

    name: str
    person: RuleSet
    company: RuleSet
    transaction: RuleSet
    risk: RuleSet


def _scores_in_unit_range() -> tuple[Rule, ...]:
    return tuple(InRange(f"score_{i}", 0.0, 1.0) for i in (1, 2, 3))


# Strict rules: persons need id and name, 0 <= salary <= 10000 and 0 < age < 60;
# transactions need both ids and 0 <= amount < 10000; risk rows need an id and scores in [0, 1].
STRICT = Profile(
    name="strict",
    person=RuleSet(
        (
            Present("person_id"),
            Present("person_name"),
            InRange("salary", 0, 10000),
            InRange("age", 0, 60, low_closed=False, high_closed=False),
        )
    ),
    company=RuleSet((Present("company_id"),)),
    transaction=RuleSet(
        (
            Present("person_id"),
            Present("company_id"),
            Present("amount"),
            InRange("amount", 0, 10000, high_closed=False),
        )
    ),
    risk=RuleSet((Present("client_id"),) + _scores_in_unit_range()),
)

# Relaxed rules: persons need only an id, 0 <= salary < 100000 and 0 < age < 60;
# transactions need both ids and 0 < amount < 100000; risk ids may be null.
RELAXED = Profile(
    name="relaxed",
    person=RuleSet(
        (
            Present("person_id"),
            InRange("salary", 0, 100000, high_closed=False),
            InRange("age", 0, 60, low_closed=False, high_closed=False),
        )
    ),
    company=RuleSet((Present("company_id"),)),
    transaction=RuleSet(
        (
            Present("person_id"),
            Present("company_id"),
            Present("amount"),
            InRange("amount", 0, 100000, low_closed=False, high_closed=False),
        )
    ),
    risk=RuleSet(_scores_in_unit_range()),
)

PROFILES = {"strict": STRICT, "relaxed": RELAXED}

# A complete transaction: all four fields present and a positive amount, no upper bound.
COMPLETE_TRANSACTION = RuleSet(
    (
        Present("person_id"),
        Present("company_id"),
        Present("amount"),
        Present("txn_date"),
        InRange("amount", 0, None, low_closed=False),
    )
)
