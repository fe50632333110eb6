"""Native column expressions used across jobs.

All of these stay inside the JVM and whole-stage code generation; none calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the three credit-bureau scores in the weighted risk: (2, 3, 2) over 7.
RISK_WEIGHTS = (2.0, 3.0, 2.0)


def weighted_score(columns: list[str | Column], weights: tuple[float, ...] = RISK_WEIGHTS) -> Column:
    """Weighted mean ``sum(w_i * c_i) / sum(w_i)``, summed left to right, unrounded.

    A null input gives null. With the default weights this is the weighted credit risk
    ``(2*score_1 + 3*score_2 + 2*score_3) / 7``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    total = None
    for w, c in zip(weights, cols):
        term = F.lit(w) * c
        total = term if total is None else total + term
    return total / F.lit(sum(weights))


def whole_number(column: str | Column) -> Column:
    """Text read as a 64-bit whole number, or null when it is not one (never an error).

    ``'07'`` reads as 7; ``'N/A'``, ``'N/D'`` and ``'1.5'`` read as null.
    """
    c = F.col(column) if isinstance(column, str) else column
    return c.try_cast("bigint")


def iso_date(column: str | Column) -> Column:
    """``YYYY-MM-DD`` text as a date; any other form, and null, give null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def day_from_text(column: str | Column) -> Column:
    """``YYYY-MM-DD`` or ``dd/MM/yyyy`` text as a date; any other form, and null, give null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(iso_date(c), F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(c, "dd/MM/yyyy")))


def stable_sum(column: str | Column, digits: int = 6) -> Column:
    """Aggregate: the sum rounded to ``digits`` decimals.

    A floating-point sum depends on the order in which partitions are combined, so the same
    data can give totals differing in the last bits from run to run. Rounding to 6 decimals
    removes that noise and, for money amounts in cents, returns the exact decimal total.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.round(F.sum(c), digits)


def stable_mean(column: str | Column, digits: int = 6) -> Column:
    """Aggregate: :func:`stable_sum` divided by the number of non-null values (null if none)."""
    c = F.col(column) if isinstance(column, str) else column
    return stable_sum(c, digits) / F.count(c)
