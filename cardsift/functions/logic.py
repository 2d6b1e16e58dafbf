"""Null-safe boolean logic and conditional column helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.policy import UNKNOWN


def null_to_false(condition: Column) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def count_true(*flags: Column) -> Column:
    return reduce(add, (flag.cast("int") for flag in flags))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Unmatched rows get null unless ``otherwise`` is chained."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def null_to_unknown(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN))


def sum_or_zero(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def optimizer_barrier(column: Column) -> Column:
    """Wrap a column so the optimizer cannot inline it into later filters or push predicates past it."""
    return F.explode(F.array(column))
