"""Convert between dollars and integer cents. Window sums on bigints are exact and much faster than on wide decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents * F.lit(Decimal("0.01"))).cast("decimal(24,2)")
