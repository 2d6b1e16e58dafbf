"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

A source with a target of 1.4 times its size contributes one full copy of every document. The remaining 0.4 is sampled
without replacement. Each document's inclusion probability is proportional to its priority, and documents that reach 1
are always included. The rest are ranked by random odds divided by inclusion odds, and the lowest ranks are selected.
The sample size is fixed in words rather than documents, because targets are specified in words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, replace
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.llm.corpus import drop_null_ids, text_or_empty, word_count
from cardsift.session import materialize

MAX_SOURCES = 100_000
RANK_RESOLUTIONS = (2**3, 2**11, 2**19)

Source = str | None


@dataclass(frozen=True)
class Quota:
    """Sampling parameters for one source.

    ``scale`` converts priorities to inclusion probabilities, and ``cutoff`` is the maximum log rank to select.
    """

    source: Source
    source_size: int
    target: float
    whole_copies: int
    scale: float = 0.0
    cutoff: float = -math.inf


_QUOTA_SCHEMA = "planned string, source_size bigint, target double, whole_copies bigint, scale double, cutoff double"


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget_left = Fraction(budget)
    weight_left = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget_left * positive_weights[source] / weight_left,
            Fraction(max_epochs) * sizes[source],
        )
        budget_left -= targets[source]
        weight_left -= positive_weights[source]
    return targets


class SourceMixer:
    """Samples weighted mixes from a corpus with a ``source`` column, computing size statistics once up front.

    ``size`` defaults to the word count and ``priority`` to the logarithm of the size, which favors full texts over
    fragments without letting the longest dominate. The same ``seed`` gives the same mix regardless of partitioning.

    Null is treated as a regular source. Documents of size 0 are never sampled. Duplicate rows count separately but
    share a random draw. Only one row per source is collected or broadcast; exceeding ``MAX_SOURCES`` raises an error.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column | None = None,
        priority: Column | None = None,
        seed: int = 0,
    ):
        size = (
            word_count(text_or_empty())
            if size is None
            else F.greatest(size.cast("bigint"), F.lit(0))
        )
        self._docs = drop_null_ids(docs)
        self._seed = seed
        self._traits = F.struct(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            size.alias("size"),
            (F.lit(None) if priority is None else priority)
            .cast("double")
            .alias("priority"),
        )
        self._measured = materialize(self._docs.select(F.inline(F.array(self._traits))))
        totals = (
            self._measured.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"Over {MAX_SOURCES} sources; group them before weighting them."
            )
        self.source_sizes: dict[Source, int] = dict(totals)

    def plan(
        self, weights: Mapping[Source, float], budget: float, max_epochs: float
    ) -> list[Quota]:
        """Compute quotas for a mix of ``budget`` words. Each source's total is within half a document of its target."""
        quotas = [
            Quota(
                source,
                self.source_sizes[source],
                float(target),
                target // max(self.source_sizes[source], 1),
            )
            for source, target in allocate_budget(
                self.source_sizes, weights, budget, max_epochs
            ).items()
        ]
        return self._with_cutoffs(self._with_scales(quotas))

    def report(self, quotas: list[Quota]) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (size times copies), source, copies and inclusion per row."""
        sampled = self._drawn(self._measured, quotas).withColumn(
            "taken", F.col("size") * F.col("copies")
        )
        return sampled.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "copies",
            "inclusion",
        )

    def mix(self, quotas: list[Quota]) -> DataFrame:
        """Return one row per sampled copy of each document, with all its columns. No text is shuffled."""
        rows = self._docs.select(
            F.struct("*").alias("row"), F.inline(F.array(self._traits))
        )
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._drawn(rows, quotas).select("row", copies).select("row.*")

    def _per_source(self, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return F.broadcast(self._docs.sparkSession.createDataFrame(table))

    def _drawn(self, df: DataFrame, quotas: list[Quota]) -> DataFrame:
        """Join each row to its source's quota and add its inclusion probability, Pareto rank and copy count."""
        quotas_df = self._per_source(map(astuple, quotas), _QUOTA_SCHEMA)
        inclusion = F.col("inclusion")
        rank = F.col("log_rank")
        uniform = (
            F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(self._seed)), 12) + 0.5
        ) / 2.0**52
        is_sampled = (inclusion == 1) | F.coalesce(
            rank <= F.col("cutoff"), F.lit(False)
        )
        copies = F.when(
            F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
        ).otherwise(0)
        return (
            df.join(quotas_df, F.col("source").eqNullSafe(F.col("planned")))
            .withColumn(
                "priority",
                F.greatest(F.coalesce("priority", F.log1p("size")), F.lit(1e-6)),
            )
            .withColumn(
                "wanted", F.col("target") - F.col("whole_copies") * F.col("source_size")
            )
            .withColumn(
                "inclusion", F.least(F.col("scale") * F.col("priority"), F.lit(1.0))
            )
            .withColumn(
                "log_rank",
                F.when(
                    (inclusion > 0) & (inclusion < 1),
                    _logit(uniform) - _logit(inclusion),
                ),
            )
            .withColumn("copies", copies.cast("int"))
        )

    def _with_scales(self, quotas: list[Quota]) -> list[Quota]:
        """Increase each source's scale until its expected sample size reaches the target.

        Rows with inclusion probability 1 count toward the target and are excluded from rescaling.
        """
        # Decimal sums are order-independent, so the scales converge exactly and reruns are deterministic.
        weighted_size = F.when(
            F.col("inclusion") < 1, F.col("size") * F.col("priority")
        ).cast("decimal(38, 8)")
        scale = F.try_divide(
            F.max("wanted") - _sum_always_included_size(),
            F.sum(weighted_size).cast("double"),
        )
        while True:
            scales = dict(
                self._drawn(self._measured, quotas)
                .groupBy("source")
                .agg(scale)
                .collect()
            )
            updated_quotas = [
                replace(quota, scale=max(quota.scale, scales[quota.source] or 0.0))
                for quota in quotas
            ]
            if updated_quotas == quotas:
                return quotas
            quotas = updated_quotas

    def _with_cutoffs(self, quotas: list[Quota]) -> list[Quota]:
        """Find the rank cutoff that brings each source's sample closest to its target size.

        To avoid sorting a whole source, successively finer rank histograms of a few hundred bins each locate the bin
        containing the cutoff. Only the final bin, which holds less than a millionth of the source, is sorted.
        """
        size, budget_left = F.col("size"), F.col("room")

        def sum_preceding_sizes(order: Column) -> Column:
            return F.sum(size).over(Window.partitionBy("source").orderBy(order)) - size

        # Rows with inclusion probability 1 have a null rank, so they consume the budget first.
        candidates = (
            self._drawn(self._measured, quotas)
            .where("inclusion > 0")
            .withColumnRenamed("wanted", "room")
        )
        for bins_per_unit in RANK_RESOLUTIONS:
            binned = candidates.withColumn(
                "bin", F.floor(F.col("log_rank") * bins_per_unit)
            )
            bins = binned.groupBy("source", "room", "bin").agg(
                F.sum(size).alias("size")
            )
            bin_budgets = bins.withColumn(
                "room", budget_left - sum_preceding_sizes(F.asc_nulls_first("bin"))
            ).dropna(subset="bin")
            boundaries = (
                bin_budgets.where(budget_left > 0)
                .groupBy("source")
                .agg(F.max("bin"), F.min(budget_left))
                .collect()
            )
            cutoff_bins = self._per_source(
                boundaries, "ending string, last_bin bigint, room double"
            )
            in_cutoff_bin = F.col("source").eqNullSafe(F.col("ending")) & (
                F.col("bin") == F.col("last_bin")
            )
            candidates = (
                binned.drop("room")
                .join(cutoff_bins, in_cutoff_bin)
                .select("source", "size", "log_rank", "room")
            )

        by_rank = candidates.groupBy("source", "room", "log_rank")
        fits_budget = sum_preceding_sizes(F.asc("log_rank")) + size / 2 <= budget_left
        flagged_ranks = by_rank.agg(F.sum(size).alias("size")).withColumn(
            "taken", F.when(fits_budget, F.col("log_rank"))
        )
        cutoffs = {
            source: (
                math.nextafter(min_rank, -math.inf)
                if max_selected is None
                else max_selected
            )
            for source, min_rank, max_selected in flagged_ranks.groupBy("source")
            .agg(F.min("log_rank"), F.max("taken"))
            .collect()
        }
        return [
            replace(quota, cutoff=cutoffs.get(quota.source, -math.inf))
            for quota in quotas
        ]


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _sum_always_included_size() -> Column:
    return F.sum(F.when(F.col("inclusion") == 1, F.col("size")).otherwise(0))
