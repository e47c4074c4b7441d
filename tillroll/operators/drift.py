"""Population stability index between a baseline and a current distribution."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECILES = [i / 10 for i in range(1, 10)]


#: Values around a percentile that are few enough to be looked at one by one.
FEW = 1000

#: How far approximate percentiles are off at most, as a share of the values, and how finely Spark computes them.
MARGIN, ACCURACY = 1e-3, 10_000


def exact_percentiles(values: DataFrame, column: str, probs=DECILES, few: int = FEW) -> list[float | None]:
    """Exact percentiles with linear interpolation between ordered values; nulls don't count.

    Nothing is sorted. Approximate percentiles give bounds around each wanted rank, counts check
    them, and the search goes on between them until few values are left. Each step leaves about a
    five-hundredth of the values, so the number of steps hardly grows with the data.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull()).persist()
    try:
        n = v.count()
        if not n:
            return [None for _ in probs]
        spans = [_Span((n - 1) * p, last=n) for p in probs]
        while wide := [s for s in spans if s.last - s.first > few]:
            _narrow(v, wide)
        inside = reduce(or_, [s.holds(ends=True) for s in spans])
        found = sorted((r["v"], r["count"]) for r in v.where(inside).groupBy("v").count().collect())
        return [s.value(found) for s in spans]
    finally:
        v.unpersist()


@dataclass
class _Span:
    """Bounds of the values at a fractional rank, counted from 0; None is no bound.

    ``below`` values are less than low, ``first`` not more than low, and ``last`` less than high. So
    there are last - first values between the bounds, however often the bounds themselves occur.
    """

    rank: float
    last: int
    low: float | None = None
    high: float | None = None
    below: int = 0
    first: int = 0
    margin: float = MARGIN

    def holds(self, ends: bool) -> Column:
        v, inside = F.col("v"), F.lit(True)
        if self.low is not None:
            inside &= v >= self.low if ends else v > self.low
        if self.high is not None:
            inside &= v <= self.high if ends else v < self.high
        return inside

    def shares(self) -> list[float]:
        places = [(r - self.first) / (self.last - self.first) for r in (math.floor(self.rank), math.ceil(self.rank))]
        return [min(max(places[0] - self.margin, 0.0), 1.0), min(max(places[1] + self.margin, 0.0), 1.0)]

    def value(self, found: list[tuple[float, int]]) -> float:
        at, ends = self.below, []
        for value, n in found:
            if (self.low is None or value >= self.low) and (self.high is None or value <= self.high):
                ends += [value for r in (math.floor(self.rank), math.ceil(self.rank)) if at <= r < at + n]
                at += n
        return ends[0] + (ends[1] - ends[0]) * (self.rank - math.floor(self.rank))


def _narrow(v: DataFrame, spans: list[_Span]) -> None:
    """Move the bounds of each span closer, where counts show that its rank stays between them."""
    near = v.agg(*[F.percentile_approx(F.when(s.holds(ends=False), F.col("v")), s.shares(), ACCURACY) for s in spans]).first()
    counts = v.agg(*[F.count_if(c) for low, high in near for c in (F.col("v") < low, F.col("v") <= low, F.col("v") < high, F.col("v") <= high)]).first()
    for k, (s, (low, high)) in enumerate(zip(spans, near, strict=True)):
        below, first, last, upto = counts[4 * k : 4 * k + 4]
        if below <= math.floor(s.rank):
            s.low, s.below, s.first = low, below, first
        if upto > math.ceil(s.rank):
            s.high, s.last = high, last
        s.margin *= 2  # so that bounds which miss the rank do so only once


def psi_report(baseline: DataFrame, current: DataFrame, column: str, floor: float = 1e-4) -> dict:
    """Edges from baseline deciles, per-bin shares and the stability index.

    A value's bin is the number of edges strictly below it. Shares below
    ``floor`` are raised to it before taking Σ (a − e)·ln(a / e).
    """
    edges = exact_percentiles(baseline, column)
    bin_expr = sum((F.when(F.col(column) > F.lit(e), 1).otherwise(0) for e in edges if e is not None), F.lit(0))

    def shares(df: DataFrame) -> list[float]:
        counts = df.where(F.col(column).isNotNull()).groupBy(bin_expr.alias("bin")).count().collect()
        total = sum(r["count"] for r in counts)
        got = {r["bin"]: r["count"] for r in counts}
        return [(got.get(k, 0) / total) if total else 0.0 for k in range(len(edges) + 1)]

    e, a = shares(baseline), shares(current)
    ef, af = [max(x, floor) for x in e], [max(x, floor) for x in a]
    psi = sum((ak - ek) * math.log(ak / ek) for ak, ek in zip(af, ef))
    return {"psi": psi, "edges": edges, "baseline_shares": e, "current_shares": a}


def drift_row(spark, report: dict, model_name: str, report_date, threshold: float = 0.2) -> DataFrame:
    details = json.dumps({"edges": report["edges"], "baseline_shares": report["baseline_shares"],
                          "current_shares": report["current_shares"]})
    return spark.createDataFrame(
        [(model_name, report_date, report["psi"], details)],
        "model_name string, report_date string, psi double, details string",
    ).select(
        "model_name",
        F.to_date("report_date").alias("report_date"),
        (F.col("psi") > threshold).alias("drift_detected"),
        F.round("psi", 6).cast("decimal(8,6)").alias("psi_score"),
        "details",
    )
