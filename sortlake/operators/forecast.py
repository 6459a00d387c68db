"""Forecast weekly event counts of many groups by weighted means of their past weeks.

A forecast is the mean of a group's past weekly counts, weighted by age. How
fast the weights fall is learned: of several choices, the one is taken whose
forecasts from earlier weeks came nearest to what followed, over all groups.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weeks ahead that are forecast, weeks back that a forecast uses, and earlier forecasts that a choice is judged by.
AHEAD, HISTORY, TRIALS = 4, 52, 6

#: The weight of each past week, the latest first.
WEIGHTS: dict[str, list[float]] = {
    "mean of 12 weeks": [1 / 12] * 12,
    "mean of 26 weeks": [1 / 26] * 26,
    **{f"half-life of {h} weeks": [0.5 ** (i / h) / sum(0.5 ** (j / h) for j in range(HISTORY)) for i in range(HISTORY)]
       for h in (2, 4, 8, 16, 32)},
}
BASELINE = "mean of 12 weeks"


def weekly_counts(events: DataFrame, groups: list[str], time: str, as_of: dt.date) -> DataFrame:
    """``groups..., counts, oldest``: events in each week before the Monday ``as_of``, the latest first, and the week of the first event.

    Null is a group of its own. Events from ``as_of`` on don't count.
    """
    if as_of.weekday():
        raise ValueError("as_of must be a Monday")
    kept = HISTORY + AHEAD * (TRIALS + 1)
    back = F.floor((F.datediff(F.lit(as_of), F.to_date(time)) - 1) / 7).cast("int")
    weeks = (events.where(F.to_date(time) < F.lit(as_of)).groupBy(*groups, back.alias("back")).agg(F.count("*").alias("n")))
    recent = F.map_from_entries(F.collect_list(F.when(F.col("back") < kept, F.struct("back", "n"))))
    filled = F.transform(F.sequence(F.lit(0), F.lit(kept - 1)), lambda i: F.coalesce(F.col("recent")[i], F.lit(0)))
    return (weeks.groupBy(*groups).agg(recent.alias("recent"), F.max("back").alias("oldest"))
            .select(*groups, filled.alias("counts"), "oldest"))


def weighted_mean(weights: list[float], skipped: int = 0) -> Column:
    """The forecast from ``counts``, made ``skipped`` weeks before their end."""
    past = F.slice("counts", skipped + 1, len(weights))
    return F.aggregate(F.zip_with(past, F.array(*map(F.lit, weights)), lambda n, w: n * w), F.lit(0.0), lambda s, x: s + x)


def forecast_errors(counts: DataFrame) -> dict[tuple[str, int], float]:
    """The mean absolute error of each choice of weights, for forecasts made 4, 8, ... weeks before the end.

    Groups count from their first event on.
    """
    errors = []
    for skipped in range(AHEAD, AHEAD * (TRIALS + 1) + 1, AHEAD):
        for name, weights in WEIGHTS.items():
            mean = weighted_mean(weights, skipped)
            missed = reduce(Column.__add__, (F.abs(F.col("counts")[skipped - i] - mean) for i in range(1, AHEAD + 1))) / AHEAD
            errors.append(F.avg(F.when(F.col("oldest") >= skipped, missed)).alias(f"{name}@{skipped}"))
    found = counts.agg(*errors).collect()[0].asDict()
    return {(k.rsplit("@", 1)[0], int(k.rsplit("@", 1)[1])): v for k, v in found.items() if v is not None}


def best_weights(errors: dict[tuple[str, int], float], skipped: int) -> str:
    """The choice with the least error in the forecasts that end ``skipped`` weeks before the end, or earlier."""
    total = {n: sum(v for (m, s), v in errors.items() if m == n and s >= skipped + AHEAD) for n in WEIGHTS}
    return min(total, key=lambda n: (total[n], n != BASELINE))
