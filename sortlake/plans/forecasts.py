"""Forecasts for planning collections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.operators.forecast import AHEAD, BASELINE, WEIGHTS, best_weights, forecast_errors, weekly_counts, weighted_mean
from sortlake.operators.latest import latest_versions
from sortlake.plans.staging import staged_plan
from sortlake.sources.files import checkpointed, lake_for, write_table

#: The Monday that forecasts start from if no other is named.
FIRST_WEEK = dt.date(2024, 7, 1)


def report_forecast(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_WEEK) -> DataFrame:
    """The expected number of new reports of each city in each of the four weeks from the Monday ``as_of`` on.

    The chosen weights are stored under ``models/report_forecast`` of the
    lake. ``held_back_error`` there is the mean absolute error over the last
    four weeks of weights chosen without them, ``baseline_error`` that of the
    plain mean of twelve weeks.
    """
    reports = latest_versions(staged_plan(spark, source_dir, "reports"), "id", "updated_at")
    counts = checkpointed(weekly_counts(reports, ["province", "city"], "created_at", as_of))
    errors = forecast_errors(counts)
    chosen = best_weights(errors, 0)
    quality = (errors.get((best_weights(errors, AHEAD), AHEAD)), errors.get((BASELINE, AHEAD)))
    write_table(spark.createDataFrame([(as_of, chosen, WEIGHTS[chosen], *quality)],
                                      "as_of date, name string, weights array<double>, held_back_error double, baseline_error double"),
                lake_for(spark, source_dir).path("models", "report_forecast"))
    weeks = F.array(*[F.lit(as_of + dt.timedelta(weeks=i)) for i in range(AHEAD)])
    return counts.select("province", "city", F.explode(weeks).alias("week"), weighted_mean(WEIGHTS[chosen]).alias("expected"))
