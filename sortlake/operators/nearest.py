"""For each event, the nearest earlier one of its kind on a sphere.

Places become points in space, in a grid of cubes. So there are no edges at
the poles or at the 180th meridian, and a straight line is never longer than
the way along the sphere.

Crowded places would make all events of a cube meet. So the search starts in
cubes small enough to hold few events each, and only events that found nothing
there search the next, four times larger ones. Any two of these are further
apart than the last search reached, so there are few of them in a large cube,
and the number of compared pairs grows with the number of events only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortlake.sources.files import checkpointed

RADIUS_KM = 6371.0
_DAY = 86_400_000_000
#: Each search reaches four times as far as the one before; the finest reaches 1 / 4 ** 12 of the greatest distance.
_STEP, _FINEST = 4, 12
#: Pairs for each event that the first search may compare.
_PAIRS = 8
_AXES = ("x", "y", "z")


def _moments(events: DataFrame) -> DataFrame:
    """Events of one kind, place and time count as one, with the smallest id."""
    lat = F.col("latitude") + F.lit(0.0)
    # The 180th meridian has two longitudes, and the poles have all.
    lon = F.when(F.abs(lat) == 90, 0.0).when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude") + F.lit(0.0))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time"))
    return events.select("id", "kind", lat.alias("lat"), lon.alias("lon"), micros.alias("t"))


def _in_space(moments: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return moments.withColumns({"x": RADIUS_KM * F.cos(lat) * F.cos(lon), "y": RADIUS_KM * F.cos(lat) * F.sin(lon), "z": RADIUS_KM * F.sin(lat)})


def _distance(a: str, b: str) -> Column:
    """Kilometres along the sphere between two places."""
    lat = lambda s: F.radians(f"{s}.lat")
    half = lambda c: F.pow(F.sin((F.radians(f"{a}.{c}") - F.radians(f"{b}.{c}")) / 2), 2)
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half("lat") + F.cos(lat(a)) * F.cos(lat(b)) * half("lon"))))


def _cube(axis: Column, reach: Column | float) -> Column:
    return F.floor(axis / (4 * reach))


def _first_reach(moments: DataFrame, max_km: float, period: int) -> int:
    """How many times finer than the greatest distance the first search has to be."""
    reach = F.lit(max_km) / F.pow(F.lit(float(_STEP)), F.col("finer"))
    cubes = (moments.withColumn("finer", F.explode(F.sequence(F.lit(0), F.lit(_FINEST))))
             .groupBy("finer", "kind", F.floor(F.col("t") / period).alias("period"), *(_cube(F.col(a), reach).alias(a) for a in _AXES)).count())
    sums = cubes.groupBy("finer").agg(F.sum(F.col("count").cast("double") * F.col("count")).alias("pairs"), F.sum("count").alias("n")).collect()
    return min((r.finer for r in sums if r.pairs <= _PAIRS * r.n), default=_FINEST)


def nearest_earlier(events: DataFrame, max_km: float, max_days: int) -> DataFrame:
    """``id, earlier_id, distance_km`` for each event that has an earlier one near it.

    ``events`` has id, kind, latitude, longitude (in degrees) and time
    (without time zone), none of them null. An earlier event is of the same
    kind, at most ``max_days`` old and at most ``max_km`` away. The nearest
    is taken; of equally near ones the latest, then the one with the smallest
    id.
    """
    span, period = max_days * _DAY, 2 * max_days * _DAY
    events = _moments(events)
    place = ["kind", "lat", "lon"]
    at_place = Window.partitionBy(*place).orderBy("t")
    moments = checkpointed(_in_space(events.groupBy(*place, "t").agg(F.min("id").alias("id"))
                                     .withColumns({"last_t": F.lag("t").over(at_place), "last_id": F.lag("id").over(at_place)})))
    here = F.coalesce(F.col("last_t") >= F.col("t") - span, F.lit(False))
    answers = [moments.where(here).select(*place, "t", F.col("last_id").alias("earlier_id"), F.lit(0.0).alias("distance_km"))]
    open_ones = moments.where(~here)

    for finer in range(_first_reach(moments, max_km, period), -1, -1):
        reach = max_km / _STEP**finer
        margin = reach * (1 + 1e-9) + 1e-9
        cubes = lambda a: F.explode(F.sequence(_cube(F.col(a) - margin, reach), _cube(F.col(a) + margin, reach)))
        asking = open_ones.withColumn("period", F.explode(F.sequence(F.floor((F.col("t") - span) / period), F.floor(F.col("t") / period))))
        for a in _AXES:
            asking = asking.withColumn(f"cube_{a}", cubes(a))
        known = moments.select("*", F.floor(F.col("t") / period).alias("period"), *(_cube(F.col(a), reach).alias(f"cube_{a}") for a in _AXES))
        keys = ["kind", "period", *(f"cube_{a}" for a in _AXES)]
        met = asking.alias("a").join(known.alias("b"), [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys])
        found = (met.where((F.col("b.t") < F.col("a.t")) & (F.col("b.t") >= F.col("a.t") - span))
                 .withColumn("km", _distance("a", "b")).where(F.col("km") <= reach)
                 .groupBy(*(F.col(f"a.{c}").alias(c) for c in (*place, "t")))
                 .agg(F.min(F.struct("km", (-F.col("b.t")).alias("age"), F.col("b.id").alias("id"))).alias("best")))
        found = checkpointed(found)
        # Spark cannot plan a union of bare checkpoints of joined tables, so the answers are unpacked after it.
        answers.append(found.select(*place, "t", F.col("best.id").alias("earlier_id"), F.col("best.km").alias("distance_km")))
        if finer:
            open_ones = checkpointed(open_ones.join(found, [*place, "t"], "left_anti"))

    every = answers[0]
    for more in answers[1:]:
        every = every.unionByName(more)
    return events.join(every, [*place, "t"]).select("id", "earlier_id", "distance_km")
