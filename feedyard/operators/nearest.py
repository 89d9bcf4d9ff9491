"""The nearest place on a sphere for each of many places, and countries filled in from it.

Places become points of the unit sphere, so the 180th meridian and the poles need no special case.  Both
sides are divided into ever smaller cubes, and each step pairs the cubes of the places that search with
those of the places they may find.  A pair goes as soon as another cube is surely nearer.  What remains is
a few pairs for each cube, whether its surroundings are crowded or empty, and small pairs are compared
place by place.  Places with the same position count as one until the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
#: Distances are compared in whole metres, so a place up to a metre farther than the nearest may tie with it.
ONE_METRE = 1.0 / EARTH_RADIUS_M + 1e-12
#: Below this many comparisons a pair of cubes is no longer divided.
SMALL_PAIR = 64
#: How often each step has halved the cubes.  The last are as small as a double's last digit on the unit
#: sphere, and places in one of them are compared anyway.
LEVELS = range(3, 52, 2)

AXES = ("x", "y", "z")
POSITION = ("lat", "lon")


def is_located(latitude: Column, longitude: Column) -> Column:
    """True for finite coordinates on the globe other than the placeholder 0, 0."""
    finite = [F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)) for c in (latitude, longitude)]
    return finite[0] & finite[1] & (F.abs(latitude) <= 90) & ((latitude != 0) | (F.pmod(longitude, F.lit(360.0)) != 0))


def _positions(places: DataFrame) -> DataFrame:
    """Adds the place's position: latitude, longitude from 0 to 360, and its point of the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return (places.withColumns({"lat": F.col("latitude"), "lon": F.pmod(F.col("longitude"), F.lit(360.0))})
            .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))


def distance_m(a: str, b: str) -> Column:
    """Whole metres along the great circle between the points ``<a>x, <a>y, <a>z`` and ``<b>x, ...``."""
    def at(side: str, axis: int) -> Column:
        return F.col(side + AXES[axis % 3])

    cross = [at(a, i + 1) * at(b, i + 2) - at(a, i + 2) * at(b, i + 1) for i in range(3)]
    dot = sum((at(a, i) * at(b, i) for i in range(1, 3)), at(a, 0) * at(b, 0))
    angle = F.atan2(F.sqrt(cross[0] * cross[0] + cross[1] * cross[1] + cross[2] * cross[2]), dot)
    return F.round(angle * EARTH_RADIUS_M).cast("bigint")


def _cell(level: int) -> Column:
    """The cube that holds a point, of the ``8 ** level`` ones that divide a cube around the whole sphere."""
    return F.struct(*[F.floor((F.col(a) + 1.01) / 2.02 * 2.0 ** level).alias(a) for a in AXES])


def _cells(points: DataFrame, level: int, side: str) -> DataFrame:
    """The cubes with points: the cube of the last step around each, the bounds of its points and their number."""
    last = level - LEVELS.step if level > LEVELS.start else 0
    bounds = [f(a).alias(f"{side}_{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    return (points.groupBy(_cell(level).alias(f"{side}_cell"), _cell(last).alias(f"{side}_parent"))
            .agg(F.count("*").alias(f"{side}_points"), *bounds))


def _length(parts: list[Column]) -> Column:
    return F.sqrt(parts[0] * parts[0] + parts[1] * parts[1] + parts[2] * parts[2])


def _gap(axis: str) -> Column:
    return F.greatest(F.lit(0.0), F.col(f"a_low_{axis}") - F.col(f"b_high_{axis}"),
                      F.col(f"b_low_{axis}") - F.col(f"a_high_{axis}"))


def _span(axis: str) -> Column:
    return F.greatest(F.col(f"a_high_{axis}") - F.col(f"b_low_{axis}"), F.col(f"b_high_{axis}") - F.col(f"a_low_{axis}"))


def _near_pairs(parents: DataFrame, searching: DataFrame, known: DataFrame, level: int) -> DataFrame:
    """The pairs of cubes inside ``parents`` that may hold a nearest place.

    ``reach`` is a distance within which every point of the searching cube is sure to find a place.
    """
    pairs = (parents.join(_cells(searching, level, "a"), "a_parent").join(_cells(known, level, "b"), "b_parent")
             .withColumns({"least": _length([_gap(a) for a in AXES]), "most": _length([_span(a) for a in AXES])}))
    reach = F.least("reach", F.min("most").over(Window.partitionBy("a_cell")))
    return (pairs.withColumn("reach", reach).where(F.col("least") <= F.col("reach") + ONE_METRE)
            .select("a_cell", "b_cell", "reach", (F.col("a_points") * F.col("b_points") <= SMALL_PAIR).alias("small")))


def _compare(pairs: DataFrame, searching: DataFrame, known: DataFrame, level: int) -> DataFrame:
    """The nearest place of each searching position within the given pairs of cubes."""
    a = searching.select(_cell(level).alias("a_cell"), *POSITION, *[F.col(c).alias(f"a_{c}") for c in AXES])
    b = known.select(_cell(level).alias("b_cell"), "ind", "country", *[F.col(c).alias(f"b_{c}") for c in AXES])
    found = F.struct(distance_m("a_", "b_").alias("distance_m"), F.col("ind").alias("neighbour_ind"), "country")
    return pairs.join(a, "a_cell").join(b, "b_cell").groupBy(*POSITION).agg(F.min(found).alias("nearest"))


def nearest_places(spark: SparkSession, searching: DataFrame, known: DataFrame, folder: str) -> DataFrame:
    """For each position of ``searching``, the nearest row of ``known``; equal distances go to the smallest ``ind``.

    Both have ``latitude`` and ``longitude`` of located places; ``known`` has ``ind`` and ``country`` too.
    Returns ``lat, lon, nearest``, where ``nearest`` holds ``distance_m, neighbour_ind, country``.  There are
    no rows if ``known`` has none.  Each step is kept in the new folder ``folder``, so a lost executor repeats
    only its part of one step.  There is about one step for every two halvings from the globe to a crowded spot.
    Places less than a metre apart may all tie, so they are all compared with each other.
    """
    _positions(searching).select(*POSITION, *AXES).dropDuplicates(POSITION).write.parquet(f"{folder}/searching")
    (_positions(known).groupBy(*POSITION).agg(F.min(F.struct("ind", "country", *AXES)).alias("first"))
     .select("first.*").write.parquet(f"{folder}/known"))
    searching, known = (spark.read.parquet(f"{folder}/{side}") for side in ("searching", "known"))

    everything = F.struct(*[F.lit(0).cast("bigint").alias(a) for a in AXES])
    parents = spark.range(1).select(everything.alias("a_parent"), everything.alias("b_parent"), F.lit(4.0).alias("reach"))
    found = []
    for level in LEVELS:
        path = f"{folder}/pairs/level={level}"
        _near_pairs(parents, searching, known, level).write.parquet(path)
        pairs = spark.read.parquet(path)
        small = F.lit(True) if level == LEVELS[-1] else F.col("small")
        found.append(_compare(pairs.where(small), searching, known, level))
        large = pairs.where(~small)
        if large.isEmpty():
            break
        parents = large.select(F.col("a_cell").alias("a_parent"), F.col("b_cell").alias("b_parent"), "reach")
    return reduce(DataFrame.unionByName, found).groupBy(*POSITION).agg(F.min("nearest").alias("nearest"))


def fill_countries(spark: SparkSession, geo: DataFrame, folder: str) -> DataFrame:
    """Location rows with missing countries taken from the nearest located row that has one.

    A country is missing if it is NULL or empty.  Rows without usable coordinates stay as they are, and so
    do all others with a country.  Adds ``is_filled`` (true for rows whose country was sought),
    ``neighbour_ind`` and ``distance_m``.  Filled countries never serve as neighbours.
    """
    missing = F.coalesce(F.col("country") == "", F.lit(True))
    located = is_located(F.col("latitude"), F.col("longitude"))
    nearest = nearest_places(spark, geo.where(missing & located), geo.where(~missing & located), folder)
    sought = _positions(geo.where(missing & located)).join(nearest, [*POSITION], "left")
    columns = [F.col(c) for c in geo.columns]
    filled = sought.select(*[F.col("nearest.country").alias(c) if c == "country" else F.col(c) for c in geo.columns],
                           F.lit(True).alias("is_filled"), "nearest.neighbour_ind", "nearest.distance_m")
    unchanged = geo.where(~(missing & located)).select(
        *columns, F.lit(False).alias("is_filled"), *[F.lit(None).cast("bigint").alias(c) for c in ("neighbour_ind", "distance_m")])
    return unchanged.unionByName(filled)
