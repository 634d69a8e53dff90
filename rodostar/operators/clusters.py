"""Dense groups of accidents on the map, of any shape."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance of two positions in degrees on a sphere."""
    north, east = F.radians(other_latitude - latitude) / 2, F.radians(other_longitude - longitude) / 2
    half_chord = F.pow(F.sin(north), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _cells(points: DataFrame, size_km: float, names: tuple[str, ...]) -> DataFrame:
    """Points with the cube of space that holds them, which works alike at every latitude."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    position = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return points.withColumns({name: F.floor(EARTH_KM * p / size_km) for name, p in zip(names, position)})


def _merging(df: DataFrame) -> DataFrame:
    """``df`` for a merge join: it grows with the accidents, and saved it is so small that Spark would broadcast it."""
    return df.hint("merge")


def _near(points: DataFrame, others: DataFrame, reach_km: float) -> DataFrame:
    """Pairs of a point and another (columns with ``_``) at most ``reach_km`` apart, a point with itself included."""
    around = _cells(points, reach_km, AXES)
    for axis in AXES:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    there = _cells(others, reach_km, AXES)
    there = there.select(*AXES, *(F.col(c).alias(f"_{c}") for c in others.columns))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    return around.join(_merging(there), [*AXES]).where(distance <= reach_km)


def linked_groups(links: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node`` and ``grupo``, the smallest node it is linked to over any number of ``links`` (``node``, ``_node``, both ways).

    Each round takes over the smallest label around, then that label's own label.
    """
    labels = stage(links.groupBy("node").agg(F.least("node", F.min("_node")).alias("grupo")), "labels")
    while True:
        around = links.join(_merging(labels.select(F.col("node").alias("_node"), F.col("grupo").alias("_grupo"))), "_node")
        lower = labels.join(_merging(around.groupBy("node").agg(F.min("_grupo").alias("_grupo"))), "node")
        lower = stage(lower.select("node", F.col("grupo").alias("before"), F.least("grupo", "_grupo").alias("grupo")), "labels")
        if lower.where("grupo < before").isEmpty():
            return lower.select("node", "grupo")
        onward = lower.select(F.col("node").alias("grupo"), F.col("grupo").alias("next"))
        labels = stage(lower.join(_merging(onward), "grupo").select("node", F.col("next").alias("grupo")), "labels")


def accident_clusters(
    accidents: DataFrame, stage: Callable[[DataFrame, str], DataFrame], reach_km: float = 1, densest: float = 0.01
) -> DataFrame:
    """Groups of densely packed accidents, each with its size, deaths, mean position and highways.

    An accident is dense if it has another within ``reach_km`` and less than the
    share ``densest`` of all accidents have more.  Dense accidents within reach of
    each other belong to one group, and so does a chain of them.

    Accidents at one position are counted before positions are compared.  For the
    links, dense positions so close together that all are within reach are taken
    as one, so a crowded junction has few links however many accidents it has.
    ``stage`` writes a table and returns it (for example
    :func:`rodostar.session.materialize`).
    """
    placed = accidents.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    placed = stage(placed.select("id", "latitude", "longitude", "br", "mortos"), "placed_accidents")
    position = ["latitude", "longitude"]
    points = stage(placed.groupBy(*position).agg(F.count(F.lit(1)).alias("n")), "positions")
    counts = _near(points.select(*position), points, reach_km).groupBy(*position).agg((F.sum("_n") - 1).alias("neighbours"))
    counts = stage(points.join(_merging(counts), position), "neighbours")

    # Few different numbers of neighbours occur, so the running sum over them is small.
    per_count = counts.groupBy("neighbours").agg(F.sum("n").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("neighbours")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = per_count.select("neighbours", above.alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    least = ranked.where((F.col("neighbours") > 0) & (F.col("above") < densest * F.col("all"))).agg(F.min("neighbours")).first()[0]
    dense = counts.where(F.col("neighbours") >= least) if least is not None else counts.limit(0)

    # All positions within one of these smaller cubes are in reach of each other.
    small = ("i", "j", "k")
    dense = _cells(dense.select(*position), 0.999 * reach_km / math.sqrt(3), small)
    dense = stage(dense.select(*position, F.concat_ws(" ", *small).alias("node")), "dense_positions")
    links = stage(_near(dense, dense, reach_km).select("node", "_node").distinct(), "links")
    grouped = placed.join(_merging(dense), position).join(_merging(linked_groups(links, stage)), "node")

    roads = F.collect_set(F.when(F.col("br").isNotNull(), F.struct(F.col("br").cast("decimal(38,0)").alias("number"), "br")))
    return (
        grouped.groupBy(F.col("grupo").alias("_grupo"))
        .agg(
            F.min("id").alias("grupo"),
            F.count(F.lit(1)).alias("acidentes"),
            F.count_if(F.col("mortos") > 0).alias("acidentes_fatais"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            F.array_join(F.transform(F.array_sort(roads), lambda r: r["br"]), ", ").alias("rodovias"),
        )
        .drop("_grupo")
    )
