"""How two vessels faced each other when they came close: bearings, courses and closing speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import EARTH_RADIUS_M
from tidewatch.functions.geo import epoch_seconds
from tidewatch.functions.parsing import parse_double

METRES_PER_SECOND = 1852 / 3600  # of one knot
PING = ["mmsi", "timestamp", "latitude", "longitude", "sog"]


def _side(n: int) -> list:
    return [F.col(f"{c}_{n}").alias(c) for c in PING]


def reported_courses(pings: DataFrame, reports: DataFrame) -> DataFrame:
    """The least course over ground that was reported with each of ``pings``.

    ``reports`` are preprocessed reports that keep the archive's ``cog``.  They are cut down to the
    wanted pings before anything is grouped.
    """
    kept = reports.select(*PING, parse_double(F.col("cog")).alias("course"))
    kept = kept.where((F.col("course") >= 0) & (F.col("course") < 360))
    return kept.join(pings.distinct(), PING, "left_semi").groupBy(*PING).agg(F.min("course").alias("course"))


def approach_geometry(candidates: DataFrame, reports: DataFrame) -> DataFrame:
    """Bearing to each other, angle between courses, relative and closing speed of each candidate.

    The earlier of the two pings is moved along its course to the time of the later one first.
    Without both courses nothing is told; vessels under a metre apart have no bearing.
    """
    courses = reported_courses(candidates.select(*_side(1)).unionByName(candidates.select(*_side(2))), reports)
    d = candidates
    for n in (1, 2):
        named = courses.select(*[F.col(c).alias(f"{c}_{n}") for c in [*PING, "course"]])
        d = d.join(named, [f"{c}_{n}" for c in PING], "left")
    later = epoch_seconds("timestamp_2") - epoch_seconds("timestamp_1")
    both = F.col("course_1").isNotNull() & F.col("course_2").isNotNull()
    for n in (1, 2):
        speed, way = F.col(f"sog_{n}") * METRES_PER_SECOND, F.radians(f"course_{n}")
        d = d.withColumn(f"_e{n}", speed * F.sin(way)).withColumn(f"_n{n}", speed * F.cos(way))
    middle = F.radians((F.col("latitude_1") + F.col("latitude_2")) / 2)
    east = EARTH_RADIUS_M * F.radians(F.col("longitude_2") - F.col("longitude_1")) * F.cos(middle)
    north = EARTH_RADIUS_M * F.radians(F.col("latitude_2") - F.col("latitude_1"))

    def moved(gap, axis: str):
        return gap - F.when(later > 0, F.col(f"_{axis}1")).otherwise(F.col(f"_{axis}2")) * later

    d = d.withColumn("_east", moved(east, "e")).withColumn("_north", moved(north, "n"))
    d = d.withColumn("_apart", F.sqrt(F.col("_east") * F.col("_east") + F.col("_north") * F.col("_north")))
    faced = both & (F.col("_apart") >= 1)

    def bearing(n: int, sign: int):
        turn = F.pmod(F.degrees(F.atan2(sign * F.col("_east"), sign * F.col("_north"))) - F.col(f"course_{n}"), F.lit(360.0))
        return F.when(faced, F.when(turn >= 360, 0.0).otherwise(turn)).alias(f"relative_bearing_{n}")

    de, dn = F.col("_e2") - F.col("_e1"), F.col("_n2") - F.col("_n1")
    turn = F.abs(F.col("course_1") - F.col("course_2"))
    closing = -(F.col("_east") * de + F.col("_north") * dn) / F.col("_apart") / METRES_PER_SECOND
    return d.select(
        "pair_id",
        "pair_id_2",
        "collision_timestamp",
        "mmsi_1",
        "mmsi_2",
        "course_1",
        "course_2",
        bearing(1, 1),
        bearing(2, -1),
        F.round(F.least(turn, 360 - turn), 1).alias("course_difference"),
        F.when(both, F.round(F.sqrt(de * de + dn * dn) / METRES_PER_SECOND, 2)).alias("relative_speed_knots"),
        F.when(faced, F.round(closing, 2)).alias("closing_speed_knots"),
    )
