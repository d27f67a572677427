"""Harbours and anchorages, found from where vessels lie still."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import AreaConfig
from tidewatch.operators.cleaning import preprocess
from tidewatch.operators.graph import connected_components
from tidewatch.operators.traffic import grid_cells
from tidewatch.sources.stages import ensure_checkpoint_dir

CELL = ["lat_bin", "lon_bin"]


def still_reports(raw: DataFrame, area: AreaConfig = AreaConfig()) -> DataFrame:
    """Valid reports of the area and period from vessels slower than a moving one."""
    slow = preprocess(raw, replace(area, min_sog=0.0, max_sog=area.min_sog))
    return slow.where(F.col("sog") < area.min_sog)


def _shifted(cells: DataFrame, steps: list[tuple[int, int]], *keep: str) -> DataFrame:
    """Each cell once per step, moved by it."""
    moved = [F.struct((F.col("lat_bin") + a).alias("lat_bin"), (F.col("lon_bin") + b).alias("lon_bin")) for a, b in steps]
    return cells.select(*keep, F.explode(F.array(*moved)).alias("_to")).select(*keep, "_to.*")


def stopping_places(still: DataFrame, encounters: DataFrame, least_vessels: int = 3) -> DataFrame:
    """Places where at least ``least_vessels`` vessels lay still, with the close encounters there.

    A cell belongs to a place if vessels lay still in it and enough of them in it and its eight
    neighbours; cells that touch form one place, named by its first cell.
    """
    ensure_checkpoint_dir(still.sparkSession)
    around = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
    lain = grid_cells(still).groupBy(*CELL, "mmsi").agg(F.count(F.lit(1)).alias("reports")).checkpoint()
    near = _shifted(lain, around, "mmsi").groupBy(*CELL).agg(F.countDistinct("mmsi").alias("vessels"))
    busy = near.where(F.col("vessels") >= least_vessels).join(lain, CELL, "left_semi").select(*CELL).checkpoint()
    own = F.struct(*CELL).alias("a")
    touching = _shifted(busy.select(own, *CELL), [(0, 1), (1, -1), (1, 0), (1, 1)], "a").join(busy, CELL, "left_semi")
    groups = connected_components(touching.select("a", F.struct(*CELL).alias("b")))
    groups = groups.select("vertex.*", F.col("component").alias("place"))
    places = busy.join(groups, CELL, "left").withColumn("place", F.coalesce("place", F.struct(*CELL)))
    vessels = lain.join(places, CELL).groupBy("place").agg(
        F.countDistinct("mmsi").alias("vessel_count"), F.sum("reports").cast("bigint").alias("report_count")
    )
    position = encounters.select(F.col("collision_latitude").alias("latitude"), F.col("collision_longitude").alias("longitude"))
    met = grid_cells(position).groupBy(*CELL).agg(F.count(F.lit(1)).alias("met"))
    shape = places.join(met, CELL, "left").groupBy("place").agg(
        F.array_sort(F.collect_list(F.struct(*CELL))).alias("cells"),
        F.coalesce(F.sum("met"), F.lit(0)).cast("bigint").alias("encounter_count"),
    )
    return shape.join(vessels, "place").select(
        F.col("place.lat_bin").alias("first_lat_bin"),
        F.col("place.lon_bin").alias("first_lon_bin"),
        "cells",
        "vessel_count",
        "report_count",
        "encounter_count",
    )
