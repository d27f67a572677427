"""Declared schemas of every stored table, so nothing is ever inferred on read-back."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


_TYPES = {
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
}


def _schema(spec: str) -> StructType:
    """``"name TYPE, name TYPE"`` -> StructType, without needing a running session."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind]))
    return StructType(fields)


PING_COLUMNS = [
    "timestamp",
    "time_bucket",
    "mmsi",
    "vessel_name",
    "latitude",
    "longitude",
    "sog",
    "distance_from_center_km",
]

PING_SCHEMA = _schema(
    "timestamp TIMESTAMP, time_bucket BIGINT, mmsi STRING, vessel_name STRING, "
    "latitude DOUBLE, longitude DOUBLE, sog DOUBLE, distance_from_center_km DOUBLE"
)

REJECT_COLUMNS = ["timestamp", "mmsi", "latitude", "longitude", "sog", "reason"]

ENCOUNTER_COLUMNS = [
    "date",
    "mmsi_1",
    "vessel_name_1",
    "timestamp_1",
    "latitude_1",
    "longitude_1",
    "sog_1",
    "mmsi_2",
    "vessel_name_2",
    "timestamp_2",
    "latitude_2",
    "longitude_2",
    "sog_2",
    "time_diff_seconds",
    "distance_m",
    "collision_timestamp",
    "collision_latitude",
    "collision_longitude",
]

ENCOUNTER_SCHEMA = _schema(
    "date DATE, mmsi_1 STRING, vessel_name_1 STRING, timestamp_1 TIMESTAMP, latitude_1 DOUBLE, "
    "longitude_1 DOUBLE, sog_1 DOUBLE, mmsi_2 STRING, vessel_name_2 STRING, timestamp_2 TIMESTAMP, "
    "latitude_2 DOUBLE, longitude_2 DOUBLE, sog_2 DOUBLE, time_diff_seconds BIGINT, distance_m DOUBLE, "
    "collision_timestamp TIMESTAMP, collision_latitude DOUBLE, collision_longitude DOUBLE"
)

CANDIDATE_KEY = ["pair_id", "pair_id_2", "collision_timestamp"]

THINNED_COLUMNS = ["pair_id", "pair_id_2"] + ENCOUNTER_COLUMNS
CANDIDATE_COLUMNS = ["candidate_id"] + THINNED_COLUMNS


def _vessel_cols(template: list[str]) -> list[str]:
    out = []
    for n in (1, 2):
        out += [t.format(n=n) for t in template]
    return out


MOVEMENT_FEATURES = _vessel_cols(
    ["vessel_{n}_points", "vessel_{n}_movement_m", "vessel_{n}_avg_sog"]
)
DURATION_FEATURES = ["close_event_count", "close_duration_seconds"]
DENSITY_FEATURES = ["raw_close_event_count", "raw_min_distance_m", "raw_max_distance_m"]
SPEED_FEATURES = _vessel_cols(
    [
        "vessel_{n}_avg_sog_before_10m",
        "vessel_{n}_avg_sog_after_10m",
        "vessel_{n}_sog_drop_10m",
        "vessel_{n}_sog_after_before_ratio",
        "vessel_{n}_points_before_10m",
        "vessel_{n}_points_after_10m",
    ]
)
FEATURE_COLUMNS = (
    CANDIDATE_COLUMNS + MOVEMENT_FEATURES + DURATION_FEATURES + DENSITY_FEATURES + SPEED_FEATURES
)
SCORE_COLUMNS = [
    "duplicate_penalty",
    "long_close_penalty",
    "movement_balance_penalty",
    "raw_density_penalty",
    "max_sog_drop_10m",
    "min_sog_after_before_ratio",
    "both_continue_after_collision",
    "one_vessel_disappears_after",
    "post_collision_speed_penalty",
    "rescue_penalty",
    "service_vessel_penalty",
    "score",
]
SCORED_COLUMNS = FEATURE_COLUMNS + SCORE_COLUMNS

_BIGINT_FEATURES = {
    "vessel_1_points",
    "vessel_2_points",
    "close_event_count",
    "close_duration_seconds",
    "raw_close_event_count",
    "vessel_1_points_before_10m",
    "vessel_1_points_after_10m",
    "vessel_2_points_before_10m",
    "vessel_2_points_after_10m",
}


def _scored_schema() -> StructType:
    fields = [StructField("candidate_id", IntegerType())]
    fields += [StructField("pair_id", StringType()), StructField("pair_id_2", StringType())]
    fields += list(ENCOUNTER_SCHEMA.fields)
    for name in MOVEMENT_FEATURES + DURATION_FEATURES + DENSITY_FEATURES + SPEED_FEATURES:
        fields.append(StructField(name, LongType() if name in _BIGINT_FEATURES else DoubleType()))
    for name in SCORE_COLUMNS:
        t = BooleanType() if name.startswith(("both_", "one_")) else DoubleType()
        fields.append(StructField(name, t))
    return StructType(fields)


SCORED_SCHEMA = _scored_schema()

TRAJECTORY_COLUMNS = ["timestamp", "mmsi", "vessel_name", "latitude", "longitude", "sog"]
TRAJECTORY_SCHEMA = _schema(
    "timestamp TIMESTAMP, mmsi STRING, vessel_name STRING, latitude DOUBLE, longitude DOUBLE, "
    "sog DOUBLE"
)

REPORT_COLUMNS = [
    "collision_time",
    "collision_latitude",
    "collision_longitude",
    "vessel_name_1",
    "mmsi_1",
    "vessel_1_ais_time",
    "vessel_1_latitude",
    "vessel_1_longitude",
    "vessel_1_speed_knots",
    "vessel_name_2",
    "mmsi_2",
    "vessel_2_ais_time",
    "vessel_2_latitude",
    "vessel_2_longitude",
    "vessel_2_speed_knots",
    "distance_between_vessels_m",
    "time_diff_seconds",
    "collision_score",
]
REPORT_SCHEMA = _schema(
    "collision_time STRING, collision_latitude DOUBLE, collision_longitude DOUBLE, "
    "vessel_name_1 STRING, mmsi_1 STRING, vessel_1_ais_time STRING, vessel_1_latitude DOUBLE, "
    "vessel_1_longitude DOUBLE, vessel_1_speed_knots DOUBLE, vessel_name_2 STRING, mmsi_2 STRING, "
    "vessel_2_ais_time STRING, vessel_2_latitude DOUBLE, vessel_2_longitude DOUBLE, "
    "vessel_2_speed_knots DOUBLE, distance_between_vessels_m DOUBLE, time_diff_seconds BIGINT, "
    "collision_score DOUBLE"
)

POINT_STRUCT = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)
POLYLINE_POINTS = ArrayType(POINT_STRUCT)

FEED_SCHEMA = _schema(
    "msg_id BIGINT, received_at TIMESTAMP, receiver STRING, mmsi STRING, msg_time TIMESTAMP, "
    "latitude DOUBLE, longitude DOUBLE, sog DOUBLE, cog DOUBLE, heading INT, nav_status STRING, "
    "vessel_name STRING"
)

FEED_PING_COLUMNS = PING_COLUMNS + ["cog", "heading", "received_at", "receiver"]

