"""Reference SQL (DuckDB dialect) stating what each query returns, used as test oracles.

Each constant is a complete query over the input tables registered as views under their
own names (``ais_reports``, ``ais_feed``, ``feed_static``, ``incident_log``, ``radio_log``, ``watch_areas``).  They are
written as plain relational definitions, without the blocking and chunking tricks of the
Spark operators; the proximity join in particular is a plain time-and-distance join with
no grid, so comparing the two tests the blocking rather than repeating it.
"""

from __future__ import annotations


def _hav(lat1: str, lon1: str, lat2: str, lon2: str, radius: str = "6371000.0") -> str:
    a = (
        f"(sin((radians({lat2}) - radians({lat1})) / 2) * sin((radians({lat2}) - radians({lat1})) / 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * sin((radians({lon2}) - radians({lon1})) / 2) * sin((radians({lon2}) - radians({lon1})) / 2))"
    )
    return f"(2 * {radius} * asin(sqrt(CASE WHEN {a} > 1 THEN 1 ELSE {a} END)))"


_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, {_NUM}) OR {x} IN ('NaN', 'Infinity', '-Infinity', '+Infinity')"
        f" THEN TRY_CAST({x} AS DOUBLE) END)"
    )


_CLASSIFIED = f"""
typed AS (
  SELECT try_strptime(timestamp, '%d/%m/%Y %H:%M:%S') AS ts, mmsi, name AS vessel_name,
         {_num('latitude')} AS lat, {_num('longitude')} AS lon, {_num('sog')} AS sog_d,
         timestamp AS raw_timestamp, latitude AS raw_latitude, longitude AS raw_longitude,
         sog AS raw_sog
  FROM ais_reports
),
positioned AS (
  SELECT *, COALESCE(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS pos_ok
  FROM typed
),
measured AS (
  SELECT *, CASE WHEN pos_ok THEN {_hav('55.225', '14.245', 'lat', 'lon', '6371.0')} END AS dist_km
  FROM positioned
),
classified AS (
  SELECT *,
    CASE
      WHEN ts IS NULL THEN 'bad_time'
      WHEN NOT COALESCE(ts BETWEEN TIMESTAMP '2021-12-01 00:00:00' AND TIMESTAMP '2021-12-31 23:59:59', false)
        THEN 'out_of_period'
      WHEN mmsi IS NULL THEN 'no_mmsi'
      WHEN NOT pos_ok THEN 'bad_position'
      WHEN NOT COALESCE(sog_d BETWEEN 0.5 AND 60 AND NOT isnan(sog_d), false) THEN 'not_moving'
      WHEN NOT COALESCE(dist_km <= 92.6, false) THEN 'outside_area'
    END AS reason
  FROM measured
)"""

_PINGS = (
    _CLASSIFIED
    + """,
pings AS (
  SELECT ts AS timestamp, CAST(floor(epoch(ts) / 10) AS BIGINT) AS time_bucket, mmsi, vessel_name,
         lat AS latitude, lon AS longitude, sog_d AS sog, dist_km AS distance_from_center_km
  FROM classified WHERE reason IS NULL
)"""
)

PREPROCESS_REPORTS_SQL = "WITH " + _PINGS + "\nSELECT * FROM pings"

RAW_REPORT_REJECTS_SQL = (
    "WITH "
    + _CLASSIFIED
    + """
SELECT raw_timestamp AS timestamp, mmsi, raw_latitude AS latitude, raw_longitude AS longitude,
       raw_sog AS sog, reason
FROM classified WHERE reason IS NOT NULL"""
)

_DEDUP = (
    _PINGS
    + """,
dedup AS (
  SELECT timestamp, time_bucket, mmsi, vessel_name, latitude, longitude, sog, distance_from_center_km
  FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi, timestamp, latitude, longitude
                                 ORDER BY sog, vessel_name NULLS FIRST) AS rn
    FROM pings)
  WHERE rn = 1
)"""
)

DEDUP_PINGS_SQL = "WITH " + _DEDUP + "\nSELECT * FROM dedup"


def _segments(partition: str) -> str:
    return f"""
segments AS (
  SELECT mmsi, timestamp, latitude, longitude, sog, vessel_name, time_bucket, distance_from_center_km,
         CAST(timestamp AS DATE) AS date, prev_timestamp, prev_latitude, prev_longitude,
         CAST(epoch(timestamp) - epoch(prev_timestamp) AS BIGINT) AS time_gap_seconds,
         {_hav('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} AS segment_distance_m
  FROM (
    SELECT *,
      lag(timestamp) OVER w AS prev_timestamp,
      lag(latitude) OVER w AS prev_latitude,
      lag(longitude) OVER w AS prev_longitude
    FROM dedup
    WINDOW w AS (PARTITION BY {partition} ORDER BY timestamp, latitude, longitude))
),
kinematics AS (
  SELECT *, CASE WHEN time_gap_seconds > 0
    THEN (segment_distance_m / 1000) / (time_gap_seconds / 3600) / 1.852 END AS implied_speed_knots
  FROM segments
),
clean AS (
  SELECT timestamp, time_bucket, mmsi, vessel_name, latitude, longitude, sog, distance_from_center_km
  FROM kinematics
  WHERE prev_timestamp IS NULL
     OR (time_gap_seconds > 0 AND (time_gap_seconds > 3600 OR implied_speed_knots <= 80))
)"""


_CLEAN = _DEDUP + "," + _segments("mmsi, CAST(timestamp AS DATE)")
_CLEAN_ANY_DAY = _DEDUP + "," + _segments("mmsi")

SEGMENT_KINEMATICS_SQL = (
    "WITH "
    + _CLEAN
    + """
SELECT mmsi, timestamp, latitude, longitude, sog, vessel_name, prev_timestamp, prev_latitude,
       prev_longitude, time_gap_seconds, segment_distance_m, implied_speed_knots
FROM kinematics"""
)

CLEAN_TRACKS_SQL = "WITH " + _CLEAN + "\nSELECT * FROM clean"


def _pairs(same_day: bool) -> str:
    day = "AND CAST(a.timestamp AS DATE) = CAST(b.timestamp AS DATE)" if same_day else ""
    date = "CAST(a.timestamp AS DATE)" if same_day else "CAST(collision_timestamp AS DATE)"
    return f"""
pairs AS (
  SELECT a.mmsi AS mmsi_1, a.vessel_name AS vessel_name_1, a.timestamp AS timestamp_1,
         a.latitude AS latitude_1, a.longitude AS longitude_1, a.sog AS sog_1,
         b.mmsi AS mmsi_2, b.vessel_name AS vessel_name_2, b.timestamp AS timestamp_2,
         b.latitude AS latitude_2, b.longitude AS longitude_2, b.sog AS sog_2,
         CAST(abs(epoch(a.timestamp) - epoch(b.timestamp)) AS BIGINT) AS time_diff_seconds,
         {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_m,
         make_timestamp(CAST(floor((epoch(a.timestamp) + epoch(b.timestamp)) / 2) AS BIGINT) * 1000000)
           AS collision_timestamp,
         (a.latitude + b.latitude) / 2 AS collision_latitude,
         (a.longitude + b.longitude) / 2 AS collision_longitude,
         a.timestamp AS _ta
  FROM clean a JOIN clean b
    ON a.mmsi < b.mmsi
   AND b.timestamp BETWEEN a.timestamp - INTERVAL 30 SECOND AND a.timestamp + INTERVAL 30 SECOND
   {day}
),
encounters AS (
  SELECT {date.replace('a.timestamp', '_ta')} AS date, mmsi_1, vessel_name_1, timestamp_1, latitude_1,
         longitude_1, sog_1, mmsi_2, vessel_name_2, timestamp_2, latitude_2, longitude_2, sog_2,
         time_diff_seconds, distance_m, collision_timestamp, collision_latitude, collision_longitude
  FROM pairs WHERE distance_m <= 100
)"""


_ENCOUNTERS = _CLEAN + "," + _pairs(True)
_ENCOUNTERS_ANY_DAY = _CLEAN_ANY_DAY + "," + _pairs(False)

DETECT_ENCOUNTERS_SQL = "WITH " + _ENCOUNTERS + "\nSELECT * FROM encounters"
ENCOUNTERS_ANY_DAY_SQL = "WITH " + _ENCOUNTERS_ANY_DAY + "\nSELECT * FROM encounters"

DAILY_TIME_EXTENT_SQL = (
    "WITH "
    + _CLEAN
    + """
SELECT CAST(timestamp AS DATE) AS date,
       min(CAST(floor(epoch(timestamp) / 30) AS BIGINT)) AS min_time_bin,
       max(CAST(floor(epoch(timestamp) / 30) AS BIGINT)) AS max_time_bin,
       count(*) AS ping_count
FROM clean GROUP BY 1"""
)

_ORDER = "distance_m, time_diff_seconds, mmsi_1, mmsi_2, timestamp_1, timestamp_2"
_KEYJ = "{a}.pair_id = {b}.pair_id AND {a}.pair_id_2 = {b}.pair_id_2 AND {a}.collision_timestamp = {b}.collision_timestamp"


def _vessel_feature_select() -> str:
    cols = []
    for n in (1, 2):
        cols += [
            f"v{n}.points AS vessel_{n}_points",
            f"v{n}.movement_m AS vessel_{n}_movement_m",
            f"v{n}.avg_sog AS vessel_{n}_avg_sog",
        ]
    cols += [
        "d.close_event_count", "d.close_duration_seconds",
        "r.raw_close_event_count", "r.raw_min_distance_m", "r.raw_max_distance_m",
    ]
    for n in (1, 2):
        for f in ("avg_sog_before_10m", "avg_sog_after_10m", "sog_drop_10m",
                  "sog_after_before_ratio", "points_before_10m", "points_after_10m"):
            cols.append(f"v{n}.{f} AS vessel_{n}_{f}")
    return ",\n         ".join(cols)


def _ranking(cap: str = "1000000") -> str:
    return f"""
ranking AS (
  SELECT least(mmsi_1, mmsi_2) AS pair_id, greatest(mmsi_1, mmsi_2) AS pair_id_2, *
  FROM encounters
  WHERE distance_m <= 500 AND time_diff_seconds <= 120 AND collision_timestamp IS NOT NULL
),
thinned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pair_id, pair_id_2, floor(epoch(collision_timestamp) / 60) ORDER BY {_ORDER}) AS rn
    FROM ranking)
  WHERE rn = 1
),
cands AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS candidate_id, * FROM thinned)
  WHERE candidate_id <= {cap}
),
duration AS (
  SELECT c.pair_id, c.pair_id_2, c.collision_timestamp, count(*) AS close_event_count,
         CAST(max(epoch(t.collision_timestamp)) - min(epoch(t.collision_timestamp)) AS BIGINT)
           AS close_duration_seconds
  FROM cands c JOIN thinned t
    ON c.pair_id = t.pair_id AND c.pair_id_2 = t.pair_id_2
   AND abs(epoch(c.collision_timestamp) - epoch(t.collision_timestamp)) <= 600
  GROUP BY 1, 2, 3
),
density AS (
  SELECT c.pair_id, c.pair_id_2, c.collision_timestamp, count(*) AS raw_close_event_count,
         min(r.distance_m) AS raw_min_distance_m, max(r.distance_m) AS raw_max_distance_m
  FROM cands c JOIN ranking r
    ON c.pair_id = r.pair_id AND c.pair_id_2 = r.pair_id_2
   AND abs(epoch(c.collision_timestamp) - epoch(r.collision_timestamp)) <= 90
  GROUP BY 1, 2, 3
),
cand_vessels AS (
  SELECT pair_id, pair_id_2, collision_timestamp, 1 AS vessel, mmsi_1 AS mmsi FROM cands
  UNION ALL
  SELECT pair_id, pair_id_2, collision_timestamp, 2 AS vessel, mmsi_2 AS mmsi FROM cands
),
track_windows AS (
  SELECT v.pair_id, v.pair_id_2, v.collision_timestamp, v.vessel, v.mmsi, p.timestamp,
         p.latitude, p.longitude, p.sog,
         CAST(epoch(p.timestamp) - epoch(v.collision_timestamp) AS BIGINT) AS offset_seconds
  FROM cand_vessels v JOIN pings p
    ON p.mmsi = v.mmsi AND abs(epoch(p.timestamp) - epoch(v.collision_timestamp)) <= 1200
),
vstats AS (
  SELECT pair_id, pair_id_2, collision_timestamp, vessel, mmsi, count(*) AS points,
         avg(sog) AS avg_sog,
         {_hav('min(latitude)', 'min(longitude)', 'max(latitude)', 'max(longitude)')} AS movement_m,
         avg(sog) FILTER (WHERE offset_seconds >= -600 AND offset_seconds < 0) AS avg_sog_before_10m,
         avg(sog) FILTER (WHERE offset_seconds > 0 AND offset_seconds <= 600) AS avg_sog_after_10m,
         count(*) FILTER (WHERE offset_seconds >= -600 AND offset_seconds < 0) AS points_before_10m,
         count(*) FILTER (WHERE offset_seconds > 0 AND offset_seconds <= 600) AS points_after_10m
  FROM track_windows GROUP BY 1, 2, 3, 4, 5
),
vessel_stats AS (
  SELECT *, avg_sog_before_10m - avg_sog_after_10m AS sog_drop_10m,
         CASE WHEN avg_sog_before_10m > 0.2 THEN avg_sog_after_10m / avg_sog_before_10m END
           AS sog_after_before_ratio
  FROM vstats
),
features AS (
  SELECT c.*,
         {_vessel_feature_select()}
  FROM cands c
  JOIN vessel_stats v1 ON {_KEYJ.format(a='c', b='v1')} AND v1.vessel = 1
  JOIN vessel_stats v2 ON {_KEYJ.format(a='c', b='v2')} AND v2.vessel = 2
  JOIN duration d ON {_KEYJ.format(a='c', b='d')}
  JOIN density r ON {_KEYJ.format(a='c', b='r')}
),
validated AS (
  SELECT * FROM features
  WHERE COALESCE(vessel_1_points >= 2 AND vessel_2_points >= 2
    AND vessel_1_movement_m >= 50 AND vessel_2_movement_m >= 50
    AND vessel_1_avg_sog >= 0.2 AND vessel_2_avg_sog >= 0.2
    AND close_event_count >= 1 AND raw_close_event_count BETWEEN 1 AND 5000, false)
),
flags AS (
  SELECT *,
    CASE WHEN COALESCE(abs(latitude_1 - latitude_2) < 1e-6 AND abs(longitude_1 - longitude_2) < 1e-6
              AND abs(sog_1 - sog_2) < 0.01 AND time_diff_seconds = 0, false)
         THEN 100000.0 ELSE 0.0 END::DOUBLE AS duplicate_penalty,
    CASE WHEN close_duration_seconds > 1800 THEN 80.0 WHEN close_duration_seconds > 900 THEN 30.0
         WHEN close_duration_seconds > 300 THEN 10.0 ELSE 0.0 END::DOUBLE AS long_close_penalty,
    abs(vessel_1_movement_m - vessel_2_movement_m) / 150 AS movement_balance_penalty,
    CASE WHEN raw_close_event_count > 1000 THEN 80.0 WHEN raw_close_event_count > 500 THEN 40.0
         WHEN raw_close_event_count > 200 THEN 15.0 ELSE 0.0 END::DOUBLE AS raw_density_penalty,
    greatest(vessel_1_sog_drop_10m, vessel_2_sog_drop_10m) AS max_sog_drop_10m,
    least(vessel_1_sog_after_before_ratio, vessel_2_sog_after_before_ratio) AS min_sog_after_before_ratio,
    (vessel_1_sog_after_before_ratio >= 0.8 AND vessel_2_sog_after_before_ratio >= 0.8)
      AS both_continue_after_collision,
    ((vessel_1_avg_sog_before_10m >= 2.0 AND vessel_1_avg_sog_after_10m IS NULL)
      OR (vessel_2_avg_sog_before_10m >= 2.0 AND vessel_2_avg_sog_after_10m IS NULL))
      AS one_vessel_disappears_after
  FROM validated
),
penalties AS (
  SELECT *,
    CASE WHEN one_vessel_disappears_after THEN -60.0 WHEN both_continue_after_collision THEN 80.0
         WHEN max_sog_drop_10m >= 4.0 THEN -10.0 WHEN min_sog_after_before_ratio <= 0.55 THEN -10.0
         ELSE 0.0 END::DOUBLE AS post_collision_speed_penalty,
    CASE WHEN contains(vessel_name_1, 'RESCUE') OR contains(vessel_name_1, 'LIFEGUARD')
           OR contains(vessel_name_2, 'RESCUE') OR contains(vessel_name_2, 'LIFEGUARD')
         THEN 150.0 ELSE 0.0 END::DOUBLE AS rescue_penalty,
    CASE WHEN contains(vessel_name_1, 'PILOT') OR contains(vessel_name_1, 'DANPILOT')
           OR contains(vessel_name_1, 'KBV') OR contains(vessel_name_1, 'SOUND SUPPORTER')
           OR contains(vessel_name_2, 'PILOT') OR contains(vessel_name_2, 'DANPILOT')
           OR contains(vessel_name_2, 'KBV') OR contains(vessel_name_2, 'SOUND SUPPORTER')
         THEN 80.0 ELSE 0.0 END::DOUBLE AS service_vessel_penalty
  FROM flags
),
scored AS (
  SELECT *,
    0.4 * raw_min_distance_m + 0.1 * time_diff_seconds + 0.2 * movement_balance_penalty
      + 0.001 * close_duration_seconds + 0.2 * long_close_penalty + raw_density_penalty
      + duplicate_penalty + post_collision_speed_penalty + rescue_penalty + service_vessel_penalty
      AS score
  FROM penalties
)"""


_SCORED = _ENCOUNTERS + "," + _ranking()
_SCORE_ORDER = "score, distance_m, time_diff_seconds, mmsi_1, mmsi_2, timestamp_1, timestamp_2"

PAIR_MINUTE_CANDIDATES_SQL = "WITH " + _SCORED + "\nSELECT * FROM thinned"
CANDIDATE_IDS_SQL = "WITH " + _SCORED + "\nSELECT * FROM cands"
CLOSE_DURATION_SQL = "WITH " + _SCORED + "\nSELECT * FROM duration"
CLOSE_DENSITY_SQL = "WITH " + _SCORED + "\nSELECT * FROM density"
CANDIDATE_TRACK_WINDOWS_SQL = "WITH " + _SCORED + "\nSELECT * FROM track_windows"
SPEED_BEHAVIOUR_SQL = (
    "WITH " + _SCORED + "\nSELECT pair_id, pair_id_2, collision_timestamp, vessel, mmsi, "
    "avg_sog_before_10m, avg_sog_after_10m, sog_drop_10m, sog_after_before_ratio, "
    "points_before_10m, points_after_10m FROM vessel_stats"
)
MOVEMENT_EXTENT_SQL = (
    "WITH " + _SCORED + "\nSELECT pair_id, pair_id_2, collision_timestamp, vessel, mmsi, points, "
    "avg_sog, movement_m FROM vessel_stats"
)
CANDIDATE_FEATURES_SQL = "WITH " + _SCORED + "\nSELECT * FROM features"
VALIDATED_CANDIDATES_SQL = "WITH " + _SCORED + "\nSELECT * FROM validated"
SCORED_CANDIDATES_SQL = "WITH " + _SCORED + "\nSELECT * FROM scored"
VALIDATED_CANDIDATE_COUNT_SQL = (
    "WITH " + _SCORED + "\nSELECT CAST(count(*) AS BIGINT) AS candidate_count FROM validated"
)
RANK_COLLISION_CANDIDATES_SQL = (
    "WITH " + _SCORED + f"\nSELECT * FROM scored ORDER BY {_SCORE_ORDER} LIMIT 100"
)
BEST_COLLISION_SQL = "WITH " + _SCORED + f"\nSELECT * FROM scored ORDER BY {_SCORE_ORDER} LIMIT 1"

_REPORT_SELECT = """
  strftime(collision_timestamp, '%Y-%m-%d %H:%M:%S') AS collision_time,
  round(collision_latitude::VARCHAR::DECIMAL(38, 20), 6)::VARCHAR::DOUBLE AS collision_latitude,
  round(collision_longitude::VARCHAR::DECIMAL(38, 20), 6)::VARCHAR::DOUBLE AS collision_longitude,
  vessel_name_1, mmsi_1,
  strftime(timestamp_1, '%Y-%m-%d %H:%M:%S') AS vessel_1_ais_time,
  round(latitude_1::VARCHAR::DECIMAL(38, 20), 6)::VARCHAR::DOUBLE AS vessel_1_latitude,
  round(longitude_1::VARCHAR::DECIMAL(38, 20), 6)::VARCHAR::DOUBLE AS vessel_1_longitude,
  round(sog_1::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS vessel_1_speed_knots,
  vessel_name_2, mmsi_2,
  strftime(timestamp_2, '%Y-%m-%d %H:%M:%S') AS vessel_2_ais_time,
  round(latitude_2::VARCHAR::DECIMAL(38, 20), 6)::VARCHAR::DOUBLE AS vessel_2_latitude,
  round(longitude_2::VARCHAR::DECIMAL(38, 20), 6)::VARCHAR::DOUBLE AS vessel_2_longitude,
  round(sog_2::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS vessel_2_speed_knots,
  round(distance_m::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS distance_between_vessels_m,
  time_diff_seconds,
  round(score::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS collision_score"""

COLLISION_REPORT_SQL = (
    "WITH " + _SCORED + f",\nbest AS (SELECT * FROM scored ORDER BY {_SCORE_ORDER} LIMIT 1)\n"
    f"SELECT {_REPORT_SELECT}\nFROM best"
)
TOP_CANDIDATE_REPORTS_SQL = (
    "WITH " + _SCORED + f",\ntop AS (SELECT *, CAST(row_number() OVER (ORDER BY {_SCORE_ORDER}) AS INTEGER)"
    f" AS position FROM scored ORDER BY {_SCORE_ORDER} LIMIT 100)\n"
    f"SELECT position, {_REPORT_SELECT}\nFROM top"
)
_TOP = "WITH " + _SCORED + f",\ntop AS (SELECT * FROM scored ORDER BY {_SCORE_ORDER} LIMIT 100)"
COLLISION_TRAJECTORIES_SQL = (
    "WITH " + _SCORED + f",\nbest AS (SELECT * FROM scored ORDER BY {_SCORE_ORDER} LIMIT 1)\n"
    """SELECT p.timestamp, p.mmsi, p.vessel_name, p.latitude, p.longitude, p.sog
FROM pings p JOIN best b ON (p.mmsi = b.mmsi_1 OR p.mmsi = b.mmsi_2)
 AND abs(epoch(p.timestamp) - epoch(b.collision_timestamp)) <= 600"""
)
_TOP_TRAJ = (
    _TOP
    + """,
traj AS (
  SELECT t.pair_id, t.pair_id_2, t.collision_timestamp AS event_timestamp, p.timestamp, p.mmsi,
         p.vessel_name, p.latitude, p.longitude, p.sog
  FROM pings p JOIN top t ON (p.mmsi = t.mmsi_1 OR p.mmsi = t.mmsi_2)
   AND abs(epoch(p.timestamp) - epoch(t.collision_timestamp)) <= 600
)"""
)
TOP_CANDIDATE_TRAJECTORIES_SQL = _TOP_TRAJ + "\nSELECT * FROM traj"
TRACK_ENDPOINTS_SQL = (
    _TOP_TRAJ
    + """
SELECT pair_id, pair_id_2, event_timestamp, mmsi,
  arg_min(timestamp, (timestamp, latitude, longitude, sog)) AS start_timestamp,
  arg_min(latitude, (timestamp, latitude, longitude, sog)) AS start_latitude,
  arg_min(longitude, (timestamp, latitude, longitude, sog)) AS start_longitude,
  arg_max(timestamp, (timestamp, latitude, longitude, sog)) AS end_timestamp,
  arg_max(latitude, (timestamp, latitude, longitude, sog)) AS end_latitude,
  arg_max(longitude, (timestamp, latitude, longitude, sog)) AS end_longitude
FROM traj GROUP BY 1, 2, 3, 4"""
)
TRAJECTORY_BOUNDS_SQL = (
    _TOP_TRAJ
    + """
SELECT pair_id, pair_id_2, event_timestamp,
  min(latitude) - greatest((max(latitude) - min(latitude)) * 0.15, 0.01) AS min_latitude,
  max(latitude) + greatest((max(latitude) - min(latitude)) * 0.15, 0.01) AS max_latitude,
  min(longitude) - greatest((max(longitude) - min(longitude)) * 0.15, 0.01) AS min_longitude,
  max(longitude) + greatest((max(longitude) - min(longitude)) * 0.15, 0.01) AS max_longitude
FROM traj GROUP BY 1, 2, 3"""
)
_NUMBERED_TRAJ = (
    _TOP_TRAJ
    + """,
numbered AS (
  SELECT *, row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY pair_id, pair_id_2, event_timestamp, mmsi) AS n,
         lead(latitude) OVER w AS to_latitude, lead(longitude) OVER w AS to_longitude
  FROM traj
  WINDOW w AS (PARTITION BY pair_id, pair_id_2, event_timestamp, mmsi ORDER BY timestamp, latitude, longitude, sog)
)"""
)
DIRECTION_SEGMENTS_SQL = (
    _NUMBERED_TRAJ
    + """
SELECT pair_id, pair_id_2, event_timestamp, mmsi, CAST(i AS INTEGER) AS seg_index,
       latitude AS from_latitude, longitude AS from_longitude, to_latitude, to_longitude
FROM numbered WHERE i < n - 1 AND i % greatest(n // 6, 1) = 0"""
)
TRACK_TIME_MARKS_SQL = (
    _NUMBERED_TRAJ
    + """
SELECT pair_id, pair_id_2, event_timestamp, mmsi, CAST(i AS INTEGER) AS row_index, timestamp, latitude,
       longitude, strftime(timestamp, '%H:%M:%S') AS label
FROM numbered WHERE n > 4 AND (i = 0 OR i = n // 3 OR i = (2 * n) // 3 OR i = n - 1)"""
)
VESSEL_LABELS_SQL = (
    _TOP
    + """
SELECT DISTINCT mmsi, vessel_name,
  CASE WHEN vessel_name IS NULL OR vessel_name = '' THEN 'MMSI ' || mmsi
       ELSE vessel_name || ' (' || mmsi || ')' END AS label
FROM (SELECT mmsi_1 AS mmsi, vessel_name_1 AS vessel_name FROM top
      UNION ALL SELECT mmsi_2, vessel_name_2 FROM top)"""
)
TOP_CANDIDATES_PER_DAY_SQL = (
    "WITH " + _SCORED + f"""
SELECT day, CAST(day_rank AS INTEGER) AS day_rank, pair_id, pair_id_2, collision_timestamp, distance_m,
       time_diff_seconds, score
FROM (SELECT CAST(collision_timestamp AS DATE) AS day, *,
             row_number() OVER (PARTITION BY CAST(collision_timestamp AS DATE) ORDER BY {_SCORE_ORDER}) AS day_rank
      FROM scored)
WHERE day_rank <= 3"""
)

_E = "WITH " + _ENCOUNTERS

CLOSEST_APPROACH_PER_PAIR_SQL = (
    _E
    + """
SELECT mmsi_1, mmsi_2, count(*) AS encounter_count, min(collision_timestamp) AS first_seen,
       max(collision_timestamp) AS last_seen, min(distance_m) AS min_distance_m,
       arg_min(collision_timestamp, (distance_m, time_diff_seconds, timestamp_1, timestamp_2)) AS closest_timestamp,
       arg_min(collision_latitude, (distance_m, time_diff_seconds, timestamp_1, timestamp_2)) AS closest_latitude,
       arg_min(collision_longitude, (distance_m, time_diff_seconds, timestamp_1, timestamp_2)) AS closest_longitude
FROM encounters GROUP BY 1, 2"""
)

_SIDES = """,
sides AS (
  SELECT mmsi_1 AS mmsi, mmsi_2 AS partner, date, distance_m FROM encounters
  UNION ALL SELECT mmsi_2, mmsi_1, date, distance_m FROM encounters
)"""

VESSEL_ENCOUNTER_COUNTS_SQL = (
    _E
    + _SIDES
    + """
SELECT mmsi, count(*) AS encounter_count, count(DISTINCT partner) AS partner_count,
       min(distance_m) AS min_distance_m, count(DISTINCT date) AS days
FROM sides GROUP BY 1"""
)

DAILY_ENCOUNTER_SUMMARY_SQL = (
    _E
    + _SIDES
    + """
SELECT e.date, e.encounter_count, e.pair_count, v.vessel_count, e.min_distance_m, e.avg_distance_m
FROM (SELECT date, count(*) AS encounter_count, count(DISTINCT (mmsi_1, mmsi_2)) AS pair_count,
             min(distance_m) AS min_distance_m, avg(distance_m) AS avg_distance_m
      FROM encounters GROUP BY 1) e
JOIN (SELECT date, count(DISTINCT mmsi) AS vessel_count FROM sides GROUP BY 1) v USING (date)"""
)

_EPISODES = (
    _E
    + """,
marked AS (
  SELECT *, CASE WHEN lag(collision_timestamp) OVER w IS NULL
                   OR epoch(collision_timestamp) - epoch(lag(collision_timestamp) OVER w) > 300
                 THEN 1 ELSE 0 END AS is_start
  FROM encounters
  WINDOW w AS (PARTITION BY mmsi_1, mmsi_2 ORDER BY collision_timestamp, timestamp_1, timestamp_2)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY collision_timestamp, timestamp_1,
                                timestamp_2 ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
),
episodes AS (
SELECT mmsi_1, mmsi_2, min(collision_timestamp) AS episode_start, max(collision_timestamp) AS episode_end,
       CAST(epoch(max(collision_timestamp)) - epoch(min(collision_timestamp)) AS BIGINT) AS duration_seconds,
       count(*) AS encounter_count, min(distance_m) AS min_distance_m
FROM numbered GROUP BY mmsi_1, mmsi_2, episode)"""
)
ENCOUNTER_EPISODES_SQL = _EPISODES + "\nSELECT * FROM episodes"

INTERPOLATED_CLOSEST_APPROACH_SQL = (
    _EPISODES
    + f""",
steps AS (
  SELECT mmsi, CAST(epoch(timestamp) AS BIGINT) AS t, latitude AS la, longitude AS lo,
         lag(t) OVER w AS t0, lag(latitude) OVER w AS la0, lag(longitude) OVER w AS lo0
  FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp)
),
seconds AS (
  SELECT mmsi_1, mmsi_2, episode_start, episode_end,
         unnest(range(CAST(epoch(episode_start) AS BIGINT) - 90, CAST(epoch(episode_end) AS BIGINT) + 91)) AS s
  FROM episodes
),
places AS (
  SELECT mmsi, s, CASE WHEN s = t THEN la ELSE la0 + (la - la0) * ((s - t0) / (t - t0)) END AS la,
         CASE WHEN s = t THEN lo ELSE lo0 + (lo - lo0) * ((s - t0) / (t - t0)) END AS lo
  FROM (SELECT DISTINCT mmsi_1 AS mmsi, s FROM seconds UNION SELECT DISTINCT mmsi_2, s FROM seconds) JOIN steps USING (mmsi)
  WHERE s = t OR (s > t0 AND s < t AND t - t0 <= 300)
),
apart AS (
  SELECT x.*, a.la AS la1, a.lo AS lo1, b.la AS la2, b.lo AS lo2, round({_hav('a.la', 'a.lo', 'b.la', 'b.lo')}, 2) AS d
  FROM seconds x JOIN places a ON a.mmsi = mmsi_1 AND a.s = x.s JOIN places b ON b.mmsi = mmsi_2 AND b.s = x.s
),
closest AS (
  SELECT * FROM apart QUALIFY row_number() OVER (PARTITION BY mmsi_1, mmsi_2, episode_start ORDER BY d, s) = 1
)
SELECT e.mmsi_1, e.mmsi_2, e.episode_start, e.episode_end, make_timestamp(c.s * 1000000) AS closest_timestamp,
       d AS closest_distance_m, la1 AS latitude_1, lo1 AS longitude_1, la2 AS latitude_2, lo2 AS longitude_2
FROM episodes e LEFT JOIN closest c USING (mmsi_1, mmsi_2, episode_start)"""
)

VESSEL_ENCOUNTER_PARTNERS_SQL = (
    _E
    + """,
marked AS (
  SELECT *, CASE WHEN lag(collision_timestamp) OVER w IS NULL
                   OR epoch(collision_timestamp) - epoch(lag(collision_timestamp) OVER w) > 300
                 THEN 1 ELSE 0 END AS is_start
  FROM encounters
  WINDOW w AS (PARTITION BY mmsi_1, mmsi_2 ORDER BY collision_timestamp, timestamp_1, timestamp_2)
),
partners AS (
  SELECT mmsi_1, mmsi_2, count(*) AS encounter_count, CAST(sum(is_start) AS BIGINT) AS episode_count,
         count(DISTINCT date) AS days, min(collision_timestamp) AS first_seen,
         max(collision_timestamp) AS last_seen, min(distance_m) AS min_distance_m,
         arg_min(collision_timestamp, (distance_m, time_diff_seconds, timestamp_1, timestamp_2)) AS closest_timestamp
  FROM marked GROUP BY 1, 2
)
SELECT mmsi_1 AS mmsi, mmsi_2 AS partner_mmsi, * EXCLUDE (mmsi_1, mmsi_2) FROM partners
UNION ALL SELECT mmsi_2, mmsi_1, * EXCLUDE (mmsi_1, mmsi_2) FROM partners"""
)

TWIN_TRANSPONDERS_SQL = (
    _E
    + """
SELECT mmsi_1, mmsi_2, count(*) AS twin_count, min(collision_timestamp) AS first_seen,
       max(collision_timestamp) AS last_seen
FROM encounters
WHERE time_diff_seconds = 0 AND abs(latitude_1 - latitude_2) < 1e-6
  AND abs(longitude_1 - longitude_2) < 1e-6 AND abs(sog_1 - sog_2) < 0.01
GROUP BY 1, 2 HAVING count(*) >= 10"""
)


def _has(col: str, words) -> str:
    return "(" + " OR ".join(f"COALESCE(contains({col}, '{w}'), false)" for w in words) + ")"


_RESCUE = ("RESCUE", "LIFEGUARD")
_SERVICE = ("PILOT", "DANPILOT", "KBV", "SOUND SUPPORTER")

SERVICE_VESSEL_ENCOUNTERS_SQL = (
    _E
    + f""",
flagged AS (
  SELECT *, ({_has('vessel_name_1', _RESCUE)} OR {_has('vessel_name_2', _RESCUE)}) AS r,
            ({_has('vessel_name_1', _SERVICE)} OR {_has('vessel_name_2', _SERVICE)}) AS s
  FROM encounters
)
SELECT mmsi_1, mmsi_2, count(*) AS encounter_count, min(collision_timestamp) AS first_seen,
       max(collision_timestamp) AS last_seen, min(distance_m) AS min_distance_m,
       bool_or(r) AS rescue, bool_or(s) AS service
FROM flagged WHERE r OR s GROUP BY 1, 2"""
)

SHIP_TYPE_ENCOUNTER_MATRIX_SQL = (
    "WITH "
    + _CLASSIFIED.replace("sog AS raw_sog\n", "sog AS raw_sog, ship_type\n")
    + ","
    + _PINGS[len(_CLASSIFIED) + 1 :]
    + ","
    + _DEDUP[len(_PINGS) + 1 :]
    + ","
    + _segments("mmsi, CAST(timestamp AS DATE)")
    + ","
    + _pairs(True)
    + """,
types AS (
  SELECT mmsi, ship_type FROM (
    SELECT mmsi, ship_type, row_number() OVER (PARTITION BY mmsi ORDER BY count(*) DESC, ship_type) AS rn
    FROM classified WHERE reason IS NULL AND ship_type IS NOT NULL GROUP BY mmsi, ship_type)
  WHERE rn = 1
),
typed_pairs AS (
  SELECT e.mmsi_1, e.mmsi_2, COALESCE(t1.ship_type, 'Undefined') AS a, COALESCE(t2.ship_type, 'Undefined') AS b
  FROM encounters e LEFT JOIN types t1 ON t1.mmsi = e.mmsi_1 LEFT JOIN types t2 ON t2.mmsi = e.mmsi_2
)
SELECT least(a, b) AS type_a, greatest(a, b) AS type_b, count(DISTINCT (mmsi_1, mmsi_2)) AS pair_count,
       count(*) AS encounter_count
FROM typed_pairs GROUP BY 1, 2"""
)

ENCOUNTER_TOTALS_SQL = (
    SHIP_TYPE_ENCOUNTER_MATRIX_SQL[: SHIP_TYPE_ENCOUNTER_MATRIX_SQL.index("typed_pairs AS (")]
    + f"""
numbered AS (SELECT *, row_number() OVER () AS n FROM encounters),
days AS (SELECT n, date AS fixed_date FROM numbered UNION ALL SELECT n, NULL FROM numbered),
kinds AS (
  SELECT n, coalesce(ship_type, 'Undefined') AS fixed_type FROM numbered LEFT JOIN types ON mmsi = mmsi_1
  UNION SELECT n, coalesce(ship_type, 'Undefined') FROM numbered LEFT JOIN types ON mmsi = mmsi_2
  UNION SELECT n, NULL FROM numbered
),
places AS (
  SELECT n, area_id FROM numbered e JOIN watch_areas a
    ON {_hav('a.center_lat', 'a.center_lon', 'e.collision_latitude', 'e.collision_longitude', '6371.0')} <= a.radius_nm * 1.852
   AND e.collision_timestamp BETWEEN CAST(a.period_start AS TIMESTAMP) AND CAST(a.period_end AS TIMESTAMP)
  UNION ALL SELECT n, NULL FROM numbered
)
SELECT fixed_date AS date, fixed_type AS ship_type, area_id, count(*) AS encounter_count,
       count(DISTINCT (mmsi_1, mmsi_2)) AS pair_count, min(distance_m) AS min_distance_m
FROM numbered JOIN days USING (n) JOIN kinds USING (n) JOIN places USING (n) GROUP BY 1, 2, 3"""
)

ENCOUNTER_HEATMAP_SQL = (
    _E
    + """
SELECT CAST(floor(collision_latitude / 5e-3) AS BIGINT) AS lat_bin,
       CAST(floor(collision_longitude / 5e-3) AS BIGINT) AS lon_bin,
       count(*) AS encounter_count, count(DISTINCT (mmsi_1, mmsi_2)) AS pair_count,
       min(distance_m) AS min_distance_m
FROM encounters GROUP BY 1, 2"""
)

WATCH_AREA_ENCOUNTERS_SQL = (
    _E
    + f"""
SELECT a.area_id, count(e.mmsi_1) AS encounter_count,
       count(DISTINCT CASE WHEN e.mmsi_1 IS NOT NULL THEN (e.mmsi_1, e.mmsi_2) END) AS pair_count,
       min(e.distance_m) AS min_distance_m
FROM watch_areas a LEFT JOIN encounters e
  ON {_hav('a.center_lat', 'a.center_lon', 'e.collision_latitude', 'e.collision_longitude', '6371.0')}
       <= a.radius_nm * 1.852
 AND e.collision_timestamp BETWEEN CAST(a.period_start AS TIMESTAMP) AND CAST(a.period_end AS TIMESTAMP)
GROUP BY 1"""
)

_C = "WITH " + _CLEAN

VESSEL_DAILY_DISTANCE_SQL = (
    _C
    + f"""
SELECT mmsi, date, sum(COALESCE(step, 0)) AS distance_m, count(*) AS ping_count,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (
  SELECT mmsi, CAST(timestamp AS DATE) AS date, timestamp,
         {_hav('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')} AS step
  FROM clean WINDOW w AS (PARTITION BY mmsi, CAST(timestamp AS DATE) ORDER BY timestamp))
GROUP BY 1, 2"""
)

TRACK_GAPS_SQL = (
    _C
    + f"""
SELECT mmsi, gap_start, gap_end, gap_seconds,
       {_hav('plat', 'plon', 'latitude', 'longitude')} AS gap_distance_m
FROM (
  SELECT mmsi, lag(timestamp) OVER w AS gap_start, timestamp AS gap_end,
         CAST(epoch(timestamp) - epoch(lag(timestamp) OVER w) AS BIGINT) AS gap_seconds,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, latitude, longitude
  FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp))
WHERE gap_seconds > 3600"""
)

GPS_SPIKE_COUNTS_SQL = (
    _C
    + """
SELECT d.mmsi, d.date, d.n AS dedup_count, COALESCE(c.n, 0) AS kept_count, d.n - COALESCE(c.n, 0) AS removed_count
FROM (SELECT mmsi, CAST(timestamp AS DATE) AS date, count(*) AS n FROM dedup GROUP BY 1, 2) d
LEFT JOIN (SELECT mmsi, CAST(timestamp AS DATE) AS date, count(*) AS n FROM clean GROUP BY 1, 2) c
  USING (mmsi, date)"""
)

_P = "WITH " + _PINGS

VESSEL_SPEED_PROFILE_SQL = (
    _P
    + """
SELECT mmsi,
       arg_min(vessel_name, (-epoch(timestamp), vessel_name)) FILTER (WHERE vessel_name IS NOT NULL) AS vessel_name,
       count(*) AS ping_count, avg(sog) AS avg_sog, max(sog) AS max_sog, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen, count(DISTINCT CAST(timestamp AS DATE)) AS active_days
FROM pings GROUP BY 1"""
)

DUPLICATE_REPORT_COUNTS_SQL = (
    _P
    + """
SELECT mmsi, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pings q WHERE q.mmsi = p.mmsi)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pings q WHERE q.mmsi = p.mmsi))
         - count(DISTINCT (timestamp, latitude, longitude)) AS variant_repeats,
       count(DISTINCT (timestamp, latitude, longitude)) - count(DISTINCT timestamp) AS same_second_positions
FROM pings p GROUP BY mmsi"""
)

VESSEL_NAME_HISTORY_SQL = (
    _P
    + """
SELECT mmsi, vessel_name, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS ping_count,
       count(*) OVER (PARTITION BY mmsi) AS name_count
FROM pings WHERE vessel_name IS NOT NULL GROUP BY 1, 2"""
)

VESSEL_VISITS_SQL = (
    _P
    + """,
ordered AS (
  SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR epoch(timestamp) - epoch(lag(timestamp) OVER w) > 3600
                 THEN 1 ELSE 0 END AS is_start
  FROM pings WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY mmsi ORDER BY timestamp, is_start DESC ROWS UNBOUNDED PRECEDING) AS visit
  FROM ordered
)
SELECT mmsi, min(timestamp) AS visit_start, max(timestamp) AS visit_end, count(*) AS ping_count,
       min(distance_from_center_km) AS min_distance_from_center_km
FROM numbered GROUP BY mmsi, visit"""
)

IMPLAUSIBLE_SPEED_VESSELS_SQL = (
    _C
    + """
SELECT mmsi, jump_count, row_count, jump_count / row_count AS jump_share, max_implied_speed_knots
FROM (
  SELECT mmsi,
         count(*) FILTER (WHERE time_gap_seconds > 0 AND time_gap_seconds <= 3600 AND implied_speed_knots > 80)
           AS jump_count,
         count(*) AS row_count,
         max(implied_speed_knots) FILTER (WHERE time_gap_seconds > 0 AND time_gap_seconds <= 3600
                                          AND implied_speed_knots > 80) AS max_implied_speed_knots
  FROM kinematics GROUP BY 1)
WHERE jump_count > 0"""
)

WATCH_AREA_TRAFFIC_SQL = (
    "WITH "
    + _CLASSIFIED
    + f"""
SELECT a.area_id, CAST(c.ts AS DATE) AS date, count(*) AS ping_count, count(DISTINCT c.mmsi) AS vessel_count
FROM classified c JOIN watch_areas a
  ON {_hav('a.center_lat', 'a.center_lon', 'c.lat', 'c.lon', '6371.0')} <= a.radius_nm * 1.852
 AND c.ts BETWEEN CAST(a.period_start AS TIMESTAMP) AND CAST(a.period_end AS TIMESTAMP)
WHERE c.ts IS NOT NULL AND c.mmsi IS NOT NULL AND c.pos_ok
  AND COALESCE(c.sog_d BETWEEN 0.5 AND 60 AND NOT isnan(c.sog_d), false)
GROUP BY 1, 2"""
)

GRID_CELL_TRAFFIC_SQL = (
    _C
    + """
SELECT CAST(timestamp AS DATE) AS date, CAST(floor(latitude / 5e-3) AS BIGINT) AS lat_bin,
       CAST(floor(longitude / 5e-3) AS BIGINT) AS lon_bin, count(*) AS ping_count,
       count(DISTINCT mmsi) AS vessel_count
FROM clean GROUP BY 1, 2, 3"""
)

RECEIVER_COVERAGE_CELLS_SQL = """
WITH heard AS (
  SELECT receiver, CAST(floor(latitude / 5e-3) AS BIGINT) AS lat_bin, CAST(floor(longitude / 5e-3) AS BIGINT) AS lon_bin,
         (mmsi, msg_time, latitude, longitude, sog, cog, heading) AS report
  FROM ais_feed WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
cells AS (SELECT lat_bin, lon_bin, count(DISTINCT report) AS cell_report_count FROM heard GROUP BY 1, 2)
SELECT receiver, lat_bin, lon_bin, count(*) AS deliveries, count(DISTINCT report) AS report_count,
       any_value(cell_report_count) AS cell_report_count
FROM heard JOIN cells USING (lat_bin, lon_bin) GROUP BY 1, 2, 3"""

HOURLY_TRAFFIC_PROFILE_SQL = (
    _P
    + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS ping_count, count(DISTINCT mmsi) AS vessel_count,
       avg(sog) AS avg_sog
FROM pings GROUP BY 1"""
)

_KIND = (
    "CASE WHEN regexp_replace(trim(lower(kind)), '[ _]+', '_', 'g') IS NULL"
    " OR regexp_replace(trim(lower(kind)), '[ _]+', '_', 'g') = '' THEN 'unknown'"
    " ELSE regexp_replace(trim(lower(kind)), '[ _]+', '_', 'g') END"
)

INCIDENT_KIND_SUMMARY_SQL = f"""
SELECT {_KIND} AS kind_norm, count(*) AS incident_count, count(event_time) AS with_time,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_position,
       count(other_mmsi) AS with_other
FROM incident_log GROUP BY 1"""

_MATCHES = """,
matches AS (
  SELECT i.incident_id, s.pair_id, s.pair_id_2, s.collision_timestamp, s.score,
         CAST(epoch(s.collision_timestamp) - epoch(i.event_time) AS BIGINT) AS offset_seconds
  FROM incident_log i JOIN {cands} s
    ON (s.mmsi_1 = i.reporter_mmsi OR s.mmsi_2 = i.reporter_mmsi)
   AND (i.other_mmsi IS NULL OR (s.mmsi_1 = i.other_mmsi OR s.mmsi_2 = i.other_mmsi))
   AND i.event_time IS NOT NULL
   AND abs(epoch(s.collision_timestamp) - epoch(i.event_time)) <= 900
)"""

INCIDENT_CANDIDATE_MATCHES_SQL = (
    "WITH "
    + _SCORED
    + _MATCHES.format(cands="scored")
    + f""",
best AS (
  SELECT incident_id,
         arg_min(pair_id, (abs(offset_seconds), score, collision_timestamp)) AS pair_id,
         arg_min(pair_id_2, (abs(offset_seconds), score, collision_timestamp)) AS pair_id_2,
         arg_min(collision_timestamp, (abs(offset_seconds), score, collision_timestamp)) AS collision_timestamp,
         arg_min(score, (abs(offset_seconds), score, collision_timestamp)) AS score,
         arg_min(offset_seconds, (abs(offset_seconds), score, collision_timestamp)) AS offset_seconds
  FROM matches GROUP BY 1
)
SELECT i.incident_id, {_KIND} AS kind_norm, b.incident_id IS NOT NULL AS matched, b.pair_id, b.pair_id_2,
       b.collision_timestamp, b.score, b.offset_seconds
FROM incident_log i LEFT JOIN best b USING (incident_id)"""
)

INCIDENT_TRAJECTORIES_SQL = (
    _P
    + """
SELECT i.incident_id, p.timestamp, p.mmsi, p.vessel_name, p.latitude, p.longitude, p.sog
FROM incident_log i JOIN pings p
  ON (p.mmsi = i.reporter_mmsi OR p.mmsi = i.other_mmsi)
 AND abs(epoch(p.timestamp) - epoch(i.event_time)) <= 1800
WHERE i.event_time IS NOT NULL"""
)

RANKING_RECALL_AT_K_SQL = (
    "WITH "
    + _SCORED
    + f""",
ranked AS (
  SELECT *, row_number() OVER (ORDER BY {_SCORE_ORDER}) AS position FROM scored
)"""
    + _MATCHES.format(cands="ranked").replace("s.score,", "s.score, s.position,")
    + f""",
coll AS (SELECT incident_id FROM incident_log WHERE {_KIND} = 'collision' AND event_time IS NOT NULL),
best AS (SELECT incident_id, min(position) AS p FROM matches GROUP BY 1),
ks AS (SELECT unnest([1, 10, 100]) AS k)
SELECT CAST(k AS INTEGER) AS k, (SELECT count(*) FROM coll) AS incidents,
       (SELECT count(*) FROM coll JOIN best USING (incident_id) WHERE best.p <= ks.k) AS found,
       CASE WHEN (SELECT count(*) FROM coll) > 0
            THEN (SELECT count(*) FROM coll JOIN best USING (incident_id) WHERE best.p <= ks.k)
                 / (SELECT count(*) FROM coll) END AS recall
FROM ks"""
)

DISAPPEARANCE_CAUSES_SQL = (
    "WITH "
    + _SCORED
    + f""",
vanished AS (
  SELECT pair_id, pair_id_2, collision_timestamp, 1 AS vessel, mmsi_1 AS mmsi FROM scored
  WHERE vessel_1_avg_sog_before_10m >= 2.0 AND vessel_1_avg_sog_after_10m IS NULL
  UNION ALL
  SELECT pair_id, pair_id_2, collision_timestamp, 2, mmsi_2 FROM scored
  WHERE vessel_2_avg_sog_before_10m >= 2.0 AND vessel_2_avg_sog_after_10m IS NULL
),
later AS (
  SELECT v.*, ts, ts <= collision_timestamp + INTERVAL 600 SECONDS AS soon, pos_ok, sog_d,
         CASE WHEN pos_ok THEN {_hav('55.225', '14.245', 'lat', 'lon', '6371.0')} END AS km
  FROM vanished v LEFT JOIN positioned p ON p.mmsi = v.mmsi AND ts > collision_timestamp
)
SELECT pair_id, pair_id_2, collision_timestamp, vessel, mmsi, count(*) FILTER (WHERE soon) AS report_count,
       CASE WHEN bool_or(soon AND km <= 92.6 AND sog_d >= 0 AND sog_d < 0.5) THEN 'stopped'
            WHEN bool_or(soon AND km > 92.6) THEN 'left_area'
            WHEN bool_or(soon) THEN 'unusable' ELSE 'silent' END AS cause,
       min(ts) AS next_report_at
FROM later GROUP BY 1, 2, 3, 4, 5"""
)


def _near_rows(table: str, time: str) -> str:
    return (
        f"(SELECT count(*) FROM {table} r WHERE r.mmsi IN (reporter_mmsi, other_mmsi)"
        f" AND abs(epoch(r.{time}) - epoch(event_time)) <= 900)"
    )


def _absent(table: str, time: str) -> str:
    near = f"AND abs(epoch(r.{time}) - epoch(event_time)) <= 900"
    return (
        f"(NOT EXISTS (SELECT 1 FROM {table} r WHERE r.mmsi = reporter_mmsi {near})"
        f" OR (other_mmsi IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {table} r WHERE r.mmsi = other_mmsi {near})))"
    )


def _near_pairs(table: str) -> str:
    return (
        f"(SELECT count(*) FROM {table} r WHERE reporter_mmsi IN (r.mmsi_1, r.mmsi_2)"
        " AND coalesce(other_mmsi, reporter_mmsi) IN (r.mmsi_1, r.mmsi_2)"
        " AND abs(epoch(r.collision_timestamp) - epoch(event_time)) <= 900)"
    )


INCIDENT_LOSS_STAGES_SQL = (
    "WITH "
    + _SCORED
    + f""",
ranked AS (SELECT * FROM scored ORDER BY {_SCORE_ORDER} LIMIT 100),
counted AS (
  SELECT *, {_near_rows('typed', 'ts')} AS report_count, {_near_rows('pings', 'timestamp')} AS ping_count,
         {_near_rows('clean', 'timestamp')} AS track_count, {_near_pairs('encounters')} AS encounter_count,
         {_near_pairs('validated')} AS validated_count, {_near_pairs('ranked')} AS ranked_count,
         {_absent('typed', 'ts')} AS unheard, {_absent('pings', 'timestamp')} AS filtered,
         {_absent('clean', 'timestamp')} AS cleaned
  FROM incident_log
)
SELECT incident_id, report_count, ping_count, track_count, encounter_count, validated_count, ranked_count,
       CASE WHEN event_time IS NULL THEN 'no_time' WHEN unheard THEN 'no_reports' WHEN filtered THEN 'filtered'
            WHEN cleaned THEN 'cleaned' WHEN encounter_count = 0 THEN 'not_close'
            WHEN validated_count = 0 THEN 'not_validated' WHEN ranked_count = 0 THEN 'not_ranked' END AS lost_at
FROM counted"""
)

ENCOUNTER_GROUPS_SQL = (
    "WITH RECURSIVE "
    + _ENCOUNTERS
    + """,
edges AS (
  SELECT DISTINCT date, mmsi_1 AS src, mmsi_2 AS dst FROM encounters
  UNION SELECT DISTINCT date, mmsi_2, mmsi_1 FROM encounters
),
reach AS (
  SELECT date, src AS mmsi, src AS other FROM edges
  UNION
  SELECT r.date, r.mmsi, e.dst FROM reach r JOIN edges e ON e.date = r.date AND e.src = r.other
),
groups AS (SELECT date, mmsi, min(other) AS group_id FROM reach GROUP BY 1, 2)
SELECT date, mmsi, group_id, count(*) OVER (PARTITION BY date, group_id) AS group_size FROM groups"""
)

ENCOUNTER_SLICE_SQL = (
    _E
    + """
SELECT * FROM encounters
WHERE timestamp_1 >= TIMESTAMP '2021-12-13 00:00:00' AND timestamp_1 < TIMESTAMP '2021-12-13 12:00:00'"""
)

# Live feed --------------------------------------------------------------------------------

_FEED = f"""
deliveries AS (
  SELECT *, (epoch_us(received_at) - epoch_us(msg_time)) / 1000000.0 AS delay,
         row_number() OVER (PARTITION BY mmsi, msg_time, latitude, longitude, sog, cog, heading
                            ORDER BY received_at, msg_id) = 1 AS is_first
  FROM ais_feed
),
feed_classified AS (
  SELECT *,
    CASE
      WHEN NOT is_first THEN 'repeat'
      WHEN delay > 600 THEN 'late'
      WHEN NOT (msg_time BETWEEN TIMESTAMPTZ '2021-12-01 00:00:00+00' AND TIMESTAMPTZ '2021-12-31 23:59:59+00')
        THEN 'out_of_period'
      WHEN NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) THEN 'bad_position'
      WHEN NOT (sog BETWEEN 0.5 AND 60 AND NOT isnan(sog)) THEN 'not_moving'
      WHEN NOT COALESCE({_hav('55.225', '14.245', 'latitude', 'longitude', '6371.0')} <= 92.6, false)
        THEN 'outside_area'
    END AS reason
  FROM deliveries
),
feed_rows AS (
  SELECT CAST(msg_time AS TIMESTAMP) AS timestamp, CAST(floor(epoch(msg_time) / 10) AS BIGINT) AS time_bucket,
         mmsi, vessel_name, latitude, longitude, sog,
         {_hav('55.225', '14.245', 'latitude', 'longitude', '6371.0')} AS distance_from_center_km,
         cog, heading, CAST(received_at AS TIMESTAMP) AS received_at, receiver
  FROM feed_classified WHERE reason IS NULL
)"""

STREAM_INGEST_FEED_SQL = "WITH " + _FEED + "\nSELECT * FROM feed_rows"

PREDICTED_COLLISION_WARNINGS_SQL = (
    "WITH "
    + _FEED
    + """,
latest AS (
  SELECT *, date_trunc('minute', timestamp) AS minute_start, epoch(timestamp) AS t,
         sog * 1852 / 3600 * sin(radians(cog)) AS e, sog * 1852 / 3600 * cos(radians(cog)) AS n
  FROM feed_rows WHERE cog >= 0 AND cog < 360 AND epoch_us(received_at) - epoch_us(timestamp) <= 60000000
  QUALIFY row_number() OVER (PARTITION BY mmsi, date_trunc('minute', timestamp)
                             ORDER BY timestamp DESC, latitude, longitude, sog, cog, heading) = 1
),
moved AS (
  SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.minute_start, greatest(a.timestamp, b.timestamp) AS warned_at,
         6371000.0 * radians(b.longitude - a.longitude) * cos(radians((a.latitude + b.latitude) / 2))
           + b.e * (greatest(a.t, b.t) - b.t) - a.e * (greatest(a.t, b.t) - a.t) AS x,
         6371000.0 * radians(b.latitude - a.latitude)
           + b.n * (greatest(a.t, b.t) - b.t) - a.n * (greatest(a.t, b.t) - a.t) AS y,
         b.e - a.e AS vx, b.n - a.n AS vy
  FROM latest a JOIN latest b ON a.minute_start = b.minute_start AND a.mmsi < b.mmsi
),
met AS (SELECT *, -(x * vx + y * vy) / (vx * vx + vy * vy) AS s FROM moved WHERE vx <> 0 OR vy <> 0)
SELECT mmsi_1, mmsi_2, minute_start, warned_at, round(sqrt(x * x + y * y), 2) AS distance_m,
       round(sqrt((x + vx * s) ** 2 + (y + vy * s) ** 2), 2) AS predicted_distance_m, round(s, 1) AS seconds_to_closest
FROM met WHERE s > 0 AND s <= 600 AND sqrt((x + vx * s) ** 2 + (y + vy * s) ** 2) <= 100"""
)

STREAM_FEED_REJECTS_SQL = (
    "WITH "
    + _FEED
    + "\nSELECT msg_id, receiver, mmsi, msg_time, received_at, reason FROM feed_classified WHERE reason IS NOT NULL"
)

FEED_REDELIVERY_COUNTS_SQL = (
    "WITH "
    + _FEED
    + """
SELECT receiver, count(*) AS deliveries, count(*) FILTER (WHERE is_first) AS first_deliveries,
       count(*) FILTER (WHERE NOT is_first) AS repeat_deliveries, count(*) FILTER (WHERE delay > 600) AS late_deliveries
FROM deliveries GROUP BY 1"""
)

STREAM_LATE_REPORT_COUNTS_SQL = (
    "WITH "
    + _FEED
    + """
SELECT receiver, date_trunc('hour', CAST(received_at AS TIMESTAMP)) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (WHERE delay > 600) AS late, count(*) FILTER (WHERE received_at < msg_time) AS early,
       max(delay) AS max_delay_seconds
FROM deliveries GROUP BY 1, 2"""
)

STREAM_LATEST_POSITION_SQL = (
    "WITH "
    + _FEED
    + """
SELECT mmsi, timestamp, latitude, longitude, sog, vessel_name, report_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY timestamp DESC, latitude, longitude, sog,
                               vessel_name IS NULL, vessel_name) AS rn,
         count(*) OVER (PARTITION BY mmsi) AS report_count
  FROM feed_rows)
WHERE rn = 1"""
)

STREAM_AREA_TRAFFIC_WINDOWS_SQL = (
    "WITH "
    + _FEED
    + f"""
SELECT a.area_id, make_timestamp(CAST(floor(epoch(f.timestamp) / 600) * 600 AS BIGINT) * 1000000) AS window_start,
       count(*) AS report_count, count(DISTINCT f.mmsi) AS vessel_count
FROM feed_rows f JOIN watch_areas a
  ON {_hav('a.center_lat', 'a.center_lon', 'f.latitude', 'f.longitude', '6371.0')} <= a.radius_nm * 1.852
 AND f.timestamp BETWEEN CAST(a.period_start AS TIMESTAMP) AND CAST(a.period_end AS TIMESTAMP)
GROUP BY 1, 2"""
)

_FEED_PINGS = (
    _FEED
    + """,
pings AS (
  SELECT timestamp, time_bucket, mmsi, vessel_name, latitude, longitude, sog, distance_from_center_km
  FROM feed_rows
)"""
)
_FEED_CLEAN = _FEED_PINGS + "," + _DEDUP[len(_PINGS) + 1 :] + "," + _segments("mmsi, CAST(timestamp AS DATE)")

FEED_CLEAN_TRACKS_SQL = "WITH " + _FEED_CLEAN + "\nSELECT * FROM clean"

_FEED_STREAM_ENCOUNTERS = (
    _FEED_PINGS
    + ",\nclean AS (SELECT * FROM pings),"
    + _pairs(False)
)

STREAM_ENCOUNTERS_SQL = "WITH " + _FEED_STREAM_ENCOUNTERS + "\nSELECT * FROM encounters"

STREAM_CLOSE_ALERTS_SQL = (
    "WITH "
    + _FEED_STREAM_ENCOUNTERS
    + """
SELECT mmsi_1, mmsi_2, alert_hour, vessel_name_1, vessel_name_2, collision_timestamp, distance_m,
       collision_latitude, collision_longitude
FROM (
  SELECT *, date_trunc('hour', collision_timestamp) AS alert_hour,
         row_number() OVER (PARTITION BY mmsi_1, mmsi_2, date_trunc('hour', collision_timestamp)
                            ORDER BY collision_timestamp, distance_m, timestamp_1, timestamp_2,
                                     vessel_name_1 IS NULL, vessel_name_1, vessel_name_2 IS NULL, vessel_name_2) AS rn
  FROM encounters)
WHERE rn = 1"""
)

STREAM_COLLISION_RANKING_SQL = (
    "WITH "
    + _FEED_CLEAN
    + ","
    + _pairs(True)
    + ","
    + _ranking()
    + f"\nSELECT * FROM scored ORDER BY {_SCORE_ORDER} LIMIT 100"
)


def _step_ok(t: str, lat: str, lon: str) -> str:
    gap = f"(epoch({t}) - w.st)"
    dist = _hav("w.slat", "w.slon", lat, lon)
    return f"({gap} > 0 AND ({gap} > 3600 OR ({dist} / 1000) / ({gap} / 3600) / 1.852 <= 80))"


ITERATIVE_JUMP_FILTER_SQL = (
    "WITH RECURSIVE "
    + _DEDUP
    + f""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi, CAST(timestamp AS DATE)
                               ORDER BY timestamp, latitude, longitude) AS rn
  FROM dedup
),
walk AS (
  SELECT mmsi, CAST(timestamp AS DATE) AS d, rn, timestamp, true AS kept,
         epoch(timestamp) AS st, latitude AS slat, longitude AS slon
  FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.mmsi, w.d, n.rn, n.timestamp,
         {_step_ok('n.timestamp', 'n.latitude', 'n.longitude')} AS kept,
         CASE WHEN {_step_ok('n.timestamp', 'n.latitude', 'n.longitude')} THEN epoch(n.timestamp) ELSE w.st END,
         CASE WHEN {_step_ok('n.timestamp', 'n.latitude', 'n.longitude')} THEN n.latitude ELSE w.slat END,
         CASE WHEN {_step_ok('n.timestamp', 'n.latitude', 'n.longitude')} THEN n.longitude ELSE w.slon END
  FROM walk w JOIN numbered n
    ON n.mmsi = w.mmsi AND CAST(n.timestamp AS DATE) = w.d AND n.rn = w.rn + 1
)
SELECT n.timestamp, n.time_bucket, n.mmsi, n.vessel_name, n.latitude, n.longitude, n.sog,
       n.distance_from_center_km
FROM walk w JOIN numbered n ON n.mmsi = w.mmsi AND CAST(n.timestamp AS DATE) = w.d AND n.rn = w.rn
WHERE w.kept"""
)

UNUSUAL_CELL_TRAFFIC_SQL = (
    _C
    + """,
counted AS (
  SELECT CAST(timestamp AS DATE) AS date, CAST(floor(latitude / 5e-2) AS BIGINT) AS lat_bin,
         CAST(floor(longitude / 5e-2) AS BIGINT) AS lon_bin, count(DISTINCT mmsi) AS n
  FROM clean GROUP BY 1, 2, 3
),
calendar AS (SELECT CAST(unnest(range(DATE '2021-12-01', DATE '2022-01-01', INTERVAL 1 DAY)) AS DATE) AS date),
filled AS (
  SELECT date, lat_bin, lon_bin, coalesce(n, 0) AS vessel_count
  FROM calendar CROSS JOIN (SELECT DISTINCT lat_bin, lon_bin FROM counted)
  LEFT JOIN counted USING (date, lat_bin, lon_bin)
),
weeks AS (
  SELECT *, avg(vessel_count) OVER week AS week_mean, stddev_pop(vessel_count) OVER week AS week_deviation,
         sum(vessel_count) OVER week AS s, sum(vessel_count * vessel_count) OVER week AS q
  FROM filled
  WINDOW week AS (PARTITION BY lat_bin, lon_bin ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT date, lat_bin, lon_bin, vessel_count, week_mean, week_deviation,
       CASE WHEN abs(7 * vessel_count - s) >= 21 AND (7 * vessel_count - s) ** 2 > 9 * (7 * q - s * s)
            THEN CASE WHEN 7 * vessel_count > s THEN 'high' ELSE 'low' END END AS unusual
FROM weeks WHERE date >= DATE '2021-12-08' AND (vessel_count > 0 OR s > 0)"""
)

ENCOUNTER_APPROACH_GEOMETRY_SQL = (
    "WITH "
    + _SCORED
    + f""",
courses AS (
  SELECT mmsi, try_strptime(timestamp, '%d/%m/%Y %H:%M:%S') AS ts, {_num('latitude')} AS lat, {_num('longitude')} AS lon,
         {_num('sog')} AS speed, min({_num('cog')}) AS course
  FROM ais_reports WHERE {_num('cog')} >= 0 AND {_num('cog')} < 360 GROUP BY ALL
),
faced AS (
  SELECT t.*, a.course AS c1, b.course AS c2, epoch(t.timestamp_2) - epoch(t.timestamp_1) AS later
  FROM thinned t
  LEFT JOIN courses a ON (a.mmsi, a.ts, a.lat, a.lon, a.speed) = (t.mmsi_1, t.timestamp_1, t.latitude_1, t.longitude_1, t.sog_1)
  LEFT JOIN courses b ON (b.mmsi, b.ts, b.lat, b.lon, b.speed) = (t.mmsi_2, t.timestamp_2, t.latitude_2, t.longitude_2, t.sog_2)
),
moving AS (
  SELECT *, sog_1 * sin(radians(c1)) AS e1, sog_1 * cos(radians(c1)) AS n1,
         sog_2 * sin(radians(c2)) AS e2, sog_2 * cos(radians(c2)) AS n2, c1 * 0 + c2 * 0 AS known
  FROM faced
),
placed AS (
  SELECT *,
    6371000.0 * radians(longitude_2 - longitude_1) * cos(radians((latitude_1 + latitude_2) / 2))
      + later * 1852 / 3600 * CASE WHEN later > 0 THEN -e1 ELSE -e2 END AS x,
    6371000.0 * radians(latitude_2 - latitude_1)
      + later * 1852 / 3600 * CASE WHEN later > 0 THEN -n1 ELSE -n2 END AS y
  FROM moving
)
SELECT pair_id, pair_id_2, collision_timestamp, mmsi_1, mmsi_2, c1 AS course_1, c2 AS course_2,
       CASE WHEN known = 0 AND sqrt(x * x + y * y) >= 1 THEN (degrees(atan2(x, y)) - c1 + 720) % 360 END AS relative_bearing_1,
       CASE WHEN known = 0 AND sqrt(x * x + y * y) >= 1 THEN (degrees(atan2(-x, -y)) - c2 + 720) % 360 END AS relative_bearing_2,
       round(least(abs(c1 - c2), 360 - abs(c1 - c2)), 1) AS course_difference,
       round(sqrt((e2 - e1) ** 2 + (n2 - n1) ** 2), 2) AS relative_speed_knots,
       CASE WHEN sqrt(x * x + y * y) >= 1
            THEN round(-(x * (e2 - e1) + y * (n2 - n1)) / sqrt(x * x + y * y), 2) END AS closing_speed_knots
FROM placed"""
)


def _plain(text: str) -> str:
    return rf"nullif(trim(regexp_replace(lower({text}), '[ \t\r\n]+', ' ', 'g')), '')"


NAMED_VESSELS_SQL = (
    _P
    + rf""",
names AS (
  SELECT {_plain('vessel_name')} AS name, list_sort(list(DISTINCT mmsi)) AS mmsis
  FROM pings WHERE {_plain('vessel_name')} IS NOT NULL GROUP BY 1
),
texts AS (
  SELECT 'incident' AS source, incident_id AS text_id, {_plain('narrative')} AS text FROM incident_log
  UNION ALL SELECT 'radio', log_id, {_plain('transcript')} FROM radio_log
),
counted AS (
  SELECT source, text_id, name, mmsis,
         len(list_filter(range(1, length(text) - length(name) + 2), lambda i:
             substring(text, i, length(name)) = name
             AND NOT (i > 1 AND regexp_matches(substring(text, i - 1, 1), '[\p{{L}}\p{{Nd}}]'))
             AND NOT regexp_matches(substring(text, i + length(name), 1), '[\p{{L}}\p{{Nd}}]'))) AS mention_count
  FROM texts JOIN names ON contains(text, name)
)
SELECT source, text_id, name, mention_count, mmsis FROM counted WHERE mention_count > 0"""
)

STOPPING_PLACES_SQL = (
    "WITH RECURSIVE "
    + _ENCOUNTERS
    + """,
still AS (
  SELECT mmsi, CAST(floor(lat / 5e-3) AS BIGINT) AS lat_bin, CAST(floor(lon / 5e-3) AS BIGINT) AS lon_bin
  FROM measured
  WHERE ts BETWEEN TIMESTAMP '2021-12-01 00:00:00' AND TIMESTAMP '2021-12-31 23:59:59' AND mmsi IS NOT NULL
    AND pos_ok AND sog_d >= 0 AND sog_d < 0.5 AND dist_km <= 92.6
),
busy AS (
  SELECT DISTINCT s.lat_bin, s.lon_bin FROM (SELECT DISTINCT lat_bin, lon_bin FROM still) s
  JOIN (SELECT DISTINCT * FROM still) o ON abs(o.lat_bin - s.lat_bin) <= 1 AND abs(o.lon_bin - s.lon_bin) <= 1
  GROUP BY 1, 2 HAVING count(DISTINCT o.mmsi) >= 3
),
reached AS (
  SELECT lat_bin, lon_bin, lat_bin AS a, lon_bin AS o FROM busy
  UNION
  SELECT r.lat_bin, r.lon_bin, b.lat_bin, b.lon_bin
  FROM reached r JOIN busy b ON abs(b.lat_bin - r.a) <= 1 AND abs(b.lon_bin - r.o) <= 1
),
places AS (SELECT lat_bin, lon_bin, min((a, o)) AS place FROM reached GROUP BY 1, 2),
met AS (
  SELECT CAST(floor(collision_latitude / 5e-3) AS BIGINT) AS lat_bin,
         CAST(floor(collision_longitude / 5e-3) AS BIGINT) AS lon_bin, count(*) AS n
  FROM encounters GROUP BY 1, 2
),
shapes AS (
  SELECT place, list({'lat_bin': lat_bin, 'lon_bin': lon_bin} ORDER BY lat_bin, lon_bin) AS cells,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS encounter_count
  FROM places LEFT JOIN met USING (lat_bin, lon_bin) GROUP BY 1
),
lain AS (
  SELECT place, count(DISTINCT mmsi) AS vessel_count, count(*) AS report_count
  FROM still JOIN places USING (lat_bin, lon_bin) GROUP BY 1
)
SELECT cells[1].lat_bin AS first_lat_bin, cells[1].lon_bin AS first_lon_bin, cells, vessel_count, report_count,
       encounter_count
FROM shapes JOIN lain USING (place)"""
)

STREAM_VESSEL_VISITS_SQL = "WITH " + _FEED_PINGS + VESSEL_VISITS_SQL[len(_P) :]


def _known(value: str, n: int) -> str:
    """The value of vessel ``n`` that held at the encounter, else the first one sent later."""
    return f"""(
  SELECT {value} FROM feed_static s
  WHERE s.mmsi = e.mmsi_{n} AND {value} IS NOT NULL AND CAST({value} AS VARCHAR) <> 'Undefined'
  ORDER BY s.msg_time > e.collision_timestamp,
           CASE WHEN s.msg_time > e.collision_timestamp THEN epoch(s.msg_time) ELSE -epoch(s.msg_time) END, static_id DESC
  LIMIT 1)"""


TYPED_FEED_ENCOUNTERS_SQL = (
    "WITH "
    + _FEED_STREAM_ENCOUNTERS
    + f"""
SELECT mmsi_1, timestamp_1, coalesce({_known('ship_type', 1)}, 'Undefined') AS ship_type_1, {_known('length', 1)} AS length_1,
       mmsi_2, timestamp_2, coalesce({_known('ship_type', 2)}, 'Undefined') AS ship_type_2, {_known('length', 2)} AS length_2,
       time_diff_seconds, distance_m, collision_timestamp, collision_latitude, collision_longitude
FROM encounters e"""
)

_ATTRIBUTES = ("vessel_name", "callsign", "imo", "ship_type", "length", "width")
FEED_VESSEL_REGISTER_SQL = f"""
WITH told AS (
  SELECT mmsi, msg_time, {', '.join(f'arg_max({a}, static_id) FILTER (WHERE {a} IS NOT NULL) AS {a}' for a in _ATTRIBUTES)}
  FROM feed_static GROUP BY 1, 2
),
states AS (
  SELECT mmsi, msg_time, {', '.join(f'last_value({a} IGNORE NULLS) OVER w AS {a}' for a in _ATTRIBUTES)}
  FROM told WINDOW w AS (PARTITION BY mmsi ORDER BY msg_time)
),
compared AS (
  SELECT *, lag(msg_time) OVER w IS NULL
            OR {' OR '.join(f'{a} IS DISTINCT FROM lag({a}) OVER w' for a in _ATTRIBUTES)} AS is_new
  FROM states WINDOW w AS (PARTITION BY mmsi ORDER BY msg_time)
)
SELECT mmsi, msg_time AS valid_from, lead(msg_time) OVER (PARTITION BY mmsi ORDER BY msg_time) AS valid_to,
       {', '.join(_ATTRIBUTES)}
FROM compared WHERE is_new"""
