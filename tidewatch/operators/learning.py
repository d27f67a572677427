"""Learning from the incident log: a collision classifier and a calibrated hand-made score.

Labels come from the incident log: a validated candidate is a positive when it is the best
match of a reported collision (same vessels, within the match window).  Training is Spark ML's
distributed logistic regression; candidates are split into training and held-out sets
by a hash of the vessel pair, so no encounter lies on both sides.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.config import ScoreWeights
from tidewatch.operators.candidates import sequence_numbers
from tidewatch.operators.incidents import collision_incidents, incident_candidate_matches
from tidewatch.sources.stages import ensure_checkpoint_dir

FEATURES = [
    "distance_m",
    "time_diff_seconds",
    "raw_min_distance_m",
    "raw_max_distance_m",
    "close_event_count",
    "close_duration_seconds",
    "raw_close_event_count",
    "vessel_1_movement_m",
    "vessel_2_movement_m",
    "vessel_1_avg_sog",
    "vessel_2_avg_sog",
    "max_sog_drop_10m",
    "min_sog_after_before_ratio",
    "speed_ratio_missing",
    "vessel_1_points_after_10m",
    "vessel_2_points_after_10m",
    "rescue_penalty",
    "service_vessel_penalty",
]

# Score components and the default weight each carries in the hand-made score.
SCORE_TERMS = [
    ("raw_min_distance_m", 0.4),
    ("time_diff_seconds", 0.1),
    ("movement_balance_penalty", 0.2),
    ("close_duration_seconds", 0.001),
    ("long_close_penalty", 0.2),
    ("raw_density_penalty", 1.0),
    ("duplicate_penalty", 1.0),
    ("post_collision_speed_penalty", 1.0),
    ("rescue_penalty", 1.0),
    ("service_vessel_penalty", 1.0),
]


def labelled_candidates(scored: DataFrame, incidents: DataFrame, test_share: float = 0.3) -> DataFrame:
    """Scored candidates with ``label``, ``is_test`` and ``speed_ratio_missing``.

    Of the candidates that match a reported collision, the best match alone has label 1.  All
    candidates of a vessel pair are on the same side of the split.
    """
    hits = (
        incident_candidate_matches(collision_incidents(incidents), scored)
        .where("matched")
        .select(*schemas.CANDIDATE_KEY)
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    d = scored.join(hits, schemas.CANDIDATE_KEY, "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0.0))
    )
    h = F.pmod(F.xxhash64("mmsi_1", "mmsi_2"), F.lit(1000))
    return d.withColumns(
        {"is_test": h < int(test_share * 1000), "speed_ratio_missing": F.col("min_sog_after_before_ratio").isNull()}
    )


def _assembled(d: DataFrame, cols: list[str]) -> DataFrame:
    """Feature vectors (NULL as 0), checkpointed: the optimiser passes over them many times,
    and a reliable checkpoint keeps each pass from recomputing the whole ranking."""
    ensure_checkpoint_dir(d.sparkSession)
    filled = d.select(
        *schemas.CANDIDATE_KEY,
        "mmsi_1",
        "mmsi_2",
        "timestamp_1",
        "timestamp_2",
        "score",
        "label",
        "is_test",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_x_{c}") for c in cols],
    )
    out = VectorAssembler(inputCols=[f"_x_{c}" for c in cols], outputCol="features").transform(filled)
    return out.checkpoint()


def _weighted(d: DataFrame) -> DataFrame:
    """Balance the classes: positives weigh as much in total as negatives."""
    n, p = d.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).collect()[0]
    pos_weight = (n - p) / max(p, 1.0)
    return d.withColumn("w", F.when(F.col("label") > 0, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))


def _fit(train: DataFrame, reg: float = 0.01):
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w", regParam=reg, standardization=True, maxIter=100
    )
    return lr.fit(_weighted(train))


def _auc(model, d: DataFrame):
    if d.where(F.col("label") > 0).limit(1).count() == 0 or d.where(F.col("label") == 0).limit(1).count() == 0:
        return None
    pred = model.transform(d)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(pred)


def train_classifier(scored: DataFrame, incidents: DataFrame):
    """Fit on the training split; returns (model, labelled and assembled data)."""
    d = _assembled(labelled_candidates(scored, incidents), FEATURES)
    model = _fit(d.where(~F.col("is_test")))
    return model, d


def classifier_summary(scored: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per model term (intercept and feature coefficients) and evaluation figures."""
    spark = scored.sparkSession
    model, d = train_classifier(scored, incidents)
    counts = d.groupBy("is_test").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).collect()
    by = {r["is_test"]: r for r in counts}
    rows = [("intercept", "coefficient", float(model.intercept))]
    rows += [(c, "coefficient", float(v)) for c, v in zip(FEATURES, model.coefficients.toArray())]
    rows += [
        ("train", "auc", _auc(model, d.where(~F.col("is_test")))),
        ("held_out", "auc", _auc(model, d.where(F.col("is_test")))),
    ]
    for split, flag in (("train", False), ("held_out", True)):
        r = by.get(flag)
        rows.append((split, "candidates", float(r["n"]) if r else 0.0))
        rows.append((split, "positives", float(r["p"] or 0.0) if r else 0.0))
    return spark.createDataFrame(rows, "term STRING, kind STRING, value DOUBLE")


def probability_ranking(scored: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every validated candidate with the classifier's collision probability, ranked."""
    model, d = train_classifier(scored, incidents)
    pred = model.transform(d).withColumn("probability", vector_to_array("probability")[1])
    order = [F.col("probability").desc(), *[F.col(c) for c in ("score", "mmsi_1", "mmsi_2", "timestamp_1", "timestamp_2")]]
    return sequence_numbers(pred.drop("features", "rawPrediction"), order, "probability_rank").select(
        F.col("probability_rank").cast("int").alias("probability_rank"),
        *schemas.CANDIDATE_KEY,
        "mmsi_1",
        "mmsi_2",
        "score",
        "probability",
        F.col("label").cast("int").alias("reported_collision"),
        "is_test",
    )


def calibrate_score_weights(scored: DataFrame, incidents: DataFrame, w: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Refit the weights of the score's components so reported collisions rank first.

    A logistic regression on the components; since a lower score means more likely,
    the fitted weights are the negated coefficients, rescaled so the raw-distance weight
    keeps its default size when it is non-zero.  Reports default and fitted weights.
    """
    spark = scored.sparkSession
    cols = [c for c, _ in SCORE_TERMS]
    d = _assembled(labelled_candidates(scored, incidents), cols)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w", regParam=0.01, standardization=True, maxIter=100
    )
    model = lr.fit(_weighted(d.where(~F.col("is_test"))))
    coef = [-float(v) for v in model.coefficients.toArray()]
    scale = w.w_raw_min_distance / coef[0] if coef and coef[0] > 0 else 1.0
    rows = [(c, float(default), coef[i] * scale) for i, (c, default) in enumerate(SCORE_TERMS)]
    auc = _auc(model, d.where(F.col("is_test")))
    rows.append(("held_out_auc", None, auc))
    return spark.createDataFrame(rows, "term STRING, default_weight DOUBLE, fitted_weight DOUBLE")


def training_vectors(d: DataFrame) -> DataFrame:
    return d.select(*schemas.CANDIDATE_KEY, vector_to_array("features").alias("x"), "label")
