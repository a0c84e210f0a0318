"""Which video category a visitor prefers, learned from visits.

Training examples are visits of known visitors to catalogue videos; the label
is the video's canonical category. Features describe only the visitor and the
visit: age band and gender, home country, device type, and the hour band and
weekday of the visit. A multinomial logistic regression (Spark ML, trained on
the executors) predicts a category for every visitor from their profile, their
most used device type and their usual hour band and weekday. Training runs on
examples folded into weighted (features, label) counts, so its iterations
pass over a small table instead of over every visit.

Users whose id is a multiple of ``holdout_modulus`` never reach the training
set; their visits measure the model against the simplest rival, always
predicting the most frequent training category. If the model does not do at
least as well as that rival on a validation share of the training users, the
rival is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trimmed
from .engagement import age_band, completed_years

FEATURES = ("age_band", "gender", "country", "device_type", "hour_band", "weekday")
TRAINING_PARTITIONS = 8


def hour_band(ts):
    """Night (0-5), morning (6-11), afternoon (12-17) or evening (18-23)."""
    h = F.hour(ts)
    return F.when(h < 6, "night").when(h < 12, "morning").when(h < 18, "afternoon").otherwise("evening")


def visit_examples(visits: DataFrame, visitors: DataFrame, catalogue: DataFrame, device: DataFrame) -> DataFrame:
    """One row per visit of a known visitor to a catalogue video, with features and label."""
    v = visits.where(F.col("id_user").isNotNull() & F.col("id_video").isNotNull() & F.col("visit_date").isNotNull())
    profiles = visitors.select("id_user", "birth_date", F.upper(trimmed(F.col("gender"))).alias("gender"), "id_country")
    joined = (
        v.join(profiles, "id_user")
        .join(catalogue.select("id_video", F.col("category").alias("label")), "id_video")
        .join(device.select("id_device", "device_type"), "id_device", "left")
    )
    return joined.select(
        "id_user",
        "label",
        age_band(completed_years(F.col("birth_date"), F.col("visit_date"))).alias("age_band"),
        "gender",
        F.col("id_country").cast("string").alias("country"),
        F.coalesce("device_type", F.lit("unknown")).alias("device_type"),
        hour_band(F.col("visit_date")).alias("hour_band"),
        F.dayofweek("visit_date").cast("string").alias("weekday"),
    )


def _mode(df: DataFrame, key: str, value: str) -> DataFrame:
    """Most frequent ``value`` per ``key`` (smallest value on ties), from
    (key, value) counts combined map-side."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value))).alias("_m")).select(
        key, F.col(f"_m.{value}").alias(value)
    )


def visitor_features(examples: DataFrame, visitors: DataFrame, as_of) -> DataFrame:
    """One feature row per visitor: profile, and their usual device type,
    hour band and weekday (``unknown`` without visits); age as of ``as_of``."""
    profiles = visitors.select(
        "id_user",
        age_band(completed_years(F.col("birth_date"), as_of)).alias("age_band"),
        F.upper(trimmed(F.col("gender"))).alias("gender"),
        F.col("id_country").cast("string").alias("country"),
    )
    for usual in ("device_type", "hour_band", "weekday"):
        profiles = profiles.join(_mode(examples, "id_user", usual), "id_user", "left")
    return profiles.fillna("unknown", ["device_type", "hour_band", "weekday"])


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features")
    label = StringIndexer(inputCol="label", outputCol="label_ix")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label_ix", weightCol="weight", family="multinomial", maxIter=50, regParam=0.01
    )
    return Pipeline(stages=[*indexers, encoder, assembler, label, lr])


def weighted_examples(examples: DataFrame) -> DataFrame:
    """Examples folded into one row per (features, label) with its count as
    the weight. Every feature is a small categorical, so this table is bounded
    by the number of feature combinations however many visits there are, and
    the weighted training objective equals the per-visit one."""
    folded = examples.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # At most a few hundred thousand rows whatever the input size: a few
    # partitions keep each training iteration to a few small tasks.
    return folded.coalesce(TRAINING_PARTITIONS)


def _labels(model: PipelineModel) -> list[str]:
    return list(model.stages[-2].labels)


def _accuracy(predicted: DataFrame) -> float:
    row = predicted.agg(F.avg((F.col("label") == F.col("predicted_category")).cast("double"))).first()
    return float(row[0] or 0.0)


@dataclass
class PreferenceModel:
    model: PipelineModel
    majority: str
    uses_model: bool
    validation_accuracy: float
    validation_baseline: float

    def predict(self, features: DataFrame) -> DataFrame:
        """``(id_user, predicted_category)`` for every feature row."""
        if not self.uses_model:
            return features.select("id_user", F.lit(self.majority).alias("predicted_category"))
        labels = F.array(*[F.lit(x) for x in _labels(self.model)])
        scored = self.model.transform(features)
        return scored.select("id_user", F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_category"))


def train(
    examples: DataFrame, user_features: DataFrame, holdout_modulus: int = 5, validation_modulus: int = 7
) -> PreferenceModel:
    """Fit on users outside the hold-out and outside a validation share; use
    the model only if, on the validation users (scored the way predictions
    are made: one feature row per visitor), it does at least as well as the
    majority category."""
    training = examples.where(F.pmod(F.col("id_user"), F.lit(holdout_modulus)) != 0)
    majority = _mode(training.withColumn("_all", F.lit(1)), "_all", "label").first()["label"]
    is_validation = F.pmod(F.xxhash64("id_user"), F.lit(validation_modulus)) == 0
    fitted = PreferenceModel(_pipeline().fit(weighted_examples(training.where(~is_validation))), majority, True, 0.0, 0.0)
    validation = training.where(is_validation).select("id_user", "label")
    val_users = user_features.join(validation.select("id_user").distinct(), "id_user", "left_semi")
    acc = _accuracy(validation.join(fitted.predict(val_users), "id_user"))
    base = _accuracy(validation.withColumn("predicted_category", F.lit(majority)))
    return PreferenceModel(fitted.model, majority, acc >= base, acc, base)


def heldout_report(examples: DataFrame, predictions: DataFrame, majority: str, holdout_modulus: int = 5) -> DataFrame:
    """Held-out visits: share whose category equals the user's predicted
    category, beside the share equal to the majority training category."""
    held = examples.where(F.pmod(F.col("id_user"), F.lit(holdout_modulus)) == 0).join(predictions, "id_user")
    return held.agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg((F.col("label") == F.col("predicted_category")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("baseline_accuracy"),
    )

