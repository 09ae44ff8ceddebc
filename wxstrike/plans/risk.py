"""A damage-risk model: probability that a strike causes damage, from weather and flight details.

Training rows are the enriched incidents (the observation closest in time) joined to their
reports. Weather comes from the decoded coded fields; flight details from the report. The model
is a Spark ML pipeline (imputation, one-hot encoding, logistic regression), so fitting and
scoring are distributed. Reports are split into training and held-out sets by a hash of the
report id, so the split is stable across runs and the held-out score measures generalisation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import weather
from ..sources import tables as src
from .enrichment import attach_nearest_observation

WEATHER_FEATURES = ["temp_c", "dew_c", "wind_speed_ms", "visibility_m", "ceiling_m", "slp_hpa"]
FLIGHT_NUMERIC = ["HEIGHT", "SPEED", "NUM_ENGS"]
FLIGHT_CATEGORICAL = ["PHASE_OF_FLIGHT", "SKY", "PRECIPITATION", "AC_CLASS", "SIZE"]
HELD_OUT_SHARE = 0.2


def training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per enriched incident with decoded weather, flight details and the damage label."""
    enriched = attach_nearest_observation(spark, tables)

    def j(field: str):
        return F.get_json_object("json_data", f"$.{field}")

    weather_cols = enriched.select(
        "INDEX_NR",
        weather.temperature_c(j("TMP")).alias("temp_c"), weather.temperature_c(j("DEW")).alias("dew_c"),
        weather.wind_speed_ms(j("WND")).alias("wind_speed_ms"),
        weather.visibility_m(j("VIS")).cast("double").alias("visibility_m"),
        weather.ceiling_m(j("CIG")).cast("double").alias("ceiling_m"),
        weather.sea_level_pressure_hpa(j("SLP")).alias("slp_hpa"))
    reports = (src.strike_reports(spark, tables)
               .select("INDEX_NR", "INDICATED_DAMAGE", *FLIGHT_NUMERIC, *FLIGHT_CATEGORICAL)
               .dropDuplicates(["INDEX_NR"]).filter(F.col("INDICATED_DAMAGE").isin(0, 1)))
    rows = weather_cols.join(reports, "INDEX_NR")
    split = F.when(F.pmod(F.xxhash64("INDEX_NR"), F.lit(100)) < int(HELD_OUT_SHARE * 100), "held_out") \
        .otherwise("train")
    return rows.withColumn("label", F.col("INDICATED_DAMAGE").cast("double")).withColumn("split", split)


def risk_pipeline() -> Pipeline:
    numeric = WEATHER_FEATURES + FLIGHT_NUMERIC
    imputed = [f"{c}_f" for c in numeric]
    indexed = [f"{c}_i" for c in FLIGHT_CATEGORICAL]
    encoded = [f"{c}_v" for c in FLIGHT_CATEGORICAL]
    return Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=FLIGHT_CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_risk_model(rows: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training split (numeric columns as doubles)."""
    train = rows.filter(F.col("split") == "train")
    for c in WEATHER_FEATURES + FLIGHT_NUMERIC:
        train = train.withColumn(c, F.col(c).cast("double"))
    return risk_pipeline().fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    for c in WEATHER_FEATURES + FLIGHT_NUMERIC:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    scored = model.transform(rows)
    return scored.select("INDEX_NR", "split", F.col("INDICATED_DAMAGE").alias("damaged"),
                         vector_to_array("probability")[1].alias("damage_probability"))


def held_out_auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve on the held-out split (None when it has a single class)."""
    held = scored.filter(F.col("split") == "held_out").select(
        F.col("damaged").cast("double").alias("label"), F.col("damage_probability").alias("rawPrediction"))
    if held.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)


def damage_risk_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the damage-risk model and score every enriched incident (training and held-out).

    Without any weather observed at a training incident there is nothing to learn from, and no row is returned.
    """
    rows = training_rows(spark, tables).cache()
    if rows.filter("split = 'train' and temp_c is not null").isEmpty():
        return rows.limit(0).select("INDEX_NR", "split", F.col("INDICATED_DAMAGE").alias("damaged"), F.lit(0.0).alias("damage_probability"))
    model = fit_risk_model(rows)
    return score(model, rows)
