"""Delay models trained with Spark ML on the schedule of a flight.

Only what is known before departure is used: carrier, airports, month,
weekday, scheduled times, scheduled duration and distance.  Models train on
one year and score the next, so no scored flight is seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.flights import is_finite, operated

SCHEDULE_COLUMNS = ["carrier", "origin", "dest", "month", "day_of_week", "crs_dep_time",
                    "crs_arr_time", "crs_elapsed_time", "distance"]
CATEGORICAL = ["carrier", "origin", "dest", "month", "day_of_week", "dep_hour", "arr_hour"]
NUMERIC = ["crs_elapsed_time", "distance"]
LATE_MINUTES = 15


def _features(flights: DataFrame) -> DataFrame:
    """Schedule columns plus the scheduled departure and arrival hour."""
    return flights.select(
        "year", *SCHEDULE_COLUMNS, "arr_delay",
        (F.coalesce("crs_dep_time", F.lit(0)) / 100).cast("int").alias("dep_hour"),
        (F.coalesce("crs_arr_time", F.lit(0)) / 100).cast("int").alias("arr_hour"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_{c}") for c in NUMERIC])


def _stages(label: str, estimator) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL]
                                + [f"_{c}" for c in NUMERIC], outputCol="features")
    return Pipeline(stages=[indexer, encoder, assembler, estimator])


def scored_rows(flights: DataFrame, year: int) -> DataFrame:
    """Operated rows of ``year`` with a finite arrival delay, repeats included."""
    return flights.where(operated() & is_finite("arr_delay") & (F.col("year") == year))


def late_arrival_classifier(flights: DataFrame, train_year: int = 2007,
                            score_year: int = 2008) -> DataFrame:
    """Logistic regression for arriving LATE_MINUTES or more late, trained on
    ``train_year`` and scoring every operated ``score_year`` flight."""
    train = _features(scored_rows(flights, train_year)).withColumn(
        "label", (F.col("arr_delay") >= LATE_MINUTES).cast("double"))
    model = _stages("label", LogisticRegression(maxIter=50, regParam=0.001,
                                                elasticNetParam=0.0)).fit(train)
    scored = model.transform(_features(scored_rows(flights, score_year)))
    return scored.select(*SCHEDULE_COLUMNS, "arr_delay",
                         vector_to_array("probability")[1].alias("late_probability"))


def arrival_delay_regression(flights: DataFrame, train_year: int = 2007) -> DataFrame:
    """Linear regression of arrival delay in minutes on the schedule, trained on
    ``train_year``; every flight gets a prediction, also one whose delay is not
    known or that was not flown."""
    train = _features(scored_rows(flights, train_year)).withColumn("label", F.col("arr_delay"))
    model = _stages("label", LinearRegression(maxIter=50, regParam=30.0)).fit(train)
    scored = model.transform(_features(flights))
    return scored.select("year", *SCHEDULE_COLUMNS, "arr_delay",
                         F.col("prediction").alias("predicted_arr_delay"))


def area_under_roc(scored: DataFrame, score: str, label: Column) -> float:
    """Area under the ROC curve of ``score`` against a boolean ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data = scored.select(F.col(score).alias("rawPrediction"), label.cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(data)
