"""A linear model of response time on battalion and hour of alarm."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstar.functions.text import trim_space


def response_training_rows(extract: DataFrame) -> DataFrame:
    """Distinct (id, battalion, alarm, arrival) responses with a battalion, plus label and hour."""
    rows = extract.where(
        F.col("id").isNotNull()
        & F.col("alarm_dttm").isNotNull()
        & F.col("arrival_dttm").isNotNull()
        & F.col("battalion").isNotNull()
        & (F.col("arrival_dttm") >= F.col("alarm_dttm"))
    ).select("id", F.upper(trim_space("battalion")).alias("battalion"), "alarm_dttm", "arrival_dttm")
    rows = rows.distinct()
    return rows.select(
        "battalion",
        F.hour("alarm_dttm").cast("double").alias("hour"),
        (F.timestamp_diff("MICROSECOND", F.col("alarm_dttm"), F.col("arrival_dttm")) / F.lit(1e6))
        .cast("double")
        .alias("seconds"),
    )


def response_time_model(extract: DataFrame) -> DataFrame:
    """Ordinary least squares of response seconds on hour and battalion indicators.

    One indicator per battalion value except the smallest (code point order).
    The battalion levels are a small categorical set and are the only values
    collected to the driver. Spark ML's normal-equation solver accumulates the
    Gram matrix in one distributed pass, so the fit scales with rows while the
    model stays the size of the term list. Returns one row per term.
    """
    rows = response_training_rows(extract).cache()
    levels = sorted(r[0] for r in rows.select("battalion").distinct().collect())
    dummies = levels[1:]
    feats = rows.select(
        "seconds",
        "hour",
        *[(F.col("battalion") == F.lit(v)).cast("double").alias(f"_b{i}") for i, v in enumerate(dummies)],
    )
    inputs = ["hour"] + [f"_b{i}" for i in range(len(dummies))]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(feats)
    model = LinearRegression(
        featuresCol="features",
        labelCol="seconds",
        fitIntercept=True,
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        solver="normal",
    ).fit(assembled)
    rows.unpersist()
    terms = ["intercept", "hour"] + [f"battalion={v}" for v in dummies]
    values = [float(model.intercept)] + [float(x) for x in model.coefficients]
    spark = extract.sparkSession
    return spark.createDataFrame(list(zip(terms, values)), "term string, coefficient double")
