"""K-means segmentation of patients by age, admission count and total billing."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.plans.reports.rankings import billing_by_member
from wardstar.schema import PATIENT, PLAUSIBLE_AGES
from wardstar.session import run_concurrently
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Tables


def segment_patients(
    tables: Tables, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return patients that have facts and a plausible age, with standardised features (`point`) and a `segment`.

    Counts and amounts are log-transformed. K-means is fitted on all distinct points, weighted by patient count.
    It can converge to a poor local optimum, so the lowest-cost model of `num_runs` initialisations is used.
    """
    patients_df = materialize(
        billing_by_member(tables, PATIENT)
        .filter(F.col("age").between(*PLAUSIBLE_AGES))
        .select(
            "patient_id", "age", "admissions", F.col("total").alias("total_billing")
        )
    )
    feature_cols = [
        F.col("age").cast("double"),
        F.log("admissions"),
        F.log1p(F.abs("total_billing")),
    ]
    count, *moments = patients_df.agg(
        F.count("*"), *(F.array(F.avg(c), F.stddev_pop(c)) for c in feature_cols)
    ).first()
    scaled_cols = [
        (c - mean) / stddev if stddev else F.lit(0.0)
        for c, (mean, stddev) in zip(feature_cols, moments)
    ]
    points_df = patients_df.withColumn("point", F.array(*scaled_cols))
    if count == 0:
        return points_df.withColumn("segment", F.lit(0))

    features = array_to_vector(F.col("point")).alias("features")
    training_df = materialize(
        points_df.groupBy("point")
        .agg(F.count("*").alias("weight"))
        .select(features, "weight")
    )
    kmeans_params = {
        "k": num_segments,
        "tol": 0.01,
        "weightCol": "weight",
        "predictionCol": "segment",
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **kmeans_params).fit, training_df)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(patients_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points_df.select("*", features)).drop("features")


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, standardised centroid and feature means in their original units."""
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("patients"),
        F.array(*(F.avg(F.col("point")[i]) for i in range(3))).alias("centre"),
        *(
            F.avg(name).alias(f"mean_{name}")
            for name in ("age", "admissions", "total_billing")
        ),
    )
