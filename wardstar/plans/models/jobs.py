"""Model jobs over a folder of warehouse tables. Models are published to `output_dir`, or to a new folder by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.models import forecast, segments
from wardstar.plans.models.predictions import (
    ABNORMAL_RESULT,
    EXPECTED_BILLING,
    STAY_LENGTH,
    train_and_score_latest_year,
)
from wardstar.sources.store import open_output_store
from wardstar.sources.tables import TableFolder

SEGMENT_CENTRES = "segment_centres"


def abnormal_result_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of an abnormal test result for each admission in the latest year."""
    store = open_output_store(spark, output_dir)
    return train_and_score_latest_year(
        ABNORMAL_RESULT, TableFolder(spark, data_dir), store
    )


def stay_length_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the length of each stay in the latest year from features known at admission."""
    store = open_output_store(spark, output_dir)
    return train_and_score_latest_year(STAY_LENGTH, TableFolder(spark, data_dir), store)


def expected_billing_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted and actual billing amounts for each completed stay in the latest year."""
    store = open_output_store(spark, output_dir)
    return train_and_score_latest_year(
        EXPECTED_BILLING, TableFolder(spark, data_dir), store
    )


def monthly_admissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hospital's monthly admissions for the latest year from earlier years, alongside actuals."""
    return forecast.backtest_latest_year(TableFolder(spark, data_dir))


def patient_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign patients to five segments and publish each segment's size and centroid."""
    segmented_df = segments.segment_patients(TableFolder(spark, data_dir))
    open_output_store(spark, output_dir).replace_tables(
        {SEGMENT_CENTRES: segments.describe_segments(segmented_df)}
    )
    return segmented_df.drop("point")
