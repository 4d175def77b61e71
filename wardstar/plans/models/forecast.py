"""Forecast monthly admissions for each hospital.

Most hospitals have too few monthly admissions to estimate their own seasonality or trend. Both are estimated
for the whole network, and that forecast is allocated top-down by each hospital's recent share of admissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import ratio, zero_if_null
from wardstar.plans.warehouse.facts import with_period
from wardstar.schema import CALENDAR, FACTS
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Tables

# Decay factor for hospital shares: the weight of each year relative to the following year.
YEARLY_WEIGHT = 0.8

# Each additional projected year adds this fraction of the previous year's growth.
TREND_DAMPING = 0.9


def monthly_counts(tables: Tables) -> DataFrame:
    facts_df = with_period(tables[FACTS].dropna(subset="hospital_id"), tables[CALENDAR])
    return facts_df.groupBy("hospital_id", "cal_year", "cal_month").agg(
        F.count("*").alias("admissions")
    )


def _forecast_network(history_df: DataFrame, year: int) -> DataFrame:
    """Forecast each calendar month as the median of its past counts, projected with damped median growth."""
    monthly_df = history_df.groupBy("cal_year", "cal_month").agg(
        F.log(F.sum("admissions")).alias("level")
    )
    month_window = Window.partitionBy("cal_month").orderBy("cal_year")
    log_diff, year_diff = (
        F.col(name) - F.lag(name).over(month_window) for name in ("level", "cal_year")
    )
    growth = (
        monthly_df.select((log_diff / year_diff).alias("growth"))
        .select(zero_if_null(F.median("growth")))
        .scalar()
    )
    damped_years = (1 - F.pow(F.lit(TREND_DAMPING), year - F.col("cal_year"))) / (
        1 - TREND_DAMPING
    )
    projected = F.exp(F.col("level") + growth * damped_years)
    return (
        monthly_df.withColumn("carried", projected)
        .groupBy("cal_month")
        .agg(F.median("carried").alias("network"))
    )


def forecast_year(history_df: DataFrame, year: int) -> DataFrame:
    """Return twelve monthly forecasts per hospital, given the `monthly_counts` of earlier years in `history_df`."""
    weighted_sum = F.sum(
        F.col("admissions") * F.pow(F.lit(YEARLY_WEIGHT), year - F.col("cal_year"))
    )
    weights_df = history_df.groupBy("hospital_id").agg(weighted_sum.alias("weight"))
    share = ratio("weight", history_df.select(weighted_sum).scalar())
    return (
        weights_df.withColumn("cal_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(F.broadcast(_forecast_network(history_df, year)), "cal_month", "left")
        .select(
            "hospital_id",
            F.lit(year).alias("cal_year"),
            "cal_month",
            zero_if_null(share * F.col("network")).alias("forecast"),
        )
    )


def backtest_latest_year(tables: Tables) -> DataFrame:
    """Forecast the latest year from earlier years and join the actual counts for comparison."""
    counts_df = materialize(monthly_counts(tables))
    latest_year = counts_df.agg(F.max("cal_year")).first()[0] or 0
    keys = ["hospital_id", "cal_year", "cal_month"]
    forecast_df = forecast_year(
        counts_df.filter(F.col("cal_year") < latest_year), latest_year
    )
    return forecast_df.join(counts_df, keys, "left").select(
        *keys, zero_if_null("admissions").alias("admissions"), "forecast"
    )
