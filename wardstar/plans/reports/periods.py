"""Reports by calendar period, all based on the admission date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import money_sum, percent
from wardstar.functions.dates import format_year_month
from wardstar.plans.reports.rankings import billing_by_id, roll_up_billing
from wardstar.plans.warehouse.facts import with_period
from wardstar.schema import CALENDAR, FACTS, INSURER, TOTAL_AMOUNT
from wardstar.sources.tables import Tables

PERIOD = ("cal_year", "cal_quarter", "cal_month")
GRAINS = {"month": PERIOD, "quarter": PERIOD[:2], "year": PERIOD[:1], "total": ()}


def admissions_by_month(tables: Tables) -> DataFrame:
    """Count admissions per month, omitting months with none."""
    return (
        with_period(tables[FACTS], tables[CALENDAR])
        .groupBy("cal_year", "cal_month")
        .agg(format_year_month().alias("year_month"), F.count("*").alias("admissions"))
    )


def monthly_extremes(tables: Tables) -> DataFrame:
    """Return the mean, minimum and maximum monthly admissions; ties resolve to the earliest month."""
    return admissions_by_month(tables).agg(
        F.count("*").alias("months"),
        F.avg("admissions").alias("mean_admissions"),
        F.min("admissions").alias("min_admissions"),
        F.max("admissions").alias("max_admissions"),
        F.min_by("year_month", F.struct("admissions", "cal_year", "cal_month")).alias(
            "quietest_month"
        ),
        F.min_by(
            "year_month", F.struct(-F.col("admissions"), "cal_year", "cal_month")
        ).alias("busiest_month"),
    )


def seasonality(tables: Tables) -> DataFrame:
    """Index each calendar month against its year's monthly mean, and count the years in which it was the peak."""
    year_window = Window.partitionBy("cal_year")
    months = admissions_by_month(tables).withColumns(
        {
            "relative": F.col("admissions") / F.avg("admissions").over(year_window),
            "is_peak": F.col("admissions") == F.max("admissions").over(year_window),
        }
    )
    return months.groupBy("cal_month").agg(
        F.count("*").alias("years"),
        F.avg("admissions").alias("mean_admissions"),
        F.avg("relative").alias("seasonal_index"),
        F.count_if("is_peak").alias("peak_years"),
    )


def _by_grain(values: dict[str, Column]) -> Column:
    """Select the value for the row's grain. Only valid inside a rollup of `PERIOD`."""
    return (
        F.when(F.grouping("cal_year") == 1, values["total"])
        .when(F.grouping("cal_quarter") == 1, values["year"])
        .when(F.grouping("cal_month") == 1, values["quarter"])
        .otherwise(values["month"])
    )


def calendar_rollup(tables: Tables) -> DataFrame:
    """Roll up admissions, distinct patients and billing by month, quarter, year and grand total.

    A distinct count inside the rollup would shuffle every patient once per grain. Instead, each patient's
    first month in a period is flagged, which turns all four distinct counts into plain sums.
    """
    patient_months = billing_by_id(
        with_period(tables[FACTS], tables[CALENDAR]), "patient_id", *PERIOD
    )
    patient_window = Window.partitionBy("patient_id").orderBy(*PERIOD)

    def is_first_in_period(period_columns: tuple[str, ...]) -> Column:
        period_key = F.struct("patient_id", *period_columns)
        return F.isnotnull("patient_id") & ~F.lag(period_key).over(
            patient_window
        ).eqNullSafe(period_key)

    flagged = patient_months.withColumns(
        {f"opens_{grain}": is_first_in_period(keys) for grain, keys in GRAINS.items()}
    )
    periods = flagged.rollup(*PERIOD).agg(
        _by_grain({grain: F.lit(grain) for grain in GRAINS}).alias("grain"),
        F.sum("admissions").alias("admissions"),
        _by_grain({grain: F.count_if(f"opens_{grain}") for grain in GRAINS}).alias(
            "patients"
        ),
        money_sum("total").alias("total_billing"),
    )
    return periods.select("grain", *PERIOD, "admissions", "patients", "total_billing")


def insurer_quarters(tables: Tables) -> DataFrame:
    """Compute billing, year-to-date billing, market share and prior-year share per insurer and quarter."""
    by_id = billing_by_id(
        with_period(tables[FACTS], tables[CALENDAR]),
        "insurance_id",
        "cal_year",
        "cal_quarter",
    )
    quarters = roll_up_billing(
        by_id.join(tables[INSURER.table], "insurance_id"),
        "provider_name",
        "cal_year",
        "cal_quarter",
    )
    ytd_window = Window.partitionBy("provider_name", "cal_year").orderBy("cal_quarter")
    quarter_window = Window.partitionBy("cal_year", "cal_quarter")
    prior_year_window = (
        Window.partitionBy("provider_name", "cal_quarter")
        .orderBy("cal_year")
        .rangeBetween(-1, -1)
    )
    return (
        quarters.drop("admissions")
        .withColumn("year_to_date", F.sum("total").over(ytd_window).cast(TOTAL_AMOUNT))
        .withColumn("share_pct", percent("total", F.sum("total").over(quarter_window)))
        .withColumn("prior_share_pct", F.max("share_pct").over(prior_year_window))
    )
