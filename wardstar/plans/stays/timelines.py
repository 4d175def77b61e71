"""Occupancy, readmission and overlap analyses, computed without pairwise self-joins on stays.

Facts are aggregated by date before any window runs, so window partition size is bounded by the calendar rather
than the fact count, even if skew puts a third of the facts on one placeholder patient or one hospital.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.amounts import percent
from wardstar.operators.frames import explode_rows
from wardstar.operators.joins import lookup
from wardstar.plans.warehouse.facts import join_dimensions, with_stay
from wardstar.schema import CALENDAR, DATE_FIELDS, FACTS, HOSPITAL
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Tables


def dated_stays(tables: Tables, min_days: int = 0) -> DataFrame:
    """Return the facts with both dates in the calendar and a stay of at least `min_days`."""
    return with_stay(tables[FACTS], tables[CALENDAR], "inner").filter(
        F.col("stay_days") >= min_days
    )


def _explode_stay_events() -> Column:
    """Explode each stay into admission and discharge events, each with a `day` and a `begins` flag."""
    return explode_rows(
        {"day": F.col(name), "begins": name == "date_of_admission"}
        for name in DATE_FIELDS
    )


def _count_daily_events(stays: DataFrame, key: str) -> DataFrame:
    """Count admissions and discharges per key and `day`, omitting days with no events."""
    return (
        stays.select(key, _explode_stay_events())
        .groupBy(key, "day")
        .agg(
            F.count_if("begins").alias("admitted"),
            F.count_if(~F.col("begins")).alias("discharged"),
        )
    )


def compute_daily_census(tables: Tables) -> DataFrame:
    """Compute admissions, discharges and overnight occupancy per hospital and day, omitting all-zero days."""
    daily_events = _count_daily_events(
        join_dimensions(dated_stays(tables), tables, HOSPITAL, how="inner"),
        "hospital_name",
    )
    hospital_window = Window.partitionBy("hospital_name").orderBy("day")
    occupancy = daily_events.withColumns(
        {
            "occupied": F.sum(F.col("admitted") - F.col("discharged")).over(
                hospital_window
            ),
            "next_change": F.lead("day").over(hospital_window),
        }
    )
    # Occupancy is constant until the next event, so forward-fill the days in between.
    fill_end_date = F.when(
        F.col("occupied") > 0, F.date_sub("next_change", 1)
    ).otherwise(F.col("day"))
    is_event_day = F.col("census_date") == F.col("day")
    return occupancy.withColumn(
        "census_date", F.explode(F.sequence("day", fill_end_date))
    ).select(
        "hospital_name",
        "census_date",
        *(
            F.when(is_event_day, F.col(name)).otherwise(0).alias(name)
            for name in ("admitted", "discharged")
        ),
        "occupied",
    )


def compute_readmission_rates(tables: Tables, within_days: int = 30) -> DataFrame:
    """Compute each hospital's share of distinct stays with a readmission anywhere 1 to `within_days` days later."""
    stays = (
        dated_stays(tables)
        .dropna(subset="patient_id")
        .select("patient_id", "hospital_id", *DATE_FIELDS)
    )
    lookahead_window = (
        Window.partitionBy("patient_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_admission = F.min(F.when(F.col("admitted") > 0, F.col("day"))).over(
        lookahead_window
    )
    discharges_with_readmission = materialize(
        _count_daily_events(stays, "patient_id")
        .withColumn("came_back", F.datediff(next_admission, "day") <= within_days)
        .filter(F.col("came_back") & (F.col("discharged") > 0))
        .select("patient_id", F.col("day").alias("discharge_date"), "came_back")
    )
    return (
        lookup(
            stays,
            discharges_with_readmission,
            ["patient_id", "discharge_date"],
            salted=True,
        )
        .distinct()
        .groupBy("hospital_id")
        .agg(F.count("*").alias("stays"), F.count("came_back").alias("readmitted"))
        .join(tables[HOSPITAL.table], "hospital_id")
        .groupBy("hospital_name")
        .agg(F.sum("stays").alias("stays"), F.sum("readmitted").alias("readmitted"))
        .withColumn("readmission_pct", percent("readmitted", "stays"))
    )


def find_overlapping_stays(tables: Tables) -> DataFrame:
    """Return the stays that overlap others for the same patient by at least one night, with the overlap count.

    The count is the stays that started before this one ended, minus those that ended by its start, minus itself.
    """
    interval_key = ["patient_id", *DATE_FIELDS]
    stays = (
        dated_stays(tables, min_days=1)
        .dropna(subset="patient_id")
        .select("admission_id", *interval_key)
    )
    # Discharges sort before admissions on the same day, so adjacent stays do not count as overlapping.
    running_window = Window.partitionBy("patient_id").orderBy("day", "begins")
    started_count = F.sum(F.when(F.col("begins"), F.col("count")).otherwise(0)).over(
        running_window
    )
    ended_count = F.sum(F.when(F.col("begins"), 0).otherwise(F.col("count"))).over(
        running_window
    )
    overlapping = materialize(
        stays.groupBy(*interval_key)
        .count()
        .select("*", _explode_stay_events())
        .withColumn(
            "term", F.when(F.col("begins"), -ended_count).otherwise(started_count)
        )
        .groupBy(*interval_key)
        .agg((F.sum("term") - 1).alias("overlap_count"))
        .filter(F.col("overlap_count") > 0)
    )
    return lookup(stays, overlapping, interval_key, "inner", salted=True).drop(
        *DATE_FIELDS
    )
