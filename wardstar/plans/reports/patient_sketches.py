"""Approximate distinct patient counts per hospital and year, from mergeable HyperLogLog sketches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.plans.reports.summaries import Summary
from wardstar.plans.warehouse.facts import with_period

SUMMARY_KEY = ("hospital_id", "cal_year")

# 2**14 registers: at most 16 kilobytes per sketch, with a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def _sketch_aggregates() -> list[Column]:
    """Return an exact count of admissions with a non-null patient ID and a HyperLogLog sketch of those IDs."""
    return [
        F.count("patient_id").alias("admissions"),
        F.hll_sketch_agg("patient_id", HLL_LG_CONFIG_K).alias("sketch"),
    ]


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("admissions").alias("admissions"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]


PATIENT_SKETCHES = Summary(
    name="patient_sketches",
    date_ids=("admission_date_id",),
    dated_key="cal_year",
    add_dated_key=partial(with_period, how="left"),
    figures=_sketch_aggregates,
    merged=_sketch_merge_aggregates,
)


def estimate_patients(sketches: DataFrame) -> DataFrame:
    """Return admissions and estimated distinct patients per hospital and year, per hospital, and overall."""
    grain = (
        F.when(F.isnull("hospital_id"), "total")
        .when(F.isnull("cal_year"), "hospital")
        .otherwise("hospital_year")
    )
    valid_sketches = sketches.dropna(subset=SUMMARY_KEY).filter(F.col("admissions") > 0)
    rolled_up = valid_sketches.rollup(*SUMMARY_KEY).agg(*_sketch_merge_aggregates())
    return rolled_up.select(
        grain.alias("grain"),
        *SUMMARY_KEY,
        "admissions",
        F.hll_sketch_estimate("sketch").alias("patients"),
    )
