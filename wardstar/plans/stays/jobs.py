"""Stay analysis jobs that read the warehouse tables from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.stays import timelines, transfers
from wardstar.sources.tables import TableFolder


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute admissions, discharges and overnight occupancy per hospital and day."""
    return timelines.compute_daily_census(TableFolder(spark, data_dir))


def readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's 30-day readmission rate, counting readmissions to any hospital."""
    return timelines.compute_readmission_rates(TableFolder(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping stays for the same patient, which suggest duplicate or misattributed records."""
    return timelines.find_overlapping_stays(TableFolder(spark, data_dir))


def hospital_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hospitals by PageRank in the patient transfer graph."""
    return transfers.rank_by_transfers(TableFolder(spark, data_dir))
