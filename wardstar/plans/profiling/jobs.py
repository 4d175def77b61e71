"""Profiling jobs; each reads `admissions_raw` from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.profiling import columns, findings, repeats, sketches
from wardstar.schema import RAW
from wardstar.sources.tables import TableFolder


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 raw records, unmodified."""
    return columns.preview(TableFolder(spark, data_dir)[RAW])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count, and null and non-null counts of each column."""
    return columns.profile_columns(TableFolder(spark, data_dir)[RAW])


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, min, max and exact quartiles of age, billing amount and room."""
    return columns.describe(TableFolder(spark, data_dir)[RAW])


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value in the categorical columns and pair it with its most common spelling."""
    return columns.count_spellings(TableFolder(spark, data_dir)[RAW])


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each known data quality issue, per column."""
    return findings.quality_report(TableFolder(spark, data_dir)[RAW])


def title_prefix_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the title prefixes in patient and doctor names."""
    return findings.title_frequencies(TableFolder(spark, data_dir)[RAW])


def name_suffix_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suffixes in patient and doctor names."""
    return findings.suffix_frequencies(TableFolder(spark, data_dir)[RAW])


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duplicates of earlier rows, ordered by patient name."""
    return repeats.find_exact_duplicates(TableFolder(spark, data_dir)[RAW])


def near_duplicate_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions that were entered more than once with conflicting values."""
    return repeats.find_conflicting_versions(TableFolder(spark, data_dir)[RAW])


def cross_batch_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each batch that duplicate records from an earlier batch."""
    return repeats.count_cross_batch_duplicates(TableFolder(spark, data_dir)[RAW])


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the numeric columns in a single pass."""
    return sketches.estimate_percentiles(TableFolder(spark, data_dir)[RAW])


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each dimension ahead of a load."""
    return sketches.estimate_dimension_sizes(TableFolder(spark, data_dir)[RAW])


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot keys of a load: names that appear in at least 0.5% of rows."""
    return sketches.estimate_frequent_values(TableFolder(spark, data_dir)[RAW])
