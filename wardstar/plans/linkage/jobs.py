"""Record linkage jobs over a folder of warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.linkage.clusters import cluster_doctors, cluster_patients
from wardstar.schema import DOCTOR, FACTS, PATIENT
from wardstar.sources.tables import TableFolder


def doctor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor row with its canonical name and the total cases across all spelling variants."""
    tables = TableFolder(spark, data_dir)
    return cluster_doctors(tables[DOCTOR.table], tables[FACTS])


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient row to its likely identity, allowing for age changes and typos."""
    tables = TableFolder(spark, data_dir)
    return cluster_patients(tables[PATIENT.table], tables[FACTS])
