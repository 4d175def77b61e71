"""Patient transfers between hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.graphs import page_rank
from wardstar.operators.joins import lookup
from wardstar.operators.ordering import with_previous_row
from wardstar.plans.stays.timelines import dated_stays
from wardstar.schema import DATE_FIELDS, HOSPITAL
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Tables


def count_transfers(tables: Tables, max_gap_days: int = 1) -> DataFrame:
    """Return edges from hospital `src` to `dst`, where `weight` counts transfers between consecutive stays."""
    known_hospitals = tables[HOSPITAL.table].select("hospital_id")
    stays = lookup(
        dated_stays(tables).dropna(subset="patient_id"),
        known_hospitals,
        ["hospital_id"],
        "semi",
    )
    order_by = [*DATE_FIELDS, "admission_id"]
    lagged_stays = with_previous_row(
        stays.select("patient_id", "hospital_id", *order_by),
        order_by,
        ["hospital_id", "discharge_date"],
        ["patient_id"],
    )
    gap_days = F.datediff("date_of_admission", "previous.discharge_date")
    return (
        lagged_stays.filter(
            (F.col("hospital_id") != F.col("previous.hospital_id"))
            & gap_days.between(0, max_gap_days)
        )
        .groupBy(
            F.col("previous.hospital_id").alias("src"),
            F.col("hospital_id").alias("dst"),
        )
        .agg(F.count("*").alias("weight"))
    )


def rank_by_transfers(tables: Tables) -> DataFrame:
    """Return each hospital's inbound and outbound transfer counts and its PageRank in the transfer graph."""
    edges = materialize(count_transfers(tables))
    ranked = page_rank(
        tables[HOSPITAL.table].withColumnRenamed("hospital_id", "node"), edges
    )
    for endpoint, count_column in (("dst", "transfers_in"), ("src", "transfers_out")):
        totals = edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(count_column)
        )
        ranked = ranked.join(totals, "node", "left").fillna(0, count_column)
    return ranked.select(
        F.col("node").alias("hospital_id"),
        "hospital_name",
        "transfers_in",
        "transfers_out",
        "score",
    )
