"""Cluster doctor and patient records. Matching is exhaustive and transitive, with no limit on path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import money_sum, zero_if_null
from wardstar.operators.graphs import connected_components
from wardstar.operators.joins import lookup
from wardstar.operators.similarity import build_chain_edges, generate_one_edit_blocks
from wardstar.plans.reports.rankings import billing_by_id
from wardstar.sources.scratch import materialize


def _build_star_edges(
    df: DataFrame, roots_df: DataFrame, keys: list[str], id_col: str, root_id_col: str
) -> DataFrame:
    """Link each row to the root row with the same keys, forming a star graph regardless of group size."""
    linked_df = lookup(df, roots_df, keys, "inner", salted=True).filter(
        F.col(id_col) != F.col(root_id_col)
    )
    return linked_df.select(F.col(id_col).alias("src"), F.col(root_id_col).alias("dst"))


def _assign_clusters(
    members_df: DataFrame, id_col: str, edges_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Add each member's `cluster`, plus the `admissions` and `total` aggregated from its own fact rows."""
    components_df = connected_components(edges_df).withColumnRenamed("node", id_col)
    return materialize(
        members_df.join(components_df, id_col, "left")
        .join(billing_by_id(facts_df, id_col), id_col, "left")
        .withColumns(
            {
                "cluster": F.coalesce("component", id_col),
                "admissions": zero_if_null("admissions"),
            }
        )
        .drop("component")
    )


def cluster_doctors(doctors_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Map each doctor to its cluster's most used spelling, linking names within one edit and ignoring case."""
    normalized_df = doctors_df.select("doctor_id", F.lower("doctor_name").alias("text"))
    names_df = materialize(
        normalized_df.groupBy("text").agg(F.min("doctor_id").alias("text_id"))
    )
    exact_edges_df = _build_star_edges(
        normalized_df, names_df, ["text"], "doctor_id", "text_id"
    )
    fuzzy_edges_df = build_chain_edges(
        generate_one_edit_blocks(names_df), ["family"], "text_id"
    )

    members_df = _assign_clusters(
        doctors_df, "doctor_id", exact_edges_df.union(fuzzy_edges_df), facts_df
    )
    canonical = F.min(
        F.struct((-F.col("admissions")).alias("fewest"), "doctor_id", "doctor_name")
    )
    clusters_df = members_df.groupBy("cluster").agg(
        canonical["doctor_id"].alias("main_id"),
        canonical["doctor_name"].alias("main_name"),
        F.count("*").alias("spellings"),
        F.sum("admissions").alias("cases"),
    )
    return lookup(
        members_df.select("doctor_id", "cluster"), clusters_df, ["cluster"], salted=True
    ).drop("cluster")


def cluster_patients(patients_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Resolve patient rows to persons and sum the billing for each person.

    Rows are linked if gender and blood type match, ages differ by at most a year and names are within edit
    distance 1. Keys are deduplicated first, so a chain has only one member per age and spelling, even for
    a placeholder name.
    """
    blocking_cols = ["gender", "blood_type"]
    key_cols = ["text", *blocking_cols, "age"]
    linkable_df = patients_df.withColumnRenamed("patient_name", "text").dropna(
        subset=key_cols
    )
    keys_df = materialize(
        linkable_df.groupBy(*key_cols).agg(F.min("patient_id").alias("key_id"))
    )
    names_df = keys_df.groupBy("text", *blocking_cols).agg(
        F.min("key_id").alias("text_id")
    )
    candidates_df = generate_one_edit_blocks(names_df, blocking_cols).join(
        keys_df, ["text", *blocking_cols]
    )
    edges_df = (
        _build_star_edges(linkable_df, keys_df, key_cols, "patient_id", "key_id")
        .union(
            build_chain_edges(keys_df, ["text", *blocking_cols], "key_id", near="age")
        )
        .union(build_chain_edges(candidates_df, ["family"], "key_id", near="age"))
    )

    members_df = _assign_clusters(
        patients_df.select("patient_id"), "patient_id", edges_df, facts_df
    )
    persons_df = members_df.groupBy("cluster").agg(
        F.min("patient_id").alias("person_id"),
        F.count("*").alias("person_rows"),
        zero_if_null(money_sum("total")).alias("person_billing"),
    )
    return lookup(
        members_df.select("patient_id", "cluster"), persons_df, ["cluster"], salted=True
    ).drop("cluster")
