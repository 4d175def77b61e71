"""DuckDB SQL equivalents of the linkage jobs. They compare all pairs, so they only suit small tables."""


def _one_edit_apart(a: str, b: str) -> str:
    """Build a predicate for character edit distance <= 1. DuckDB's byte-based `levenshtein` is only a prefilter."""
    return f"""CASE WHEN abs(length({a}) - length({b})) <= 1 AND levenshtein({a}, {b}) <= 4 THEN list_bool_or([
        left({a}, i) = left({b}, i)
        AND (substr({a}, i + 2) IN (substr({b}, i + 1), substr({b}, i + 2)) OR substr({a}, i + 1) = substr({b}, i + 2))
        FOR i IN range(length({a}) + 1)
    ]) END"""


# Connected components: label each node with its smallest reachable id. `links` must have a self-loop per node.
_CLUSTER_CTES = """
reached (id, other) AS (
    SELECT a, b FROM links UNION SELECT id, b FROM reached JOIN links ON a = other
),
clusters AS (SELECT id, min(other) AS cluster FROM reached GROUP BY id)"""

DOCTOR_CLUSTERS = f"""
WITH RECURSIVE spelt AS (SELECT doctor_id, lower(doctor_name) AS spelling FROM dim_doctor),
links AS (
    SELECT x.doctor_id AS a, y.doctor_id AS b FROM spelt x JOIN spelt y ON {_one_edit_apart("x.spelling", "y.spelling")}
), {_CLUSTER_CTES}
SELECT doctor_id, first_value(doctor_id) OVER by_use AS main_id, first_value(doctor_name) OVER by_use AS main_name,
       count(*) OVER same AS spellings, (sum(facts) OVER same)::BIGINT AS cases
FROM (
    SELECT *, (SELECT count(*) FROM fact_admission f WHERE f.doctor_id = d.doctor_id) AS facts
    FROM dim_doctor d JOIN clusters ON id = doctor_id
)
WINDOW same AS (PARTITION BY cluster), by_use AS (PARTITION BY cluster ORDER BY facts DESC, doctor_id)
"""

PATIENT_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT patient_id AS a, patient_id AS b FROM dim_patient
    UNION
    SELECT x.patient_id, y.patient_id FROM dim_patient x JOIN dim_patient y USING (gender, blood_type)
    WHERE abs(x.age - y.age) <= 1 AND {_one_edit_apart("x.patient_name", "y.patient_name")}
), {_CLUSTER_CTES}
SELECT id AS patient_id, cluster AS person_id, count(*) OVER same AS person_rows,
       coalesce(sum(billing) OVER same, 0)::DECIMAL(22, 2) AS person_billing
FROM (SELECT *, (SELECT sum(billing_amount) FROM fact_admission WHERE patient_id = id) AS billing FROM clusters)
WINDOW same AS (PARTITION BY cluster)
"""
