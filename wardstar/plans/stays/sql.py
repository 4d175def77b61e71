"""DuckDB SQL equivalents of the stay analyses. They use self-joins and per-day rows, so suit small tables only."""

from wardstar.functions.sql import DENORMALIZED_FACTS

DAILY_CENSUS = f"""
SELECT hospital_name, date_of_admission + day_no::INT AS census_date, count(*) FILTER (day_no = 0) AS admitted,
       count(*) FILTER (day_no = stay_days) AS discharged, count(*) FILTER (day_no < stay_days) AS occupied
FROM (
    SELECT *, unnest(range(stay_days + 1)) AS day_no
    FROM {DENORMALIZED_FACTS} WHERE hospital_name IS NOT NULL AND stay_days >= 0
)
GROUP BY ALL
"""

READMISSION_RATES = f"""
WITH known AS (
    SELECT DISTINCT patient_id, hospital_id, hospital_name, date_of_admission, discharge_date
    FROM {DENORMALIZED_FACTS} WHERE patient_id IS NOT NULL AND stay_days >= 0
)
SELECT hospital_name, count(*) AS stays, count(*) FILTER (came_back) AS readmitted,
       100 * count(*) FILTER (came_back) / count(*) AS readmission_pct
FROM (
    SELECT hospital_name, EXISTS (
        FROM known later
        WHERE later.patient_id = s.patient_id AND later.date_of_admission - s.discharge_date BETWEEN 1 AND 30
    ) AS came_back
    FROM known s WHERE hospital_name IS NOT NULL
)
GROUP BY hospital_name
"""

OVERLAPS = f"""
WITH stays AS (FROM {DENORMALIZED_FACTS} WHERE stay_days > 0)
SELECT a.admission_id, a.patient_id, count(*) AS overlap_count
FROM stays a JOIN stays b ON a.patient_id = b.patient_id AND a.admission_id <> b.admission_id
 AND a.date_of_admission < b.discharge_date AND b.date_of_admission < a.discharge_date
GROUP BY ALL
"""

TRANSFER_ROUTES = f"""
SELECT src, dst, count(*) AS weight
FROM (
    SELECT lag(hospital_id) OVER history AS src, hospital_id AS dst,
           date_of_admission - lag(discharge_date) OVER history AS gap
    FROM {DENORMALIZED_FACTS} WHERE patient_id IS NOT NULL AND hospital_name IS NOT NULL AND stay_days >= 0
    WINDOW history AS (PARTITION BY patient_id ORDER BY date_of_admission, discharge_date, admission_id)
)
WHERE src <> dst AND gap IN (0, 1) GROUP BY src, dst
"""
