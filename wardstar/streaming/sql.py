"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from wardstar.functions import sql
from wardstar.functions.sql import (
    ABNORMAL_COUNT,
    ABNORMAL_PCT,
    AMOUNT,
    ANY_UNPARSEABLE_DATE,
    VIOLATES_ANY_RULE,
    CENTS,
    FIELD_LIST,
    RAW_WITH_CLEAN_NAMES,
    TOTAL_BILLING,
    DENORMALIZED_FACTS,
)
from wardstar.plans.cleaning.sql import cleaned
from wardstar.plans.uploads.sql import PARSING_CTES

DISTINCT_ADMISSIONS = f"SELECT DISTINCT {FIELD_LIST} FROM {RAW_WITH_CLEAN_NAMES}"

# New patients may be assigned any unused ID, so their `patient_id` is null here.
PATIENT_REGISTER = f"""
SELECT r.*, min(patient_id) IS NULL AS is_new, min(patient_id) AS patient_id
FROM (
    SELECT patient_name, age, gender, blood_type, count(*) AS records,
           last(batch_id ORDER BY received_at, row_no) AS last_batch_id
    FROM {RAW_WITH_CLEAN_NAMES} WHERE patient_name IS NOT NULL GROUP BY ALL
) r
LEFT JOIN dim_patient p ON p.patient_name = r.patient_name
 AND (p.age, p.gender, p.blood_type) IS NOT DISTINCT FROM (r.age, r.gender, r.blood_type)
GROUP BY ALL
"""

MONTHLY_ADMISSIONS = f"""
SELECT strftime(admitted, '%Y-%m') AS year_month, count(*) AS admissions,
       count(*) FILTER (received_at::DATE - admitted > 90) AS late_admissions
FROM (SELECT received_at, {sql.iso_date("date_of_admission")} AS admitted FROM admissions_raw)
WHERE admitted IS NOT NULL GROUP BY ALL
"""

DAILY_QUALITY = f"""
SELECT received_at::DATE AS received_day, count(*) AS records,
       count(*) FILTER (billing_amount < 0) AS negative_amounts,
       count(*) FILTER (patient_name IS NULL OR {AMOUNT} IS NULL) AS missing_required,
       count(*) FILTER (hospital LIKE '%,%') AS comma_hospitals,
       count(*) FILTER ({ANY_UNPARSEABLE_DATE}) AS unreadable_dates, 20 * negative_amounts > records AS alert
FROM admissions_raw GROUP BY received_day
"""

HOSPITAL_FIGURES = f"""
SELECT hospital_name, count(*) AS total_records, {TOTAL_BILLING} AS total_billing, {ABNORMAL_PCT} AS abnormal_pct,
       avg(stay_days) AS avg_stay
FROM {DENORMALIZED_FACTS} WHERE stay_days IS NOT NULL GROUP BY hospital_name
"""

# CTEs for each upload's status and the rows of loaded uploads. `step` numbers loaded uploads in arrival order.
_LOADING_STEPS = f"""{PARSING_CTES},
cleaned AS (FROM {cleaned("parsed", "record_no", "upload_id, malformed, extras")}),
outcomes AS (
    SELECT upload_id, received_at,
           CASE WHEN status <> 'accepted' THEN status
                WHEN upload_id IN (SELECT upload_id FROM cleaned WHERE malformed OR bad_date OR {VIOLATES_ANY_RULE})
                THEN 'failed' ELSE 'loaded' END AS status
    FROM verdicts
),
steps AS (
    SELECT upload_id, row_number() OVER (ORDER BY received_at, upload_id) AS step FROM outcomes WHERE status = 'loaded'
),
added AS (SELECT * REPLACE ({CENTS} AS billing_amount) FROM cleaned JOIN steps USING (upload_id))"""

UPLOAD_REPORTS = f"""
WITH {_LOADING_STEPS},
days AS (
    SELECT date_id, arg_min(full_date, step) AS full_date, min(step) AS step
    FROM (
        SELECT date_id, full_date, 0 AS step FROM dim_date
        UNION ALL
        SELECT {sql.date_id("day")}, day, step FROM added, unnest([date_of_admission, discharge_date]) AS both_days(day)
    )
    GROUP BY date_id
),
facts AS (
    SELECT f.*, d.full_date - a.full_date AS stay_days,
           CASE WHEN stay_days IS NOT NULL THEN greatest(a.step, d.step) END AS dated_since
    FROM (
        SELECT 0 AS step, admission_date_id, discharge_date_id, test_results, billing_amount FROM fact_admission
        UNION ALL
        SELECT step, {sql.date_id("date_of_admission")}, {sql.date_id("discharge_date")}, test_results, billing_amount
        FROM added
    ) f
    LEFT JOIN days a ON a.date_id = admission_date_id LEFT JOIN days d ON d.date_id = discharge_date_id
),
figures AS (
    SELECT upload_id, count(*) FILTER (f.step = s.step) AS own,
           count(*) FILTER (dated_since <= s.step) AS total_records,
           (sum(billing_amount) FILTER (dated_since <= s.step))::DECIMAL(22, 2) AS total_billing,
           100 * {ABNORMAL_COUNT} / nullif(total_records, 0) AS abnormal_rate,
           avg(stay_days) FILTER (dated_since <= s.step) AS avg_stay
    FROM steps s LEFT JOIN facts f ON f.step <= s.step GROUP BY upload_id
)
SELECT upload_id, status, coalesce(own, 0) AS rows_loaded, total_records, total_billing, abnormal_rate, avg_stay
FROM outcomes LEFT JOIN figures USING (upload_id)
"""

TOP_HOSPITALS_AFTER_EACH_UPLOAD = f"""
WITH {_LOADING_STEPS},
bills AS (
    SELECT 0 AS step, hospital_name, billing_amount FROM fact_admission JOIN dim_hospital USING (hospital_id)
    UNION ALL SELECT step, hospital, billing_amount FROM added WHERE hospital IS NOT NULL
)
SELECT upload_id, (row_number() OVER (PARTITION BY upload_id ORDER BY total DESC, hospital_name))::INT AS place,
       hospital_name, total
FROM (
    SELECT upload_id, hospital_name, {TOTAL_BILLING} AS total FROM steps s JOIN bills b ON b.step <= s.step GROUP BY ALL
)
QUALIFY place <= 5
"""
