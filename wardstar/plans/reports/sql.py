"""DuckDB SQL equivalents of the reports."""

from wardstar.functions.sql import (
    ABNORMAL_COUNT,
    ABNORMAL_PCT,
    TOTAL_BILLING,
    DENORMALIZED_FACTS,
)


def _ranking(name_column: str) -> str:
    return f"""(
    SELECT (row_number() OVER (ORDER BY sum(billing_amount) DESC, {name_column}))::INT AS place, {name_column},
           count(*) AS admissions, {TOTAL_BILLING} AS total
    FROM {DENORMALIZED_FACTS} WHERE {name_column} IS NOT NULL GROUP BY {name_column})"""


def _share_pct(numerator: str, denominator: str) -> str:
    return f"100 * ({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"


KPIS = f"""
SELECT count(*) AS total_records, {TOTAL_BILLING} AS total_billing,
       100 * (SELECT {ABNORMAL_COUNT} FROM fact_admission) / nullif(count(*), 0) AS abnormal_rate,
       avg(stay_days) AS avg_stay
FROM {DENORMALIZED_FACTS} WHERE stay_days IS NOT NULL
"""

TOP_HOSPITALS = f"SELECT place, hospital_name, total FROM {_ranking('hospital_name')} WHERE place <= 5"
TOP_MEDICATIONS = f"SELECT place, medication_name, total FROM {_ranking('medication_name')} WHERE place <= 10"
TOP_DOCTORS = f"SELECT place, doctor_name, admissions AS cases, total FROM {_ranking('doctor_name')} WHERE place <= 10"
TOP_PATIENTS = f"SELECT * FROM {_ranking('patient_name')} WHERE place <= 10"

INSURER_SHARES = f"""
SELECT provider_name, total, {_share_pct("total", "sum(total) OVER ()")} AS share_pct, place
FROM {_ranking("provider_name")}
"""

EXECUTIVE_SUMMARY = f"""
WITH figures AS ({KPIS})
SELECT place, hospital_name, total AS hospital_total, (SELECT total_records FROM figures) AS total_records,
       (SELECT round(total_billing * 0.000001, 2)::DECIMAL(18, 2) FROM figures) AS billing_millions,
       (SELECT abnormal_rate::VARCHAR::DECIMAL(18, 1) FROM figures) AS abnormal_pct,
       (SELECT avg_stay::VARCHAR::DECIMAL(18, 1) FROM figures) AS avg_stay_days
FROM ({TOP_HOSPITALS})
"""

ADMISSIONS_BY_MONTH = f"""
SELECT cal_year, cal_month, printf('%04d-%02d', cal_year, cal_month) AS year_month, count(*) AS admissions
FROM {DENORMALIZED_FACTS} WHERE cal_year IS NOT NULL GROUP BY cal_year, cal_month
"""

MONTHLY_EXTREMES = f"""
SELECT count(*) AS months, avg(admissions) AS mean_admissions, min(admissions) AS min_admissions,
       max(admissions) AS max_admissions, first(year_month ORDER BY admissions, year_month) AS quietest_month,
       first(year_month ORDER BY admissions DESC, year_month) AS busiest_month
FROM ({ADMISSIONS_BY_MONTH})
"""

SEASONALITY = f"""
SELECT cal_month, count(*) AS years, avg(admissions) AS mean_admissions, avg(admissions / usual) AS seasonal_index,
       count(*) FILTER (admissions = peak) AS peak_years
FROM (
    SELECT *, avg(admissions) OVER same_year AS usual, max(admissions) OVER same_year AS peak
    FROM ({ADMISSIONS_BY_MONTH}) WINDOW same_year AS (PARTITION BY cal_year)
)
GROUP BY cal_month
"""

CALENDAR_ROLLUP = f"""
SELECT CASE WHEN cal_year IS NULL THEN 'total' WHEN cal_quarter IS NULL THEN 'year'
            WHEN cal_month IS NULL THEN 'quarter' ELSE 'month' END AS grain,
       cal_year, cal_quarter, cal_month, count(*) AS admissions, count(DISTINCT patient_id) AS patients,
       {TOTAL_BILLING} AS total_billing
FROM {DENORMALIZED_FACTS} WHERE date_of_admission IS NOT NULL
GROUP BY ROLLUP (cal_year, cal_quarter, cal_month) HAVING count(*) > 0
"""

INSURER_QUARTERS = f"""
WITH totals AS (
    SELECT provider_name, cal_year, cal_quarter, {TOTAL_BILLING} AS total
    FROM {DENORMALIZED_FACTS} WHERE provider_name IS NOT NULL AND cal_year IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, (sum(total) OVER year_so_far)::DECIMAL(22, 2) AS year_to_date,
           {_share_pct("total", "sum(total) OVER (PARTITION BY cal_year, cal_quarter)")} AS share_pct
    FROM totals WINDOW year_so_far AS (PARTITION BY provider_name, cal_year ORDER BY cal_quarter)
)
SELECT s.*, p.share_pct AS prior_share_pct
FROM shares s LEFT JOIN shares p
  ON p.provider_name = s.provider_name AND p.cal_quarter = s.cal_quarter AND p.cal_year = s.cal_year - 1
"""

AGE_AND_GENDER_GROUPS = f"""
SELECT (floor(age / 10) * 10)::INT AS age_from, gender, count(*) AS admissions, {TOTAL_BILLING} AS total
FROM {DENORMALIZED_FACTS} WHERE patient_name IS NOT NULL GROUP BY ALL
"""

VALUE_DECILES = f"""
SELECT *, {_share_pct("sum(total) OVER (ORDER BY decile)", "sum(total) OVER ()")} AS cumulative_pct
FROM (
    SELECT decile, count(*) AS patient_names, count(*) FILTER (admissions > 1) AS repeat_names,
           sum(admissions)::BIGINT AS admissions, sum(total)::DECIMAL(22, 2) AS total
    FROM (SELECT *, (10 * (place - 1) // count(*) OVER () + 1)::INT AS decile FROM {_ranking("patient_name")})
    GROUP BY decile
)
"""

STAYS_BY_CONDITION = f"""
SELECT condition_name, admission_type, count(*) AS admissions, {ABNORMAL_PCT} AS abnormal_pct,
       avg(stay_days) AS avg_stay, quantile_cont(stay_days, 0.5) AS median_stay,
       quantile_cont(stay_days, 0.9) AS p90_stay
FROM {DENORMALIZED_FACTS} GROUP BY condition_name, admission_type
"""

BILLING_OUTLIERS = """
SELECT admission_id, condition_id, billing_amount, (q3 + 3 * (q3 - q1)) / 100 AS upper_fence
FROM (
    SELECT *, quantile_cont(cents, 0.25) OVER same AS q1, quantile_cont(cents, 0.75) OVER same AS q3
    FROM (SELECT *, (billing_amount * 100)::BIGINT AS cents FROM fact_admission)
    WINDOW same AS (PARTITION BY condition_id)
)
WHERE cents > q3 + 3 * (q3 - q1)
"""

MEDICATION_MIX = f"""
SELECT *, 100 * admissions / sum(admissions) OVER same_condition AS share_pct,
       admissions / sum(admissions) OVER same_condition
           / (sum(admissions) OVER (PARTITION BY medication_name) / sum(admissions) OVER ()) AS lift
FROM (
    SELECT condition_name, medication_name, count(*) AS admissions, {TOTAL_BILLING} AS total
    FROM {DENORMALIZED_FACTS} WHERE condition_name IS NOT NULL AND medication_name IS NOT NULL GROUP BY ALL
)
WINDOW same_condition AS (PARTITION BY condition_name)
"""

HOSPITAL_SCORECARD = f"""
SELECT hospital_name, count(*) AS admissions, count(DISTINCT patient_id) AS patients,
       count(DISTINCT doctor_id) AS doctors, {TOTAL_BILLING} AS total_billing,
       median(billing_amount::DOUBLE) AS median_billing, {ABNORMAL_PCT} AS abnormal_pct, avg(stay_days) AS avg_stay,
       (rank() OVER (ORDER BY sum(billing_amount) DESC))::INT AS billing_rank
FROM {DENORMALIZED_FACTS} WHERE hospital_name IS NOT NULL GROUP BY hospital_name
"""

TOP_DOCTORS_BY_HOSPITAL = f"""
SELECT hospital_name, (row_number() OVER (PARTITION BY hospital_name ORDER BY total DESC, doctor_name))::INT AS place,
       doctor_name, cases, total, {_share_pct("total", "sum(total) OVER (PARTITION BY hospital_name)")} AS share_pct
FROM (
    SELECT hospital_name, doctor_name, count(*) AS cases, {TOTAL_BILLING} AS total
    FROM {DENORMALIZED_FACTS} WHERE hospital_name IS NOT NULL AND doctor_name IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
"""

REQUESTED_REPORTS = f"""
SELECT 'q1_seasonality' AS report, (row_number() OVER (ORDER BY year_month))::INT AS place, 'ok' AS status,
       year_month AS label, admissions AS cases, NULL::DECIMAL(22, 2) AS total
FROM ({ADMISSIONS_BY_MONTH})
UNION ALL SELECT 'q2_meds', place, 'ok', medication_name, NULL, total FROM ({TOP_MEDICATIONS})
UNION ALL SELECT 'q5_insurance', place, 'ok', provider_name, NULL, total FROM ({INSURER_SHARES})
UNION ALL SELECT 'q_doctors', place, 'ok', doctor_name, cases, total FROM ({TOP_DOCTORS})
UNION ALL SELECT 'q_unknown', 0, 'unsupported', NULL, NULL, NULL WHERE EXISTS (FROM fact_admission)
UNION ALL SELECT unnest(['q1_seasonality', 'q2_meds', 'q5_insurance', 'q_doctors', 'q_unknown']), 0, 'no_data',
                 NULL, NULL, NULL WHERE NOT EXISTS (FROM fact_admission)
"""

DASHBOARD_ENTRIES = f"""
SELECT 'q1' AS question, year_month AS label, NULL::VARCHAR AS gender, admissions, NULL::DOUBLE AS measure
FROM ({ADMISSIONS_BY_MONTH})
UNION ALL SELECT 'q2', patient_name, NULL, admissions, total FROM ({TOP_PATIENTS})
UNION ALL SELECT 'q3', 'all', NULL, count(stay_days), avg(stay_days) FROM {DENORMALIZED_FACTS}
UNION ALL SELECT 'q4', 'all', NULL, count(*), {ABNORMAL_PCT} FROM fact_admission
UNION ALL SELECT 'q5', age_from::VARCHAR, gender, admissions, total FROM ({AGE_AND_GENDER_GROUPS})
"""

EXACT_PATIENTS_PER_HOSPITAL = f"""
SELECT hospital_id, cal_year, count(*) AS admissions, count(DISTINCT patient_id) AS patients
FROM {DENORMALIZED_FACTS} WHERE patient_id IS NOT NULL AND hospital_id IS NOT NULL AND date_of_admission IS NOT NULL
GROUP BY ROLLUP (hospital_id, cal_year) HAVING count(*) > 0
"""
