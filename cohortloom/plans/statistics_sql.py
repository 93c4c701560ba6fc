"""DuckDB SQL equivalents of the ``statistics`` plans."""

from cohortloom.plans.inputs_sql import COHORT_EVENTS_CTE

_STATISTICS_CTES = f"""{COHORT_EVENTS_CTE},
utilization AS (
    SELECT patient_id, cohort, count(*) AS event_count, count(DISTINCT event_date) AS encounter_count,
        min(event_date) AS first_date, max(event_date) AS last_date, (last_date - first_date)::INT AS record_length
    FROM cohort_events GROUP BY patient_id, cohort
),
summary AS (
    SELECT cohort, metric, count(*) AS patients, min(amount) AS min_value, max(amount) AS max_value,
        avg(amount) AS avg_value
    FROM (UNPIVOT utilization ON event_count, encounter_count, record_length INTO NAME metric VALUE amount)
    GROUP BY cohort, metric
),
commonest AS (
    SELECT cohort, regexp_extract(event_id, '^(DIAG|DRUG|LAB)') AS kind,
        row_number() OVER (PARTITION BY cohort, kind ORDER BY count(*) DESC, event_id)::INT AS position,
        event_id, count(*) AS event_count
    FROM cohort_events WHERE kind <> '' GROUP BY cohort, event_id QUALIFY position <= 5
)"""

PATIENT_UTILIZATION = f"WITH {_STATISTICS_CTES} SELECT * FROM utilization"
COHORT_STATISTICS = f"WITH {_STATISTICS_CTES} SELECT * FROM summary"
EVENT_COUNT_METRICS = f"{COHORT_STATISTICS} WHERE metric = 'event_count'"
ENCOUNTER_COUNT_METRICS = f"{COHORT_STATISTICS} WHERE metric = 'encounter_count'"
RECORD_LENGTH_METRICS = f"{COHORT_STATISTICS} WHERE metric = 'record_length'"
COMMONEST_CODES = f"WITH {_STATISTICS_CTES} SELECT * FROM commonest"
COHORT_EVENT_SPLIT = f"WITH {COHORT_EVENTS_CTE} SELECT cohort, patient_id, event_id, event_date FROM cohort_events"

STATISTICS_REPORT = f"""WITH {_STATISTICS_CTES}
SELECT cohort, metric AS section, unnest([1, 2, 3]) AS position, unnest(['avg', 'min', 'max']) AS item,
    unnest([avg_value, min_value, max_value]) AS amount
FROM summary
UNION ALL
SELECT * FROM commonest"""
