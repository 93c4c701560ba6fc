"""DuckDB SQL equivalents of the ``windows`` plans."""

from cohortloom.plans.inputs_sql import TIMELINE_CTES

INDEX_DATES = f"WITH {TIMELINE_CTES} SELECT * FROM patients"
DAYS_TO_INDEX = f"WITH {TIMELINE_CTES} SELECT patient_id, event_id, value, label, time_difference FROM timed"

OBSERVATION_WINDOW_EVENTS = f"""WITH {TIMELINE_CTES}
SELECT patient_id, event_id, event_date, value FROM timed WHERE time_difference BETWEEN 0 AND 2000"""

EVENT_ATTRITION = f"""WITH {TIMELINE_CTES}
SELECT if(label = 1, 'dead', 'alive') AS cohort,
    CASE WHEN time_difference IS NULL THEN 'no_date'
        WHEN time_difference < 0 THEN 'after_index'
        WHEN time_difference > 2000 THEN 'before_window'
        WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value'
        WHEN event_id IN (SELECT event_id FROM event_feature_map) THEN 'kept'
        ELSE 'unmapped' END AS outcome,
    count(*) AS event_count, count(DISTINCT patient_id) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
FROM timed GROUP BY cohort, outcome"""

WINDOW_SENSITIVITY = f"""WITH {TIMELINE_CTES},
settings AS (
    SELECT *, unnest([0, 1]) AS label
    FROM (SELECT *, unnest([365, 1000, 2000]) AS observation_days FROM unnest([30, 90, 180]) AS gaps(prediction_days))
)
SELECT prediction_days, observation_days, if(settings.label = 1, 'dead', 'alive') AS cohort,
    count(patient_id) AS event_count, count(DISTINCT patient_id) AS patients, count(DISTINCT event_id) AS codes,
    count(DISTINCT patient_id || ' ' || event_id) AS features
FROM settings LEFT JOIN (SELECT * FROM timed WHERE event_id IS NOT NULL AND isfinite(value)) AS usable
    ON usable.label = settings.label
    AND time_difference - usable.label * (prediction_days - 30) BETWEEN 0 AND observation_days
GROUP BY ALL"""
