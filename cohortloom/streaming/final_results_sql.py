"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from cohortloom.plans.inputs_sql import (
    CONFUSION_COUNTS,
    COUNT_FEATURES_CTES,
    FEED_LINES_CTES,
    SCORES_CTES,
)
from cohortloom.plans.phenotypes_sql import DIABETES_PHENOTYPE

PHENOTYPE_LABELS = DIABETES_PHENOTYPE

ENSEMBLE_ALERTS = f"""WITH {SCORES_CTES}
SELECT line_no, make_timestamp(epoch_us(observed_at)) AS observed_at, avg(probability) AS probability
FROM scores GROUP BY ALL HAVING avg(probability) > 0.5"""

DAILY_MODEL_QUALITY = f"""WITH {SCORES_CTES}
SELECT model_id, make_timestamp(epoch_us(observed_at))::DATE AS day, {CONFUSION_COUNTS},
    avg((predicted = label)::INT) AS accuracy
FROM scores WHERE observed_at IS NOT NULL GROUP BY ALL"""

FEED_PATIENT_SUMMARY = f"""WITH {FEED_LINES_CTES}
SELECT patient_id, if(patient_id IN (SELECT patient_id FROM mortality), 'dead', 'alive') AS cohort,
    count(*) AS event_count, count(DISTINCT event_date) AS encounter_count, max(event_date) AS last_date,
    (max(event_date) - min(event_date))::INT AS record_length
FROM feed_lines WHERE status = 'valid' GROUP BY patient_id"""

WINDOW_FEATURES = f"""WITH {COUNT_FEATURES_CTES}
SELECT patient_id, event_id, index_date, event_count AS feature_value FROM counts"""
