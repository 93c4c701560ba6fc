"""DuckDB reference queries for ``features``."""

from cohortloom.plans.inputs_sql import (
    COUNT_FEATURES_CTES,
    MIXED_FEATURES_CTES,
    TIMELINE_CTES,
)

_LAB_MEANS_CTES = f"""{TIMELINE_CTES},
means AS (SELECT patient_id, event_id, avg(value) AS mean_value FROM kept WHERE event_id LIKE 'LAB%' GROUP BY ALL)"""

EVENT_COUNT_FEATURES = f"WITH {COUNT_FEATURES_CTES} SELECT patient_id, event_id, event_count AS feature_value FROM counts"
FEATURE_DICTIONARY = (
    f"WITH {COUNT_FEATURES_CTES} SELECT DISTINCT event_id, idx FROM normalized"
)
NORMALIZED_COUNT_FEATURES = f"WITH {COUNT_FEATURES_CTES} SELECT patient_id, idx, event_count, feature_value FROM normalized"
HOLDOUT_FEATURES_TRAIN_SCALED = f"WITH {MIXED_FEATURES_CTES} SELECT * FROM holdout"

EVENT_VALUE_AGGREGATES = f"""WITH {TIMELINE_CTES}
SELECT patient_id, idx, event_id, count(*) AS value_count, sum(value) AS value_sum, avg(value) AS value_mean,
    min(value) AS value_min, max(value) AS value_max
FROM kept JOIN event_feature_map USING (event_id) GROUP BY ALL"""

MAPPED_FEATURES = f"""WITH {MIXED_FEATURES_CTES}
SELECT patient_id, label, list(idx ORDER BY idx) AS indices, list(feature_value ORDER BY idx) AS feature_values
FROM mapped GROUP BY ALL"""

CODE_PREVALENCE_BY_COHORT = f"""WITH {TIMELINE_CTES},
shares AS (
    SELECT event_id,
        count(DISTINCT patient_id) FILTER (label = 1) AS dead_patients,
        count(DISTINCT patient_id) FILTER (label = 0) AS alive_patients,
        dead_patients / (SELECT nullif(count(DISTINCT patient_id), 0) FROM kept WHERE label = 1) AS dead_share,
        alive_patients / (SELECT nullif(count(DISTINCT patient_id), 0) FROM kept WHERE label = 0) AS alive_share
    FROM kept GROUP BY event_id
)
SELECT *, dead_share / nullif(alive_share, 0) AS prevalence_ratio FROM shares"""

LAB_MEAN_IMPUTATION = f"""WITH {_LAB_MEANS_CTES},
common AS (SELECT event_id, avg(mean_value) AS typical FROM means GROUP BY event_id HAVING count(*) > 10),
wanted AS (
    SELECT patient_id, unnest((SELECT list(event_id) FROM common)) AS event_id
    FROM (SELECT DISTINCT patient_id FROM kept)
)
SELECT patient_id, event_id, coalesce(mean_value, typical) AS feature_value, mean_value IS NULL AS imputed
FROM wanted JOIN common USING (event_id) FULL JOIN means USING (patient_id, event_id)"""

LAB_MINMAX_FEATURES = f"""WITH {_LAB_MEANS_CTES},
ranges AS (SELECT event_id, min(mean_value) AS low, max(mean_value) AS high FROM means GROUP BY event_id)
SELECT patient_id, event_id, mean_value, if(high - low < 1e-9, 0, (mean_value - low) / (high - low)) AS feature_value
FROM means JOIN ranges USING (event_id)"""
