"""DuckDB SQL equivalents of the ``prediction`` plans that require no training."""

from cohortloom.plans.inputs_sql import MIXED_FEATURES_CTES

HOLDOUT_RISK_SCORES = f"""WITH {MIXED_FEATURES_CTES},
asked AS (
    SELECT patient_id, unnest((SELECT list(DISTINCT model_id) FROM model_weights)) AS model_id
    FROM (SELECT DISTINCT patient_id FROM holdout_events)
),
answers AS (
    SELECT patient_id, count(idx)::INT AS feature_count,
        1 / (1 + exp(-coalesce(sum(weight * feature_value), 0))) AS risk
    FROM asked LEFT JOIN holdout USING (patient_id) LEFT JOIN model_weights USING (model_id, idx)
    GROUP BY patient_id, model_id
)
SELECT patient_id, feature_count, avg(risk) AS probability, (avg(risk) > 0.5)::INT AS predicted
FROM answers GROUP BY patient_id, feature_count"""
