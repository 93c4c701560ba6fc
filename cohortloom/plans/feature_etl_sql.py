"""DuckDB reference queries that reproduce the ``feature_etl`` job results from the extract tables."""

from cohortloom.plans.inputs_sql import COUNT_FEATURES_CTES, MIXED_FEATURES_CTES, draw

MAPPED_SAMPLES = f"""WITH {MIXED_FEATURES_CTES}
SELECT patient_id, label, count(*)::INT AS feature_count,
    label || ' ' || string_agg(printf('%d:%.3f', idx, feature_value), ' ' ORDER BY idx) AS line
FROM mapped GROUP BY patient_id, label"""

COUNT_SAMPLES = f"""WITH {COUNT_FEATURES_CTES}
SELECT patient_id, label, label || ' ' || string_agg(printf('%d:%.6f', idx, feature_value), ' ' ORDER BY idx) AS line,
    if({draw("split", "patient_id")} < 0.2, 'testing', 'training') AS subset
FROM normalized GROUP BY patient_id, label"""

HOLDOUT_FEATURES = """
WITH sums AS (
    SELECT patient_id, idx, sum(value) AS total, max(total) OVER (PARTITION BY idx) AS largest
    FROM holdout_events JOIN event_feature_map USING (event_id) WHERE isfinite(value) GROUP BY patient_id, idx
)
SELECT patient_id, idx, total / largest AS feature_value FROM sums WHERE largest <> 0"""
