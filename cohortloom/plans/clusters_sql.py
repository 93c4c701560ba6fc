"""DuckDB reference queries for the ``clusters`` plans that require no model fitting."""

from cohortloom.plans.inputs_sql import RECORDS_CTES

_DENSE_CTES = f"""{RECORDS_CTES},
every_cell AS (
    SELECT member_id, unnest((SELECT list(DISTINCT feature) FROM allowed)) AS feature
    FROM (SELECT DISTINCT member_id FROM allowed)
),
dense AS (
    SELECT member_id, feature, feature_value IS NOT NULL AS present, coalesce(feature_value, 0) AS raw_value,
        max(raw_value) OVER same_feature - min(raw_value) OVER same_feature > 1e-9 AS varies,
        (raw_value - avg(raw_value) OVER same_feature) / stddev_samp(raw_value) OVER same_feature AS score
    FROM every_cell LEFT JOIN allowed USING (member_id, feature) WINDOW same_feature AS (PARTITION BY feature)
)"""

STANDARDIZED_FEATURES = f"""WITH {_DENSE_CTES}
SELECT member_id, feature, raw_value, if(varies, score, 0) AS scaled_value FROM dense"""

FEATURE_CORRELATIONS = f"""WITH {_DENSE_CTES}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) FILTER (a.present AND b.present) AS both_members,
    corr(a.raw_value, b.raw_value) FILTER (a.varies AND b.varies) AS correlation
FROM dense AS a JOIN dense AS b USING (member_id) WHERE a.feature < b.feature GROUP BY a.feature, b.feature"""
