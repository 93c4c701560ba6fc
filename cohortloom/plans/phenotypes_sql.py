"""DuckDB SQL equivalents of the ``phenotypes`` plans."""

from cohortloom.plans.inputs_sql import RECORDS_CTES

_RULES_CTES = f"""{RECORDS_CTES},
listed AS (SELECT * FROM records JOIN entries USING (name) WHERE ends_with(list_name, '_' || kind)),
results AS (
    SELECT *, value >= CASE WHEN name IN ('hba1c', 'hemoglobin a1c') THEN 6
        WHEN name IN ('glucose', 'glucose, serum', 'fasting blood glucose', 'fasting blood') THEN 110 END AS abnormal
    FROM records WHERE kind = 'lab'
),
members AS (SELECT DISTINCT member_id FROM records WHERE kind = 'dx'),
no_t1_dx AS (FROM members EXCEPT SELECT member_id FROM listed WHERE list_name = 't1_dx'),
candidates AS (FROM no_t1_dx INTERSECT SELECT member_id FROM listed WHERE list_name = 't2_dx'),
paths AS (
    SELECT member_id,
        count(*) FILTER (list_name = 't1_med') AS t1_orders, count(*) FILTER (list_name = 't2_med') AS t2_orders,
        min(recorded_at) FILTER (list_name = 't1_med') AS first_t1,
        min(recorded_at) FILTER (list_name = 't2_med') AS first_t2,
        CASE WHEN t1_orders = 0 THEN 'no_t1_med' WHEN t2_orders = 0 THEN 'no_t2_med'
            WHEN first_t2 < first_t1 THEN 't2_first' ELSE 'excluded' END AS path,
        path <> 'excluded' AS is_case
    FROM candidates LEFT JOIN listed USING (member_id) GROUP BY member_id
),
glucose AS (SELECT * FROM results SEMI JOIN members USING (member_id) WHERE contains(name, 'glucose')),
normal_glucose AS (SELECT DISTINCT member_id FROM glucose WHERE abnormal IS NOT TRUE),
controls AS (
    FROM normal_glucose EXCEPT SELECT member_id FROM listed WHERE list_name IN ('related_dx', 't1_dx', 't2_dx')
),
classes AS (
    SELECT member_id, CASE WHEN member_id IN (SELECT member_id FROM paths WHERE is_case) THEN 1
        WHEN member_id IN (FROM controls) THEN 2 ELSE 3 END AS label
    FROM members
)"""

_GROUPS_CTES = f"""{_RULES_CTES},
grouped AS (
    SELECT member_id, label, first(name ORDER BY records DESC, name) AS cluster
    FROM features JOIN classes USING (member_id) WHERE kind = 'dx' GROUP BY member_id, label
)"""

DIABETES_PHENOTYPE = f"WITH {_RULES_CTES} SELECT * FROM classes"
DIABETES_CASE_PATHS = f"WITH {_RULES_CTES} SELECT * FROM paths"

STRICT_CONTROLS = f"""WITH {_RULES_CTES}
SELECT member_id, count(*) AS glucose_results FROM glucose SEMI JOIN controls USING (member_id)
WHERE member_id NOT IN (SELECT member_id FROM results WHERE abnormal) GROUP BY member_id"""

PHENOTYPE_FUNNEL = f"""WITH {_RULES_CTES}
SELECT 'all' AS step, count(*) AS members FROM members
UNION ALL SELECT 'no_t1_dx', count(*) FROM no_t1_dx
UNION ALL SELECT 't2_dx', count(*) FROM candidates
UNION ALL SELECT 'case_no_t1_med', count(*) FROM paths WHERE path = 'no_t1_med'
UNION ALL SELECT 'case_no_t2_med', count(*) FROM paths WHERE path = 'no_t2_med'
UNION ALL SELECT 'both_meds', count(*) FROM paths WHERE t1_orders > 0 AND t2_orders > 0
UNION ALL SELECT 'case_t2_first', count(*) FROM paths WHERE path = 't2_first'
UNION ALL SELECT 'glucose_tested', count(DISTINCT member_id) FROM glucose
UNION ALL SELECT 'normal_glucose', count(*) FROM normal_glucose
UNION ALL SELECT 'control', count(*) FROM controls
UNION ALL SELECT 'other', count(*) FROM classes WHERE label = 3"""

ABNORMAL_LAB_SUMMARY = f"""WITH {_RULES_CTES}
SELECT member_id, name AS test_name, count(*) AS results, count(*) FILTER (abnormal) AS abnormal_results,
    max(value) AS max_value, min(recorded_at) FILTER (abnormal) AS first_abnormal
FROM results WHERE abnormal IS NOT NULL GROUP BY member_id, name"""

PHENOTYPE_FEATURE_PROFILE = f"""WITH {_RULES_CTES},
sizes AS (SELECT label, count(*) AS size FROM classes GROUP BY label)
SELECT label, feature, count(*) AS members, count(*) / size AS share, avg(feature_value) AS mean_value
FROM features JOIN classes USING (member_id) JOIN sizes USING (label) GROUP BY label, feature, size"""

GROUPING_PURITY = f"""WITH {_GROUPS_CTES},
cells AS (SELECT cluster, label, count(*) AS size FROM grouped GROUP BY ALL),
clusters AS (SELECT sum(size) AS size, max(size) AS largest FROM cells GROUP BY cluster)
SELECT coalesce(sum(size), 0)::BIGINT AS members, count(*) AS clusters, coalesce(sum(largest), 0)::BIGINT AS matched,
    sum(largest) / sum(size) AS purity,
    (SELECT max(size) FROM (SELECT count(*) AS size FROM grouped GROUP BY label)) / sum(size) AS baseline
FROM clusters"""

GROUPING_CONTINGENCY = f"""WITH {_GROUPS_CTES},
cells AS (
    SELECT cluster, unnest((SELECT list(DISTINCT label) FROM grouped)) AS label
    FROM (SELECT DISTINCT cluster FROM grouped)
)
SELECT cluster, label, count(member_id) AS members,
    count(member_id) / sum(count(member_id)) OVER (PARTITION BY cluster) AS share
FROM cells LEFT JOIN grouped USING (cluster, label) GROUP BY cluster, label"""
