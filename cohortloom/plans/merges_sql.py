"""DuckDB SQL equivalents of the ``merges`` plans."""

from cohortloom.plans.inputs_sql import (
    FEED_LINES_CTES,
    TIMELINE_CTES,
    build_timeline_ctes,
)

FEATURE_MAP_UPSERT = """
WITH usage AS (
    SELECT event_id, count(*) AS events
    FROM (SELECT event_id FROM patient_events UNION ALL SELECT event_id FROM holdout_events)
    WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT event_id, idx, false AS is_new, coalesce(events, 0) AS event_count
FROM event_feature_map LEFT JOIN usage USING (event_id)
UNION ALL
SELECT event_id, (SELECT coalesce(max(idx), -1) FROM event_feature_map) + row_number() OVER (ORDER BY event_id), true,
    events
FROM usage ANTI JOIN event_feature_map USING (event_id)"""

COUNT_FEATURES_FEED_MERGE = f"""WITH {FEED_LINES_CTES}, {TIMELINE_CTES},
merged AS (
    SELECT patient_id, event_id, event_date, value FROM patient_events
    UNION ALL
    SELECT patient_id, event_id, event_date, value FROM feed_lines WHERE status = 'valid'
), {build_timeline_ctes("merged", "merged_")},
before AS (SELECT patient_id, event_id, count(*) AS events FROM kept GROUP BY ALL),
after AS (SELECT patient_id, event_id, count(*) AS events FROM merged_kept GROUP BY ALL)
SELECT patient_id, event_id, coalesce(before.events, 0) AS old_count, coalesce(after.events, 0) AS new_count,
    CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete'
        WHEN old_count = new_count THEN 'keep' ELSE 'update' END AS action
FROM before FULL JOIN after USING (patient_id, event_id)"""

DEATH_NOTICE_MERGE = f"""WITH {TIMELINE_CTES},
recorded AS (
    SELECT patient_id, max(event_date) AS old_index_date, count(*) FILTER (time_difference BETWEEN 0 AND 2000) AS events
    FROM timed GROUP BY patient_id
)
SELECT patient_id, CASE WHEN label = 0 THEN 'keep' WHEN events IS NULL THEN 'insert' ELSE 'update' END AS action, label,
    old_index_date, index_date, coalesce(events, 0) AS window_events
FROM patients LEFT JOIN recorded USING (patient_id)"""
