"""DuckDB reference queries for ``feeds``."""

from cohortloom.plans.inputs_sql import FEED_LINES_CTES, number

EVENT_FEED_AUDIT = f"""WITH {FEED_LINES_CTES}
SELECT delivery_id, status, count(*) AS line_count, sum(copies - 1)::BIGINT AS redelivered,
    min(line_no) AS first_line_no
FROM feed_lines GROUP BY ALL"""

EVENT_FEED_LENIENT_SCAN = f"""WITH {FEED_LINES_CTES}
SELECT line_no, status = 'fields' AS malformed, patient_id, event_id, event_description, event_date, value
FROM feed_lines WHERE status NOT IN ('blank', 'header')"""

INGESTED_EVENTS = f"""WITH {FEED_LINES_CTES}
SELECT line_no, patient_id, event_id, event_description, event_date, value FROM feed_lines WHERE status = 'valid'"""

PLAIN_EVENTS = rf"""WITH lines AS (
    SELECT unnest(regexp_split_to_array(line || chr(10), '\r\n|\r|\n')[:-2]) AS line
    FROM (SELECT DISTINCT line_no, line FROM event_feed)
)
SELECT CASE WHEN regexp_full_match(cells[1], '[0-9]{{1,18}}') THEN try_cast(cells[1] AS BIGINT) END AS patient_id,
    nullif(cells[2], '') AS event_id,
    nullif(cells[3], '') AS event_description,
    CASE WHEN regexp_full_match(cells[4], '\d{{4}}-\d\d-\d\d') THEN try_cast(cells[4] AS DATE) END AS event_date,
    {number("cells[5]")} AS value,
    len(cells)::INT AS field_count
FROM (SELECT string_split(line, ',') AS cells FROM lines)"""
