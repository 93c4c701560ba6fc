"""DuckDB common table expressions (CTEs) shared by the SQL equivalents of the plans."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def number(expr: str) -> str:
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def clean_text_sql(expr: str) -> str:
    return f"nullif(lower(trim({expr}, ' ')), '')"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string with a zone offset to a UTC timestamp, or NULL if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d(:[0-5]\d)?)"
    utc_timestamp = f"make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ)))"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {utc_timestamp} END"


def parse_measurement_sql(expr: str) -> str:
    return number(f"trim(replace({expr}, ',', ''), ' ')")


def build_timeline_ctes(events: str = "patient_events", prefix: str = "") -> str:
    """Build the timeline CTEs, prepending ``prefix`` to each CTE name.

    ``patients`` holds labels and index dates, ``timed`` all events with their days to the index date, and ``kept``
    the usable events in the observation window.
    """
    return f"""
{prefix}patients AS (
    SELECT patient_id, 1 AS label, min(death_date) - 30 AS index_date FROM mortality GROUP BY patient_id
    UNION ALL
    SELECT patient_id, 0, max(event_date) FROM {events} ANTI JOIN mortality USING (patient_id) GROUP BY patient_id
),
{prefix}timed AS (
    SELECT *, (index_date - event_date)::INT AS time_difference FROM {events} JOIN {prefix}patients USING (patient_id)
),
{prefix}kept AS (
    SELECT * FROM {prefix}timed WHERE time_difference BETWEEN 0 AND 2000 AND event_id IS NOT NULL AND isfinite(value)
)"""


def draw(salt: str, *keys: str) -> str:
    """Return SQL for the same deterministic, hash-based value in [0, 1) as ``deterministic_uniform``."""
    return f"(('0x' || left(md5(concat_ws('|', '{salt}', {', '.join(keys)})), 13))::BIGINT / 2 ** 52)"


TIMELINE_CTES = build_timeline_ctes()

COHORT_EVENTS_CTE = """
cohort_events AS (
    SELECT if(patient_id IN (SELECT patient_id FROM mortality), 'dead', 'alive') AS cohort, * FROM patient_events
)"""

MIXED_VALUE_EXPR = "if(starts_with(event_id, 'LAB'), count(*), sum(value))"

MIXED_FEATURES_CTES = f"""{TIMELINE_CTES},
mixed AS (
    SELECT patient_id, label, idx, {MIXED_VALUE_EXPR} AS raw_value
    FROM kept JOIN event_feature_map USING (event_id) GROUP BY patient_id, label, idx, event_id
),
maxima AS (SELECT idx, max(raw_value) AS train_max FROM mixed GROUP BY idx HAVING train_max <> 0),
mapped AS (SELECT *, raw_value / train_max AS feature_value FROM mixed JOIN maxima USING (idx)),
holdout AS (
    SELECT patient_id, idx, {MIXED_VALUE_EXPR} AS raw_value, train_max, raw_value / train_max AS feature_value
    FROM holdout_events JOIN event_feature_map USING (event_id) JOIN maxima USING (idx)
    WHERE isfinite(value) GROUP BY patient_id, idx, event_id, train_max
)"""

COUNT_FEATURES_CTES = f"""{TIMELINE_CTES},
counts AS (SELECT patient_id, label, index_date, event_id, count(*) AS event_count FROM kept GROUP BY ALL),
normalized AS (
    SELECT *, dense_rank() OVER (ORDER BY event_id) - 1 AS idx,
        event_count / max(event_count) OVER (PARTITION BY event_id) AS feature_value
    FROM counts
)"""

EVENT_LINE_PATTERN = ",".join([FIELD_PATTERN] * 5)

FEED_LINES_CTES = rf"""
feed_cells AS (
    SELECT line_no, delivery_id, line, count(*) AS copies, regexp_full_match(line, '{EVENT_LINE_PATTERN}') AS five,
        [{", ".join(f"regexp_extract(line, '^{EVENT_LINE_PATTERN}$', {group})" for group in range(1, 6))}] AS cells
    FROM event_feed GROUP BY line_no, delivery_id, line
),
feed_texts AS (
    SELECT *, [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN cells] AS texts
    FROM feed_cells
),
feed_lines AS (
    SELECT line_no, delivery_id, copies,
        CASE WHEN regexp_full_match(texts[1], '[0-9]{{1,18}}') THEN try_cast(texts[1] AS BIGINT) END AS patient_id,
        texts[2] AS event_id,
        texts[3] AS event_description,
        CASE WHEN regexp_full_match(texts[4], '\d{{4}}-\d\d-\d\d') THEN try_cast(texts[4] AS DATE) END AS event_date,
        {number("texts[5]")} AS value,
        CASE WHEN line = '' THEN 'blank'
            WHEN line = 'patient_id,event_id,event_description,timestamp,value' THEN 'header'
            WHEN NOT five THEN 'fields'
            WHEN patient_id IS NULL THEN 'patient'
            WHEN texts[4] IS NOT NULL AND event_date IS NULL THEN 'date'
            WHEN texts[5] IS NOT NULL AND value IS NULL THEN 'value'
            ELSE 'valid' END AS status
    FROM feed_texts
)"""

SAMPLES_CTES = rf"""
tokenized AS (
    SELECT *, if(starts_with(file_name, 'wide'), 299135, 3190) AS width, regexp_extract_all(line, '[^ \t]+') AS tokens
    FROM sample_lines
),
typed AS (
    SELECT *, {number("tokens[1]")} AS target,
        [try_cast(regexp_extract(pair, '^([0-9]+):', 1) AS HUGEINT) FOR pair IN tokens[2:]] AS numbers,
        [{number("regexp_replace(pair, '^[0-9]+:', '')")} FOR pair IN tokens[2:]] AS feature_values
    FROM tokenized
),
judged AS (
    SELECT *, CASE WHEN len(tokens) = 0 THEN 'blank'
        WHEN target IS NULL OR target NOT IN (0, 1) THEN 'label'
        WHEN least(list_count(numbers), list_count(feature_values)) < len(numbers) THEN 'pair'
        WHEN numbers <> list_sort(list_distinct(numbers)) THEN 'order'
        WHEN list_max(numbers) >= width THEN 'width'
        ELSE 'valid' END AS status
    FROM typed
),
samples AS (
    SELECT line_no, file_name, observed_at, width, try_cast(target AS INT) AS label,
        try_cast(numbers AS INT[]) AS indices, feature_values
    FROM judged WHERE status = 'valid'
)"""

SCORES_CTES = f"""{SAMPLES_CTES},
models AS (SELECT DISTINCT model_id FROM model_weights),
margins AS (
    SELECT line_no, model_id, fsum(weight * feature_value) AS margin
    FROM (SELECT line_no, unnest(indices) AS idx, unnest(feature_values) AS feature_value FROM samples)
    JOIN model_weights USING (idx) GROUP BY ALL
),
scores AS (
    SELECT line_no, file_name, observed_at, model_id, label, 1 / (1 + exp(-coalesce(margin, 0))) AS probability,
        (probability > 0.5)::INT AS predicted
    FROM (SELECT *, unnest((SELECT list(model_id) FROM models)) AS model_id FROM samples)
    LEFT JOIN margins USING (line_no, model_id) WHERE file_name IN ('train', 'validate')
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (predicted = 1 AND label = 1) AS tp, count(*) FILTER (predicted = 1 AND label = 0) AS fp,
    count(*) FILTER (predicted = 0 AND label = 0) AS tn, count(*) FILTER (predicted = 0 AND label = 1) AS fn"""

RECORDS_CTES = f"""
loaded AS (
    SELECT 'dx' AS kind, {clean_text_sql("member_id")} AS member_id, {parse_timestamp_sql("encounter_datetime")} AS recorded_at,
        {clean_text_sql("code")} AS name, NULL::DOUBLE AS value
    FROM encounters LEFT JOIN encounter_dx USING (encounter_id)
    UNION ALL
    SELECT 'med', {clean_text_sql("member_id")}, {parse_timestamp_sql("order_datetime")}, {clean_text_sql("drug_name")}, NULL
    FROM medication_orders
    UNION ALL
    SELECT 'lab', {clean_text_sql("member_id")}, {parse_timestamp_sql("result_datetime")}, {clean_text_sql("test_name")},
        {parse_measurement_sql("numeric_result")}
    FROM lab_results
),
records AS (SELECT * FROM loaded WHERE member_id IS NOT NULL AND (kind <> 'lab' OR value IS NOT NULL)),
entries AS (SELECT DISTINCT list_name, {clean_text_sql("entry")} AS name FROM code_lists WHERE name IS NOT NULL),
features AS (
    SELECT member_id, kind, name, kind || ':' || name AS feature, count(*) AS records,
        if(kind = 'lab', avg(value), count(*)) AS feature_value
    FROM records WHERE name IS NOT NULL GROUP BY member_id, kind, name
),
allowed AS (FROM features SEMI JOIN entries ON entries.name = features.name AND list_name = kind || '_allow')"""
