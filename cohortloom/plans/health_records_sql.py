"""DuckDB SQL equivalents of the ``health_records`` plans, run against the export tables."""

from cohortloom.plans.inputs_sql import (
    RECORDS_CTES,
    clean_text_sql,
    parse_timestamp_sql,
    parse_measurement_sql,
)

HEALTH_RECORDS = f"WITH {RECORDS_CTES} SELECT * FROM records"
ALLOW_LISTED_FEATURES = (
    f"WITH {RECORDS_CTES} SELECT member_id, feature, feature_value FROM allowed"
)

MARKED_RECORDS = f"""WITH {RECORDS_CTES}
SELECT *, EXISTS (FROM entries WHERE list_name = kind || '_allow' AND entries.name = records.name) AS allowed
FROM records"""

DIAGNOSIS_COUNT_FEATURES = f"""WITH {RECORDS_CTES}
SELECT member_id, name AS code, records AS feature_value FROM features WHERE kind = 'dx'"""

MEDICATION_COUNT_FEATURES = f"""WITH {RECORDS_CTES}
SELECT member_id, name AS drug_name, records AS feature_value FROM features WHERE kind = 'med'"""

LAB_AVERAGE_FEATURES = f"""WITH {RECORDS_CTES}
SELECT member_id, name AS test_name, records AS results, feature_value FROM features WHERE kind = 'lab'"""

MEMBER_FEATURE_VECTORS = f"""WITH {RECORDS_CTES},
numbered AS (SELECT *, (dense_rank() OVER (ORDER BY feature) - 1)::INT AS idx FROM features)
SELECT member_id, (SELECT max(idx) + 1 FROM numbered) AS width, list(idx ORDER BY idx) AS indices,
    list(feature_value ORDER BY idx) AS feature_values
FROM numbered GROUP BY member_id"""

LIST_COVERAGE = f"""WITH {RECORDS_CTES}
SELECT list_name, entries.name AS entry, count(member_id) AS records, count(DISTINCT member_id) AS members
FROM entries LEFT JOIN records ON records.name = entries.name AND kind = CASE
    WHEN list_name IN ('dx_allow', 't1_dx', 't2_dx', 'related_dx') THEN 'dx'
    WHEN list_name IN ('med_allow', 't1_med', 't2_med') THEN 'med'
    WHEN list_name = 'lab_allow' THEN 'lab' END
GROUP BY list_name, entries.name"""

_MISSING_MEMBER_CONDITION = f"{clean_text_sql('member_id')} IS NULL"
_AUDIT_CONDITIONS = {
    "encounters": {
        "no_member": _MISSING_MEMBER_CONDITION,
        "bad_time": f"{parse_timestamp_sql('encounter_datetime')} IS NULL",
        "unmatched": "encounter_id NOT IN (SELECT encounter_id FROM encounter_dx)",
    },
    "encounter_dx": {
        "no_name": f"{clean_text_sql('code')} IS NULL",
        "unmatched": "encounter_id NOT IN (SELECT encounter_id FROM encounters)",
    },
    "medication_orders": {
        "no_member": _MISSING_MEMBER_CONDITION,
        "bad_time": f"{parse_timestamp_sql('order_datetime')} IS NULL",
        "no_name": f"{clean_text_sql('drug_name')} IS NULL",
    },
    "lab_results": {
        "no_member": _MISSING_MEMBER_CONDITION,
        "bad_time": f"{parse_timestamp_sql('result_datetime')} IS NULL",
        "no_name": f"{clean_text_sql('test_name')} IS NULL",
        "not_numeric": f"{parse_measurement_sql('numeric_result')} IS NULL",
    },
}

HEALTH_RECORD_AUDIT = "\nUNION ALL\n".join(
    [
        f"SELECT '{table}' AS table_name, '{finding}' AS finding, count(*) AS row_count FROM {table} WHERE {condition}"
        for table, findings in _AUDIT_CONDITIONS.items()
        for finding, condition in {"total": "true", **findings}.items()
    ]
    + [
        f"SELECT '{table}', 'repeated', (SELECT count(*) FROM {table}) - count(*) FROM (SELECT DISTINCT * FROM {table})"
        for table in _AUDIT_CONDITIONS
    ]
)

EXPORT_CATALOG = "\nUNION ALL\n".join(f"""
SELECT '{table}_INPUT' AS table_name, column_name, position, (SELECT count(*) FROM {table}) AS row_count,
    count(*) FILTER (cell <> '') AS filled, coalesce(sum(length(cell)), 0)::BIGINT AS total_chars
FROM (SELECT column_name, row_number() OVER ()::INT AS position FROM (DESCRIBE {table}))
LEFT JOIN (UNPIVOT {table} ON COLUMNS(*) INTO NAME column_name VALUE cell) USING (column_name)
GROUP BY column_name, position""" for table in _AUDIT_CONDITIONS)
