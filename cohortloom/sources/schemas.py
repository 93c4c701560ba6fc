"""Schemas of the input tables."""

EVENTS_SCHEMA = "patient_id bigint, event_id string, event_description string, event_date date, value double"
MODEL_WEIGHTS_SCHEMA = "model_id bigint, idx bigint, weight double"
FEATURE_MAP_SCHEMA = "idx bigint, event_id string"
CODE_LISTS_SCHEMA = "list_name string, entry string"

TABLE_SCHEMAS = {
    "patient_events": EVENTS_SCHEMA,
    "holdout_events": EVENTS_SCHEMA,
    "mortality": "patient_id bigint, death_date date, label int",
    "event_feature_map": FEATURE_MAP_SCHEMA,
    "event_feed": "line_no bigint, delivery_id bigint, received_at timestamp, line string",
    "sample_lines": "line_no bigint, file_name string, observed_at timestamp, line string",
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "encounters": "encounter_id string, member_id string, encounter_datetime string, visit_note string",
    "encounter_dx": "encounter_id string, code string",
    "medication_orders": "order_id string, member_id string, drug_name string, dose string, order_datetime string",
    "lab_results": (
        "order_id string, member_id string, result_datetime string, test_name string, numeric_result string, "
        "units string"
    ),
    "code_lists": CODE_LISTS_SCHEMA,
}
