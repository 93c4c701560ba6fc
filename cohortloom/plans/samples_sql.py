"""DuckDB SQL equivalents of the ``samples`` plans."""

from cohortloom.plans.inputs_sql import SAMPLES_CTES, draw

SVMLIGHT_PARSE = f"WITH {SAMPLES_CTES} SELECT line_no, file_name, width, label, indices, feature_values FROM samples"

SVMLIGHT_AUDIT = f"""WITH {SAMPLES_CTES}
SELECT file_name, status, count(*) AS line_count, min(line_no) AS first_line_no,
    CASE WHEN status = 'valid' THEN count(*) FILTER (target = 1) END AS positives,
    CASE WHEN status = 'valid' THEN sum(len(numbers))::BIGINT END AS pairs
FROM judged GROUP BY file_name, status"""

TRAIN_TEST_SPLIT = f"""
SELECT line_no, file_name, if({draw("split", "line_no")} < 0.2, 'testing', 'training') AS subset FROM sample_lines"""

BAGGING_SUBSAMPLES = f"""
SELECT model_id, line_no, model_id || chr(9) || trim(line, ' ' || chr(9)) AS keyed_line
FROM (SELECT *, unnest(range(1, 6)) AS model_id FROM sample_lines WHERE file_name = 'train')
WHERE {draw("bag", "model_id", "line_no")} < 0.4"""

KFOLD_ASSIGNMENT = f"""WITH {SAMPLES_CTES}
SELECT line_no, label, row_number() OVER (ORDER BY line_no) AS position, ntile(5) OVER (ORDER BY line_no)::INT AS fold
FROM samples WHERE file_name = 'train'"""

REPEATED_HOLDOUT_SPLITS = f"""WITH {SAMPLES_CTES},
shuffled AS (
    SELECT *,
        row_number() OVER (PARTITION BY round_no ORDER BY {draw("holdout", "round_no", "line_no")}, line_no) AS rank,
        count(*) OVER (PARTITION BY round_no) AS lines
    FROM (SELECT line_no, label, unnest([1, 2, 3, 4, 5]) AS round_no FROM samples WHERE file_name = 'train')
)
SELECT round_no, line_no, label, if(rank <= ceil(lines / 5), 'testing', 'training') AS subset FROM shuffled"""
