"""DuckDB reference queries for ``evaluation``. ROC curves are computed on the validation set."""

from cohortloom.plans.inputs_sql import CONFUSION_COUNTS, SCORES_CTES

_VALIDATION_CTES = (
    f"{SCORES_CTES}, validation AS (SELECT * FROM scores WHERE file_name = 'validate')"
)

# Requires a ``scored`` CTE with columns (curve, label, probability).
_ROC_CTES = """
points AS (
    SELECT curve, round(probability, 9) AS threshold,
        sum(count(*) FILTER (label = 1)) OVER downwards::BIGINT AS true_positives,
        sum(count(*) FILTER (label = 0)) OVER downwards::BIGINT AS false_positives
    FROM scored GROUP BY curve, threshold WINDOW downwards AS (PARTITION BY curve ORDER BY threshold DESC)
),
rates AS (
    SELECT *, true_positives / nullif(max(true_positives) OVER (PARTITION BY curve), 0) AS tpr,
        false_positives / nullif(max(false_positives) OVER (PARTITION BY curve), 0) AS fpr
    FROM points
),
trapezoids AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER downwards) * (tpr + lag(tpr, 1, 0) OVER downwards) / 2 AS area
    FROM rates WINDOW downwards AS (PARTITION BY curve ORDER BY threshold DESC)
),
curves AS (
    SELECT curve, true_positives, false_positives, threshold, tpr, fpr, sum(area) OVER (PARTITION BY curve) AS auc
    FROM trapezoids
)"""

SAVED_MODEL_SCORES = f"WITH {SCORES_CTES} SELECT line_no, model_id, label, probability, predicted FROM scores"

ENSEMBLE_SCORES = f"""WITH {SCORES_CTES}
SELECT line_no, label, avg(probability) AS probability, min(probability) AS min_probability,
    max(probability) AS max_probability, sum(predicted)::INT AS votes, (avg(probability) > 0.5)::INT AS predicted
FROM scores GROUP BY line_no, label"""

CLASSIFICATION_METRICS = f"""WITH {_VALIDATION_CTES},
counts AS (SELECT model_id, {CONFUSION_COUNTS} FROM models LEFT JOIN validation USING (model_id) GROUP BY model_id)
SELECT *, (tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM counts"""

MODEL_ROC = f"""WITH {_VALIDATION_CTES},
scored AS (SELECT model_id AS curve, label, probability FROM validation), {_ROC_CTES}
SELECT * RENAME (curve AS model_id) FROM curves"""

ENSEMBLE_ROC = f"""WITH {_VALIDATION_CTES},
scored AS (SELECT 0 AS curve, label, avg(probability) AS probability FROM validation GROUP BY line_no, label), {_ROC_CTES}
SELECT * EXCLUDE (curve) FROM curves"""

ENSEMBLE_VS_SINGLE_AUC = f"""WITH {_VALIDATION_CTES},
scored AS (
    SELECT {{'model_id': subject.model_id, 'variant': variant}} AS curve, subject.label,
        avg(member.probability) AS probability
    FROM (SELECT *, unnest(['single', 'all', 'without']) AS variant FROM validation) AS subject
    JOIN validation AS member USING (line_no)
    WHERE variant IN ('all', if(member.model_id = subject.model_id, 'single', 'without'))
    GROUP BY subject.model_id, variant, line_no, subject.label
), {_ROC_CTES}
SELECT model_id, max(auc) FILTER (curve.variant = 'single') AS single_auc,
    max(auc) FILTER (curve.variant = 'all') AS ensemble_auc, max(auc) FILTER (curve.variant = 'without') AS auc_without
FROM models LEFT JOIN curves ON curve.model_id = model_id GROUP BY model_id"""
