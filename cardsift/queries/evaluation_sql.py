"""DuckDB SQL reference queries for evaluation and drift detection."""

from cardsift.queries.shared_sql import PSI_BAND, cells, psi_sql
from cardsift.schema import MEASURES


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0), 0)"


def ranking(scores_table: str, keys: str, score_column: str = "probability") -> str:
    """Build SQL for average precision (mean precision over fraud rows) and mid-rank ROC AUC."""
    return f"""(SELECT {keys}, count(*) AS n_rows, count(*) FILTER (fraud = 1) AS n_fraud,
            avg(precision_here) FILTER (fraud = 1) AS auprc,
            (sum(mid_rank) FILTER (fraud = 1) - n_fraud * (n_fraud + 1) / 2)
                / nullif(n_fraud * (n_rows - n_fraud), 0) AS roc_auc
        FROM (SELECT *, avg(fraud) OVER (PARTITION BY {keys} ORDER BY {score_column} DESC)
            AS precision_here,
                (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
            FROM {scores_table} WINDOW rising AS (PARTITION BY {keys} ORDER BY {score_column}))
        GROUP BY {keys})"""


_SCORES = f"""
scores AS (
    SELECT * FROM holdout_scores
    WHERE isfinite(probability) AND probability BETWEEN 0 AND 1 AND fraud IN (0, 1)),
grid AS (
    SELECT range::INT AS grid_no, CASE WHEN range = 199 THEN 0.99::DOUBLE
        ELSE 0.01::DOUBLE + range * ((0.99::DOUBLE - 0.01::DOUBLE) / 199) END AS threshold
    FROM range(200)),
sweep AS (
    SELECT run_name, grid_no, threshold,
        count(*) FILTER (probability >= threshold AND fraud = 1) AS tp,
        count(*) FILTER (probability >= threshold AND fraud = 0) AS fp,
        count(*) FILTER (probability < threshold AND fraud = 1) AS fn,
        {_safe_divide("tp", "tp + fp")} AS precision_score, {_safe_divide("tp", "tp + fn")} AS recall_score,
        {_safe_divide("1.25 * tp", "1.25 * tp + 0.25 * fn + fp")} AS fbeta
    FROM scores, grid WHERE split_name = 'val' GROUP BY run_name, grid_no, threshold),
best AS (
    SELECT run_name, grid_no, threshold, fbeta, precision_score, recall_score FROM sweep
    QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY fbeta DESC, grid_no) = 1),
runs AS (
    SELECT DISTINCT run_name, coalesce(threshold, 0.5) AS threshold
    FROM scores LEFT JOIN best USING (run_name)),
tested AS (
    SELECT *, (probability >= threshold)::INT AS predicted
    FROM scores JOIN runs USING (run_name) WHERE split_name = 'test'),
classes AS (
    SELECT run_name, range::VARCHAR AS entry, threshold,
        coalesce(avg((fraud = range)::INT) FILTER (predicted = range), 0) AS precision_score,
        coalesce(avg((predicted = range)::INT) FILTER (fraud = range), 0) AS recall_score,
        {_safe_divide("2 * precision_score * recall_score", "precision_score + recall_score")}
            AS f1_score,
        count(*) FILTER (fraud = range) AS support, avg((fraud = predicted)::INT) AS accuracy
    FROM tested, range(2) GROUP BY run_name, range, threshold)"""

THRESHOLD_SWEEP = f"WITH {_SCORES} SELECT * FROM sweep"

BEST_THRESHOLDS = f"WITH {_SCORES} SELECT * FROM best"

RANKING_METRICS = (
    f"WITH {_SCORES} SELECT * FROM {ranking('scores', 'run_name, split_name')}"
)

CONFUSION_MATRIX = f"""
WITH {_SCORES}
SELECT run_name, split_name, range::INT AS actual,
    count(*) FILTER (fraud = range AND probability < 0.5) AS pred_0,
    count(*) FILTER (fraud = range AND probability >= 0.5) AS pred_1
FROM scores, range(2) GROUP BY ALL"""

CLASS_REPORT = f"""
WITH {_SCORES}
SELECT * FROM classes
UNION ALL SELECT run_name, 'macro avg', threshold, avg(precision_score), avg(recall_score),
    avg(f1_score), sum(support)::BIGINT, accuracy FROM classes GROUP BY ALL
UNION ALL SELECT run_name, 'weighted avg', threshold, weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT,
    accuracy FROM classes GROUP BY run_name, threshold, accuracy"""

RELEASE_VERDICTS = f"""
WITH {_SCORES}
SELECT run_name, runs.threshold, coalesce(n_rows, 0) AS n_test, roc_auc AS test_roc_auc,
    auprc AS test_auprc, coalesce(precision_score, 0) AS test_precision,
    coalesce(recall_score, 0) AS test_recall, coalesce(f1_score, 0) AS test_f1,
    CASE WHEN test_precision < 0.3 THEN 'BLOCKED' ELSE 'APPROVED' END AS deploy_status
FROM runs LEFT JOIN {ranking("tested", "run_name")} USING (run_name)
LEFT JOIN (SELECT * FROM classes WHERE entry = '1') USING (run_name)"""

DAILY_CELLS = cells(
    "(SELECT *, floor(time_s / 86400)::BIGINT AS day_no FROM new_txns"
    " WHERE isfinite(time_s) AND time_s >= 0)",
    MEASURES,
    "day_no",
)


def _pooled_bins(table: str, keys: str) -> str:
    return f"""(SELECT *, len([i FOR i IN range(1, 10) IF x >= lo + i * ((hi - lo) / 10)]) AS bin
        FROM (SELECT *, min(x) OVER series AS lo, max(x) OVER series AS hi FROM {table}
            WINDOW series AS (PARTITION BY {keys})))"""


DRIFT = f"""
WITH pooled AS (
    SELECT feature, x, false AS is_new FROM {cells("card_txns", MEASURES)}
    UNION ALL SELECT feature, x, true FROM {cells("new_txns", MEASURES)})
SELECT *, {PSI_BAND} FROM {psi_sql(_pooled_bins("pooled", "feature"), "feature")}"""

DAILY_DRIFT = f"""
WITH daily AS {DAILY_CELLS},
pooled AS (
    SELECT day_no, feature, x, false AS is_new
    FROM {cells("card_txns", MEASURES)}, (SELECT DISTINCT day_no FROM daily)
    UNION ALL SELECT day_no, feature, x, true FROM daily)
SELECT day_no, feature, n_new, psi
FROM {psi_sql(_pooled_bins("pooled", "day_no, feature"), "day_no, feature")} WHERE psi > 0.2"""
