"""DuckDB SQL equivalents of the final streaming results and the alert episode query."""

from cardsift.queries.evaluation_sql import DAILY_CELLS
from cardsift.queries.scoring_sql import SCORED_RECORDS
from cardsift.queries.shared_sql import PSI_BAND, cells, finite, psi_sql
from cardsift.schema import MEASURES

PREDICTION_LOG = f"""
WITH RECURSIVE {SCORED_RECORDS},
accepted AS (SELECT request_id FROM envelopes WHERE len(items) BETWEEN 1 AND 1000)
SELECT request_id, coalesce(item_no, -1) AS item_no, received_at,
    CASE WHEN item_no IS NULL THEN 'rejected' WHEN p IS NULL THEN 'invalid'
        ELSE 'scored' END AS status,
    probability, prediction, is_fraud, threshold, model_version
FROM envelopes LEFT JOIN (FROM records JOIN accepted USING (request_id)) USING (request_id)
LEFT JOIN scores USING (request_id, item_no)"""

COUNTS_PER_MINUTE = f"""
SELECT date_trunc('minute', received_at) AS minute_start, count(DISTINCT request_id) AS n_requests,
    count(*) FILTER (status = 'rejected') AS n_rejected,
        count(*) FILTER (status = 'invalid') AS n_invalid,
    count(prediction) AS n_scored, count(*) FILTER (is_fraud) AS n_flagged,
    avg(prediction) AS flagged_share
FROM ({PREDICTION_LOG}) GROUP BY ALL"""

DECILE_DRIFT = f"""
WITH daily AS {DAILY_CELLS},
past AS (SELECT * FROM {cells("card_txns", MEASURES)} WHERE x IS NOT NULL),
deciles AS (
    SELECT feature, list_distinct([xs[k * (len(xs) - 1) // 10 + 1] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM past GROUP BY feature)),
pooled AS (
    SELECT day_no, feature, x, false AS is_new FROM past, (SELECT DISTINCT day_no FROM daily)
    UNION ALL SELECT day_no, feature, x, true FROM daily),
binned AS (
    SELECT *, len([e FOR e IN edges IF e <= x]) AS bin FROM pooled JOIN deciles USING (feature))
SELECT day_no, feature, n_new, psi, {PSI_BAND}
FROM {psi_sql("binned", "day_no, feature")} WHERE psi IS NOT NULL"""


def _log_metrics_ctes(row_filter: str) -> str:
    """Build CTEs that join requests to evaluations in the next ten minutes and compute metrics."""
    return f"""
    log AS (
        SELECT request_id, ts, endpoint, status_code,
            coalesce(status_code = 200 AND endpoint IN ('/predict', '/predict/batch'), false)
                AS scoring,
            coalesce(n_scored, 0) * scoring::INT AS scored,
                coalesce(n_flagged, 0) * scoring::INT AS flagged,
            CASE WHEN scoring THEN {finite("latency_s")} END AS latency,
            CASE WHEN scoring AND endpoint = '/predict/batch' THEN n_scored END AS batch_size
        FROM (SELECT DISTINCT * FROM request_log) WHERE {row_filter}),
    windows AS (
        SELECT *, to_timestamp((epoch_us(ts) // 30000000 + range) * 30) AS check_at,
            range * 30 AS age
        FROM log, range(1, 21)),
    buckets AS (
        SELECT metric, generate_subscripts(bounds, 1)::INT AS bucket_no,
            unnest(bounds) AS upper_bound
        FROM (VALUES ('latency', [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, NULL]::DOUBLE[]),
            ('batch_size', [1, 5, 10, 50, 100, 500, 1000, NULL])) listed(metric, bounds)),
    observed AS (
        SELECT check_at, age, unnest(['latency', 'batch_size']) AS metric,
            unnest([latency, batch_size]) AS x
        FROM windows),
    filled AS (
        SELECT *, max(reached) OVER (PARTITION BY check_at, metric) AS n,
            lag(reached, 1, 0) OVER rising AS earlier,
                lag(upper_bound, 1, 0) OVER rising AS lower_bound
        FROM (SELECT check_at, metric, bucket_no, upper_bound,
                count(*) FILTER (upper_bound IS NULL OR x <= upper_bound) AS reached
            FROM observed JOIN buckets USING (metric) WHERE age <= 300 AND x IS NOT NULL
                GROUP BY ALL)
        WINDOW rising AS (PARTITION BY check_at, metric ORDER BY bucket_no)),
    quantiles AS (
        SELECT check_at, metric, q, lower_bound + coalesce(
            (upper_bound - lower_bound) * (q * n - earlier)::DOUBLE / (reached - earlier),
                0) AS value
        FROM filled, (VALUES (0.5), (0.95), (0.99)) shares(q)
            WHERE earlier < q * n AND reached >= q * n),
    percentiles AS (
        SELECT check_at, max(value) FILTER (metric = 'latency' AND q = 0.5) AS latency_p50,
            max(value) FILTER (metric = 'latency' AND q = 0.95) AS latency_p95,
            max(value) FILTER (metric = 'latency' AND q = 0.99) AS latency_p99,
            max(value) FILTER (metric = 'batch_size' AND q = 0.5) AS batch_p50,
            max(value) FILTER (metric = 'batch_size' AND q = 0.99) AS batch_p99
        FROM quantiles GROUP BY check_at),
    errors AS (
        SELECT check_at, count(*) AS n_requests,
            count(*) FILTER (status_code BETWEEN 500 AND 599) AS n_errors,
                n_errors / n_requests AS error_rate
        FROM windows WHERE age <= 300 GROUP BY check_at),
    breaches AS (
        SELECT 'high_latency' AS rule_name, 'warning' AS severity, INTERVAL 5 MINUTES AS hold,
            check_at,
            latency_p99 AS value FROM percentiles WHERE latency_p99 > 0.5
        UNION ALL SELECT 'high_error_rate', 'critical', INTERVAL 5 MINUTES, check_at, error_rate
            FROM errors WHERE error_rate > 0.01
        UNION ALL SELECT 'fraud_rate_spike', 'warning', INTERVAL 10 MINUTES, check_at,
            sum(flagged) / nullif(sum(scored), 0) AS share FROM windows GROUP BY check_at
                HAVING share > 0.2),
    spells AS (
        SELECT *, epoch(check_at) - 30 * row_number()
            OVER (PARTITION BY rule_name ORDER BY check_at) AS spell
        FROM breaches)"""


_ALL_ROWS = _log_metrics_ctes("true")
_ON_TIME_ROWS = _log_metrics_ctes(
    "epoch_us(logged_at) - epoch_us(ts) BETWEEN 0 AND 600000000"
)

PREDICTION_TOTALS = f"""
WITH {_ALL_ROWS}
SELECT unnest(['fraud', 'legitimate', 'all']) AS prediction_label,
    unnest([flagged, scored - flagged, scored])::BIGINT AS n_predictions
FROM (SELECT coalesce(sum(scored), 0) AS scored, coalesce(sum(flagged), 0) AS flagged FROM log)"""

PREDICTION_RATE = f"""
WITH {_ON_TIME_ROWS}
SELECT *, n_predictions / 60 AS per_second FROM (
    SELECT check_at, unnest(['fraud', 'legitimate']) AS prediction_label,
        unnest([sum(flagged), sum(scored - flagged)])::BIGINT AS n_predictions
    FROM windows WHERE scoring AND age <= 60 GROUP BY check_at)"""

FLAGGED_SHARE = f"""
WITH {_ON_TIME_ROWS}
SELECT check_at, sum(scored)::BIGINT AS n_scored, sum(flagged)::BIGINT AS n_flagged,
    n_flagged / nullif(n_scored, 0) AS flagged_share
FROM windows WHERE scoring AND age <= 300 GROUP BY check_at"""

BUCKET_COUNTS = f"""
WITH {_ALL_ROWS}
SELECT metric, bucket_no, upper_bound,
    count(x) FILTER (upper_bound IS NULL OR x <= upper_bound) AS cumulative_count,
    coalesce(sum(x), 0) AS value_sum
FROM buckets LEFT JOIN (FROM observed WHERE age = 30) USING (metric) GROUP BY ALL"""

WINDOW_QUANTILES = f"WITH {_ON_TIME_ROWS} SELECT * FROM percentiles"

ERROR_RATE = f"WITH {_ON_TIME_ROWS} SELECT * FROM errors"

DASHBOARD = f"""
WITH {_ALL_ROWS},
rates AS (
    SELECT check_at, coalesce(sum(flagged) FILTER (age <= 60), 0) / 60 AS fraud_per_s,
        coalesce(sum(scored - flagged) FILTER (age <= 60), 0) / 60 AS legitimate_per_s,
        sum(flagged) / nullif(sum(scored), 0) AS flagged_share
    FROM windows WHERE age <= 300 GROUP BY check_at)
SELECT check_at, (SELECT sum(scored)::BIGINT FROM log WHERE ts < check_at) AS total_predictions,
    (SELECT sum(flagged)::BIGINT FROM log WHERE ts < check_at) AS total_fraud,
    fraud_per_s, legitimate_per_s, flagged_share, error_rate, percentiles.* EXCLUDE (check_at)
FROM rates JOIN errors USING (check_at) LEFT JOIN percentiles USING (check_at)"""

ALERT_STATES = f"""
WITH {_ON_TIME_ROWS}
SELECT rule_name, check_at, severity, value,
    min(check_at) OVER (PARTITION BY rule_name, spell) AS active_since,
    CASE WHEN check_at >= active_since + hold THEN 'firing' ELSE 'pending' END AS state
FROM spells"""

ALERT_EPISODES = f"""
WITH {_ALL_ROWS}
SELECT rule_name, min(check_at) AS first_check, severity, max(check_at) AS last_check,
    count(*) AS n_checks, max(value) AS peak_value,
    CASE WHEN first_check + hold <= last_check THEN first_check + hold END AS fired_at
FROM spells GROUP BY rule_name, severity, hold, spell"""
