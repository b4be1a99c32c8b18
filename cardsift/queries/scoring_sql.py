"""DuckDB SQL equivalents of the scoring queries."""

from cardsift.queries.evaluation_sql import ranking
from cardsift.queries.ingestion_sql import REQUEST_RECORDS, UPLOAD_FIELDS, number
from cardsift.queries.shared_sql import (
    CLEAN_CTE,
    LATEST_BUNDLE_FILTER,
    format_each,
    tree_scoring_ctes,
)
from cardsift.schema import EXTERNAL_NAMES

SCORED_TRANSACTIONS = f"""
WITH RECURSIVE {tree_scoring_ctes("new_txns", "txn_id", LATEST_BUNDLE_FILTER)}
SELECT txn_id, p IS NOT NULL AS valid, probability, prediction, is_fraud,
    coalesce(bundles.threshold, 0.5) AS threshold, bundles.model_version
FROM new_txns LEFT JOIN scores USING (txn_id), bundles"""

_BY_NAME = ", ".join(
    number(f"trim(fields[list_position(names, '{external}')], ' ')") + f" AS {name}"
    for name, external in EXTERNAL_NAMES.items()
)
_REQUIRED = f"""[{format_each("'{c}'", list(EXTERNAL_NAMES.values()))}]"""
_SCORED_LINES = f"""{UPLOAD_FIELDS},
typed AS (SELECT line_id, {_BY_NAME} FROM records WHERE len(fields) = len(names)),
{tree_scoring_ctes("typed", "line_id", LATEST_BUNDLE_FILTER)}"""

SCORED_UPLOADS = f"""
WITH RECURSIVE {_SCORED_LINES}
SELECT line_id, file_id, line_no,
    CASE WHEN names IS NULL OR NOT list_has_all(names, {_REQUIRED}) THEN 'missing_columns'
        WHEN p IS NULL THEN 'invalid' ELSE 'scored' END AS status,
    probability, prediction, is_fraud
FROM records LEFT JOIN scores USING (line_id)"""

UPLOAD_TOTALS = f"""
WITH RECURSIVE {_SCORED_LINES}
SELECT file_id,
    [name FOR name IN {_REQUIRED} IF NOT coalesce(list_contains(names, name), false)]
        AS missing_columns,
    count(p) AS total, count(*) FILTER (is_fraud) AS fraud_count, avg(prediction) AS fraud_rate
FROM upload_lines LEFT JOIN headers USING (file_id) LEFT JOIN scores USING (line_id)
GROUP BY file_id, names"""

SCORED_RECORDS = f"""{REQUEST_RECORDS},
{tree_scoring_ctes("records", "request_id, item_no", LATEST_BUNDLE_FILTER)}"""

RESPONSES = f"""
WITH RECURSIVE {SCORED_RECORDS}
SELECT request_id,
    CASE WHEN endpoint NOT IN ('/predict', '/predict/batch') THEN 'unknown_endpoint'
        WHEN items IS NULL THEN 'bad_body' WHEN len(items) = 0 THEN 'empty_batch'
        WHEN len(items) > 1000 THEN 'batch_too_large'
        WHEN n_valid = len(items) THEN 'scored' ELSE 'invalid_record' END AS outcome,
    CASE outcome WHEN 'unknown_endpoint' THEN 404 WHEN 'scored' THEN 200
        ELSE 422 END AS status_code,
    CASE WHEN outcome = 'scored' THEN n_valid::INT END AS total,
    CASE WHEN outcome = 'scored' THEN n_flagged::INT END AS fraud_count,
    fraud_count / total AS fraud_rate
FROM envelopes LEFT JOIN (
    SELECT request_id, count(*) AS n_valid, sum(prediction) AS n_flagged FROM scores GROUP BY ALL)
USING (request_id)"""

SPLIT_IMPORTANCE = """
SELECT bundle_id, feature, model_version, count(*) AS n_splits, avg(gain) AS mean_gain,
    avg(cover) AS mean_cover,
    row_number() OVER (PARTITION BY bundle_id ORDER BY avg(gain) DESC, feature)::INT AS gain_rank,
    gain_rank <= 20 AS in_top_20
FROM (SELECT bundle_id, unnest(nodes, recursive := true) FROM model_trees)
JOIN model_bundles USING (bundle_id) WHERE feature IS NOT NULL
GROUP BY bundle_id, feature, model_version"""

BACKTEST = f"""
WITH RECURSIVE {CLEAN_CTE}, {tree_scoring_ctes("clean", "txn_id, fraud", "true")},
stops AS (
    SELECT DISTINCT bundle_id, tree_no AS n_trees FROM model_trees
    QUALIFY tree_no = 1 OR tree_no % 50 = 0
        OR tree_no = max(tree_no) OVER (PARTITION BY bundle_id)),
staged AS (
    SELECT bundle_id, n_trees, model_version, txn_id, fraud,
        any_value(base_margin) + sum(leaf ORDER BY tree_no) AS margin
    FROM leaves JOIN stops USING (bundle_id) JOIN bundles USING (bundle_id)
    WHERE tree_no <= n_trees GROUP BY ALL)
SELECT * FROM {ranking("staged", "bundle_id, n_trees, model_version", "margin")}"""
