"""DuckDB SQL reference queries for feature engineering."""

from cardsift.queries import shared_sql
from cardsift.queries.shared_sql import (
    ENGINEERED_CTES,
    FEATURES,
    LATEST_BUNDLE_FILTER,
    VALID,
    amount_statistics_sql,
    cells,
    finite,
    quantile,
)

_LOG_AMOUNT = f"ln(1 + CASE WHEN amount > -1 THEN {finite('amount')} END)"
_ZSCORE = f"({finite('amount')} - amount_mean) / (amount_std + 1e-9)"

TIME_FEATURES = f"SELECT txn_id, {shared_sql.TIME_FEATURES} FROM card_txns"

AMOUNT_FEATURES = f"""
SELECT txn_id, {_LOG_AMOUNT} AS log_amount, {_ZSCORE} AS amount_zscore,
    CASE WHEN isfinite(amount) THEN sqrt(greatest(amount, 0)) END AS amount_sqrt,
    CASE WHEN isfinite(amount + amount_mean)
        THEN len([e FOR e IN amount_edges IF e < amount])::INT END AS amount_bin,
    ({finite("amount")} > amount_p95)::INT AS is_high_value
FROM new_txns, {amount_statistics_sql("card_txns")}"""

INTERACTION_FEATURES = f"""
SELECT txn_id, {finite("v1")} * {finite("v2")} AS v1_x_v2,
    {finite("v3")} * {finite("v4")} AS v3_x_v4,
    {finite("v14")} * {finite("v17")} AS v14_x_v17,
        {_LOG_AMOUNT} * {finite("v14")} AS log_amount_x_v14
FROM card_txns"""

_CATEGORIES = """txn_id, unnest(['channel', 'card_type', 'merchant_id']) AS name,
    unnest([channel, card_type, merchant_id::VARCHAR]) AS category"""

ENCODED_CATEGORIES = f"""
WITH known AS (
    SELECT name, category, count(*) / sum(count(*)) OVER (PARTITION BY name) AS share,
        row_number() OVER (PARTITION BY name ORDER BY category) - 1 AS code
    FROM (SELECT {_CATEGORIES} FROM card_txns) WHERE category IS NOT NULL GROUP BY name, category),
kinds AS (
    SELECT name, CASE WHEN count(*) = 2 THEN 'binary' WHEN count(*) <= 15 THEN 'onehot'
        ELSE 'frequency' END AS encoding FROM known GROUP BY name),
recent AS (SELECT * FROM (SELECT {_CATEGORIES} FROM new_txns) JOIN kinds USING (name))
SELECT txn_id, name AS feature, encoding,
    CASE WHEN encoding = 'binary' THEN code ELSE coalesce(share, 0) END::DOUBLE AS value
FROM recent LEFT JOIN known USING (name, category) WHERE encoding <> 'onehot'
UNION ALL
SELECT txn_id, name || '_' || known.category, encoding,
    (recent.category IS NOT DISTINCT FROM known.category)::DOUBLE
FROM recent JOIN known USING (name) WHERE encoding = 'onehot' AND code > 0"""

MERCHANT_SHARES = """
SELECT origin, txn_id, merchant_id, coalesce(share, 0) AS merchant_share
FROM (SELECT 'card_txns' AS origin, txn_id, merchant_id FROM card_txns
    UNION ALL SELECT 'new_txns', txn_id, merchant_id FROM new_txns)
LEFT JOIN (SELECT merchant_id, count(*) / (SELECT count(merchant_id) FROM card_txns) AS share
    FROM card_txns GROUP BY merchant_id) USING (merchant_id)"""


def _amount_cells(table: str) -> str:
    subquery = f"""(SELECT txn_id, amount, {_LOG_AMOUNT} AS log_amount, {_ZSCORE} AS amount_zscore
        FROM {table}, fitted WHERE {finite("amount")} >= 0)"""
    return cells(subquery, ("amount", "log_amount", "amount_zscore"))


SCALED_AMOUNTS = f"""
WITH fitted AS {amount_statistics_sql("(SELECT * FROM card_txns WHERE amount >= 0)")},
scales AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS lo, max(x) AS hi,
        {quantile("0.5")} AS median, {quantile("0.75")} - {quantile("0.25")} AS iqr
    FROM {_amount_cells("card_txns")} GROUP BY feature)
SELECT txn_id, feature, (x - mean) / coalesce(nullif(deviation, 0), 1) AS standard,
    (x - lo) / coalesce(nullif(hi - lo, 0), 1) AS minmax,
    (x - median) / coalesce(nullif(iqr, 0), 1) AS robust
FROM {_amount_cells("new_txns")} LEFT JOIN scales USING (feature)"""

ENGINEERED_HISTORY = f"WITH {ENGINEERED_CTES} SELECT * FROM engineered"

STORED_FEATURES = f"""
WITH valid_rows AS MATERIALIZED (SELECT * FROM new_txns WHERE {VALID})
SELECT txn_id, {FEATURES} FROM valid_rows t, model_bundles WHERE {LATEST_BUNDLE_FILTER}"""
