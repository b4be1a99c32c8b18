"""DuckDB SQL equivalents of the sampling queries that do not depend on randomness."""

from cardsift.queries.shared_sql import CLEAN_CTE, format_each
from cardsift.schema import COMPONENTS

NEAREST_FRAUDS = f"""
WITH frauds AS (
    SELECT * FROM card_txns WHERE fraud = 1 AND {format_each("isfinite({c})", COMPONENTS, " AND ")}),
pairs AS (
    SELECT a.txn_id, b.txn_id AS neighbour_id,
        sqrt({format_each("(a.{c} - b.{c}) * (a.{c} - b.{c})", COMPONENTS, " + ")}) AS distance
    FROM frauds a JOIN frauds b ON a.txn_id <> b.txn_id)
SELECT txn_id,
    row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5"""

CLASS_SIZES = """
SELECT fraud, n_rows, 100 * n_rows / sum(n_rows) OVER () AS pct,
    CASE WHEN count(*) OVER () = 2 THEN max(n_rows) OVER () / min(n_rows) OVER () END
        AS imbalance_ratio,
    max(n_rows) FILTER (fraud = 0) OVER () / n_rows AS class_weight
FROM (SELECT fraud, count(*) AS n_rows FROM card_txns WHERE fraud IN (0, 1) GROUP BY fraud)"""


def _fraud_quota(split_size: str, n_fraud: str, n_rows: str) -> str:
    """Build SQL for a stratified split's fraud count, rounding up only for remainders above 0.5."""
    return f"{split_size} * {n_fraud} // {n_rows} + (2 * ({split_size} * {n_fraud} % {n_rows}) > {n_rows})::INT"


SPLIT_SIZES = f"""
WITH {CLEAN_CTE},
sizes AS (
    SELECT n, f, (3 * n + 19) // 20 AS n_test, (3 * (n - n_test) + 16) // 17 AS n_val,
        {_fraud_quota("n_test", "f", "n")} AS f_test,
        {_fraud_quota("n_val", "(f - f_test)", "(n - n_test)")} AS f_val,
        n - n_test - n_val AS n_train, f - f_test - f_val AS f_train,
        CASE WHEN f_train >= 6 THEN greatest(n_train - 2 * f_train, 0) ELSE 0 END AS added
    FROM (SELECT count(*) AS n, count(*) FILTER (fraud = 1) AS f FROM clean)),
stages AS (
    SELECT unnest(['all', 'train', 'train_balanced', 'val', 'test']) AS stage,
        unnest([n, n_train, n_train + added, n_val, n_test]) AS n_rows,
        unnest([f, f_train, f_train + added, f_val, f_test]) AS n_fraud,
        unnest([0, 0, added, 0, 0]) AS n_synthetic, n, f
    FROM sizes)
SELECT stage, n_rows, n_fraud, n_synthetic, n_rows / nullif(n, 0) AS row_share,
    n_fraud / nullif(n_rows, 0) AS fraud_rate, fraud_rate / nullif(f / n, 0) AS rate_ratio
FROM stages"""
