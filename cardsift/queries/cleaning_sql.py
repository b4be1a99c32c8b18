"""DuckDB SQL reference queries for validation and cleaning."""

from cardsift.queries.shared_sql import (
    CLEAN_CTE,
    DATA_COLUMNS,
    FLAGGED_COLUMNS,
    FLAGS,
    cells,
    format_each,
    top_outlier_fences,
    present,
    quantile,
    zscore_fences,
)
from cardsift.schema import INPUTS, MEASURES

_LABELLED_INPUTS = (*INPUTS, "fraud")

ROW_ERRORS = f"""
WITH checked AS (
    SELECT txn_id, position, CASE WHEN x IS NULL THEN feature || ':missing'
        WHEN feature IN ('time_s', 'amount') AND x < 0 THEN feature || ':negative' END AS problem
    FROM {cells("new_txns", INPUTS)})
SELECT txn_id, count(problem) = 0 AS valid,
    coalesce(list(problem ORDER BY position) FILTER (problem IS NOT NULL), []) AS errors
FROM checked GROUP BY txn_id"""

RULE_VIOLATIONS = f"""
WITH melted AS {cells("card_txns", _LABELLED_INPUTS)},
checks AS (
    SELECT txn_id, feature, 'missing' AS rule_name, x IS NULL AS broken FROM melted
    UNION ALL SELECT txn_id, feature, 'negative', x < 0 FROM melted
        WHERE feature IN ('time_s', 'amount')
    UNION ALL SELECT txn_id, feature, 'not_binary', x NOT IN (0, 1) FROM melted
        WHERE feature = 'fraud')
SELECT feature AS column_name, rule_name, count(*) FILTER (broken) AS n_violations,
    100 * n_violations / count(*) AS violation_pct, min(txn_id) FILTER (broken) AS first_txn_id,
    n_violations = 0 AS passed
FROM checks GROUP BY feature, rule_name"""

DUPLICATE_GROUPS = f"""
SELECT min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id, count(*) AS copies
FROM card_txns GROUP BY {", ".join(map(present, DATA_COLUMNS))}"""

CLEAN_ROWS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLEANING_STEPS = f"""
WITH {CLEAN_CTE},
unique_rows AS (
    SELECT min(txn_id) AS txn_id, {", ".join(f"{present(c)} AS {c}" for c in _LABELLED_INPUTS)}
    FROM card_txns GROUP BY ALL),
faults AS (
    SELECT count(*) FILTER (x IS NULL) AS gaps, count(*) FILTER (
        feature IN ('time_s', 'amount') AND x < 0
            OR feature = 'fraud' AND x NOT IN (0, 1)) AS strays
    FROM {cells("unique_rows", _LABELLED_INPUTS)} GROUP BY txn_id)
SELECT 1 AS step_no, 'duplicates' AS step_name, (SELECT count(*) FROM card_txns) AS rows_in,
    count(*) AS rows_out, 0::BIGINT AS n_cells FROM faults
UNION ALL SELECT 2, 'missing', count(*), count(*) FILTER (gaps = 0), coalesce(sum(gaps), 0)::BIGINT
    FROM faults
UNION ALL SELECT 3, 'out_of_range', count(*), count(*) FILTER (strays = 0),
    coalesce(sum(strays), 0)::BIGINT FROM faults WHERE gaps = 0
UNION ALL SELECT 4, 'outliers', count(*), count(*),
    (SELECT coalesce(list_sum(outliers), 0)::BIGINT FROM {top_outlier_fences("clean")}) FROM clean"""

SIMPLE_FILLS = f"""
WITH past AS (SELECT * FROM {cells("card_txns", INPUTS)} WHERE x IS NOT NULL),
centres AS (SELECT feature, avg(x) AS by_mean, {quantile("0.5")} AS by_median FROM past
    GROUP BY ALL),
modes AS (
    SELECT feature, first(x ORDER BY n DESC, x) AS by_mode
    FROM (SELECT feature, x, count(*) AS n FROM past GROUP BY ALL) GROUP BY ALL)
SELECT txn_id, feature, by_mean, by_median, by_mode FROM {cells("new_txns", INPUTS)}
LEFT JOIN centres USING (feature) LEFT JOIN modes USING (feature) WHERE x IS NULL"""

NEIGHBOUR_FILLS = f"""
WITH past AS (SELECT txn_id AS donor, feature, x AS y FROM {cells("card_txns", MEASURES)}
    WHERE x IS NOT NULL),
recent AS {cells("new_txns", MEASURES)},
gaps AS (SELECT txn_id, feature FROM recent WHERE x IS NULL),
distances AS (
    SELECT txn_id, donor, sqrt(29 / count(*) * sum((x - y) * (x - y) ORDER BY position)) AS distance
    FROM recent JOIN past USING (feature)
    WHERE x IS NOT NULL AND txn_id IN (SELECT txn_id FROM gaps) GROUP BY ALL),
donors AS (
    SELECT * FROM gaps JOIN distances USING (txn_id) JOIN past USING (donor, feature)
    QUALIFY row_number() OVER (PARTITION BY txn_id, feature ORDER BY distance, donor) <= 5)
SELECT txn_id, feature, coalesce(avg(y), any_value(mean)) AS filled_value, count(y)::INT AS n_donors
FROM gaps LEFT JOIN donors USING (txn_id, feature)
LEFT JOIN (SELECT feature, avg(y) AS mean FROM past GROUP BY ALL) USING (feature) GROUP BY ALL"""

_IQR_FENCES = f"""(
    SELECT feature, position, q25 - 1.5 * (q75 - q25) AS lo, q75 + 1.5 * (q75 - q25) AS hi
    FROM (SELECT feature, position, {quantile("0.25")} AS q25, {quantile("0.75")} AS q75
        FROM {cells("card_txns", MEASURES)} GROUP BY ALL))"""

FENCE_COUNTS = f"""
WITH fences AS (
    SELECT *, 'zscore' AS fence_method FROM {zscore_fences("card_txns")}
    UNION ALL SELECT *, 'iqr' FROM {_IQR_FENCES})
SELECT feature, fence_method, lo, hi, count(x) AS n_values,
    count(*) FILTER (x < lo) AS n_below, count(*) FILTER (x > hi) AS n_above
FROM fences JOIN {cells("card_txns", MEASURES)} USING (feature) GROUP BY ALL"""

OUTLIER_FLAGS = f"""
SELECT txn_id, {FLAGGED_COLUMNS}, {FLAGS} FROM new_txns, {top_outlier_fences("card_txns")}"""

CLIPPED_ROWS = f"""
SELECT txn_id, {format_each("max(clipped) FILTER (feature = '{c}') AS {c}", MEASURES)},
    (count(*) FILTER (clipped <> x))::INT AS n_clipped
FROM (SELECT *, CASE WHEN x < lo THEN lo WHEN x > hi THEN hi ELSE x END AS clipped
    FROM {cells("new_txns", MEASURES)} LEFT JOIN {_IQR_FENCES} USING (feature))
GROUP BY txn_id"""

ROWS_WITHOUT_OUTLIERS = f"""
SELECT txn_id, fraud FROM card_txns WHERE txn_id NOT IN (
    SELECT txn_id FROM {cells("card_txns", MEASURES)}
        JOIN {zscore_fences("card_txns")} USING (feature)
    WHERE x < lo OR x > hi)"""
