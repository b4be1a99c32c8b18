"""DuckDB SQL equivalents of the profiling queries."""

from cardsift.queries.shared_sql import (
    DATA_COLUMNS,
    cells,
    format_each,
    finite,
    present,
    quantile,
)
from cardsift.schema import INPUTS

_CELLS = cells("card_txns", INPUTS, "txn_id, fraud")
_PRESENT = [present(column) for column in DATA_COLUMNS]
_HOUR = f"((floor({finite('time_s')} / 3600) % 24 + 24) % 24)::INT"


def _per_column(agg_template: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{column}' AS column_name, {agg_template.format(x=present(column))} FROM card_txns"
        for column in DATA_COLUMNS
    )


def _shape_moments(relation: str) -> str:
    return f"""(SELECT feature, n AS n_values, mean,
            CASE WHEN n < 3 THEN NULL WHEN constant THEN 0
                ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
            CASE WHEN n < 4 THEN NULL WHEN constant THEN 0
                ELSE ((n + 1) * (m4 / m2 / m2 - 3) + 6) * (n - 1) / (n - 2) / (n - 3) END
                    AS kurtosis
        FROM (SELECT feature, count(x) AS n, avg(x) AS mean, min(x) = max(x) AS constant,
                avg(pow(d, 2)) AS m2, avg(pow(d, 3)) AS m3, avg(pow(d, 4)) AS m4
            FROM (SELECT *, x - favg(x) OVER (PARTITION BY feature) AS d FROM {relation})
            GROUP BY feature))"""


def _histograms(relation: str, keys: str, n_bins: int) -> str:
    return f"""(WITH ranges AS (
            SELECT {keys}, count(x) AS n, min(x) - 0.5 * (min(x) = max(x))::INT AS lo,
                max(x) + 0.5 * (min(x) = max(x))::INT AS hi
            FROM {relation} WHERE x IS NOT NULL GROUP BY ALL),
        bins AS (
            SELECT *, range::INT AS bin_no, (hi - lo) / {n_bins} AS width,
                lo + range * width AS bin_lo,
                CASE WHEN range = {n_bins - 1} THEN hi ELSE lo + (range + 1) * width END AS bin_hi
            FROM ranges, range({n_bins}))
        SELECT {keys}, bin_no, bin_lo, bin_hi,
            count(*) FILTER (x >= bin_lo AND (x < bin_hi OR bin_no = {n_bins - 1})) AS n_rows,
            n_rows / any_value(n * width) AS density
        FROM bins JOIN {relation} USING ({keys}) GROUP BY {keys}, bin_no, bin_lo, bin_hi)"""


def correlation(a: str, b: str) -> str:
    """Build a correlation aggregate for two non-null columns; NULL if either is constant."""
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


OVERVIEW = f"""
SELECT count(*) AS n_rows, 34 AS n_columns, 31 AS n_numeric, 3 AS n_categorical,
    34 * count(*) - ({format_each("count({c})", _PRESENT, " + ")}) AS missing_cells,
    count(*) - count(DISTINCT ({", ".join(_PRESENT)})) AS duplicate_rows,
    duplicate_rows / nullif(n_rows, 0) AS duplicate_share,
    count(*) FILTER (fraud = 0) AS n_legit, count(*) FILTER (fraud = 1) AS n_fraud,
    greatest(n_legit, n_fraud) / nullif(least(n_legit, n_fraud), 0) AS imbalance_ratio,
    max({finite("time_s")}) / 3600 AS span_hours, max({finite("time_s")}) / 86400 AS span_days
FROM card_txns"""

MISSING_VALUES = f"""
SELECT column_name, n_missing, coalesce(100 * n_missing / nullif(n, 0), 0) AS missing_pct,
    CASE WHEN missing_pct > 30 THEN 'high' WHEN missing_pct > 5 THEN 'medium'
        ELSE 'low' END AS band,
    sum(n_missing) OVER ()::BIGINT AS total_missing,
    count(*) FILTER (n_missing > 0) OVER ()::INT AS columns_affected
FROM ({_per_column("count(*) AS n, count(*) - count({x}) AS n_missing")})"""

MISSING_PATTERNS = f"""
SELECT missing_mask, len(replace(missing_mask, '0', ''))::INT AS n_missing_columns,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM (SELECT concat({format_each("({c} IS NULL)::INT", _PRESENT)}) AS missing_mask FROM card_txns)
GROUP BY missing_mask"""

COLUMN_STATISTICS = f"""
SELECT feature AS column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, {quantile("0.25")} AS q25, {quantile("0.5")} AS q50,
    {quantile("0.75")} AS q75, max(x) AS max_value
FROM {cells("card_txns", (*INPUTS, "fraud"))} GROUP BY feature"""

DISTINCT_COUNTS = _per_column(
    "count({x}) AS n_values, count(DISTINCT {x}) AS n_distinct"
)

SHAPE_MOMENTS = f"SELECT * EXCLUDE (mean) FROM {_shape_moments(_CELLS)}"

HISTOGRAMS = f"SELECT * EXCLUDE (density) FROM {_histograms(_CELLS, 'feature', 40)}"

CLASS_HISTOGRAMS = f"""
SELECT * FROM {_histograms(_CELLS, "feature, fraud", 40)} WHERE fraud IN (0, 1)"""

BOX_STATISTICS = f"""
WITH grouped AS (
    SELECT feature, x, unnest(['all', CASE fraud WHEN 0 THEN 'legit'
        WHEN 1 THEN 'fraud' END]) AS row_group
    FROM {_CELLS} WHERE x IS NOT NULL),
boxes AS (
    SELECT feature, row_group, count(*) AS n_values, avg(x) AS mean, {quantile("0.25")} AS q25,
        {quantile("0.5")} AS q50, {quantile("0.75")} AS q75, q75 - q25 AS iqr
    FROM grouped GROUP BY feature, row_group)
SELECT * EXCLUDE (x, inside), min(x) FILTER (inside) AS whisker_lo,
    max(x) FILTER (inside) AS whisker_hi,
    count(*) FILTER (NOT inside) AS n_outliers, avg((NOT inside)::INT) AS outlier_share
FROM (SELECT *, x BETWEEN q25 - 1.5 * iqr AND q75 + 1.5 * iqr AS inside
    FROM boxes JOIN grouped USING (feature, row_group))
GROUP BY ALL"""

CORRELATIONS = f"""
WITH melted AS {_CELLS}
SELECT feature_a, feature_b, count(a) AS n_rows, {correlation("a", "b")} AS correlation
FROM (SELECT l.feature AS feature_a, r.feature AS feature_b, l.x + 0 * r.x AS a, r.x + 0 * l.x AS b
    FROM melted l JOIN melted r USING (txn_id))
GROUP BY ALL"""

LABEL_CORRELATIONS = f"""
SELECT feature, row_number() OVER (ORDER BY abs(correlation) DESC, position)::INT AS rank_no,
    n_rows, correlation
FROM (SELECT feature, position, count(*) AS n_rows, {correlation("x", "fraud")} AS correlation
    FROM {_CELLS} WHERE x IS NOT NULL AND fraud IN (0, 1) GROUP BY ALL)
WHERE correlation IS NOT NULL QUALIFY rank_no <= 20"""

AMOUNT_HISTOGRAMS = f"""
WITH scales AS (
    SELECT unnest(['raw', 'log']) AS feature,
        unnest([amount, ln(1 + CASE WHEN amount > -1 THEN amount END)]) AS x
    FROM card_txns WHERE isfinite(amount))
SELECT feature AS scale_name, bin_no, bin_lo, bin_hi, n_rows, mean, skewness
FROM {_histograms("scales", "feature", 60)} JOIN {_shape_moments("scales")} USING (feature)"""

HOURLY_PROFILE = f"""
SELECT {_HOUR} AS hour_of_day, count(*) AS n_rows, count(*) FILTER (fraud IN (0, 1)) AS n_labelled,
    count(*) FILTER (fraud = 1) AS n_fraud, 100 * n_fraud / nullif(n_labelled, 0) AS fraud_pct,
    count(*) FILTER ({finite("amount")} > p95) AS n_high_value
FROM card_txns, (SELECT {quantile("0.95")} AS p95 FROM {cells("card_txns", ["amount"])})
WHERE isfinite(time_s) GROUP BY hour_of_day"""

DASHBOARD_FIGURES = f"""
WITH gaps AS ({MISSING_VALUES}), inputs AS (SELECT [{format_each("'{c}'", INPUTS)}] AS names)
SELECT 'overview' AS report, 'rows' AS item, count(*)::DOUBLE AS value FROM card_txns
UNION ALL SELECT 'overview', 'missing_cells', max(total_missing) FROM gaps
UNION ALL SELECT 'overview', 'columns_with_missing', max(columns_affected) FROM gaps
UNION ALL SELECT 'missing_pct', column_name, missing_pct FROM gaps
UNION ALL SELECT 'class_count', range::VARCHAR, count(*) FILTER (fraud = range)
    FROM range(2), card_txns GROUP BY range
UNION ALL SELECT 'class_pct', range::VARCHAR, 100 * count(*) FILTER (fraud = range) / count(*)
    FROM range(2), card_txns GROUP BY range
UNION ALL SELECT 'hour_count', range::VARCHAR, count(*) FILTER ({_HOUR} = range)
    FROM range(24), card_txns GROUP BY range
UNION ALL SELECT 'skewness', feature, skewness FROM ({SHAPE_MOMENTS})
UNION ALL SELECT 'correlation', feature_a || '|' || feature_b, correlation
    FROM ({CORRELATIONS}), inputs
    WHERE list_position(names, feature_a) < list_position(names, feature_b)"""
