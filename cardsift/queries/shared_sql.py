"""Shared DuckDB SQL for the reference queries, written for readability rather than speed."""

from collections.abc import Sequence

from cardsift.schema import COMPONENTS, INPUTS, MEASURES

DATA_COLUMNS = (*INPUTS, "merchant_id", "channel", "card_type", "fraud")
_ALL_FINITE = " AND ".join(f"isfinite({column})" for column in INPUTS)
VALID = f"coalesce({_ALL_FINITE} AND time_s >= 0 AND amount >= 0, false)"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIME_NAMES = (
    "hour_of_day",
    "day_of_week",
    "is_night",
    "is_weekend",
    "is_business_hr",
    "hour_sin",
    "hour_cos",
)
DERIVED_NAMES = (
    *TIME_NAMES,
    "log_amount",
    "amount_zscore",
    "amount_sqrt",
    "amount_bin",
    "is_high_value",
)
FEATURE_COLUMNS = (*MEASURES, *(f"outlier_{n}" for n in range(1, 6)), *DERIVED_NAMES)


def format_each(template: str, names: Sequence, separator: str = ", ") -> str:
    """Format the template per name and join the results; {c} is the name, {n} its 1-based index."""
    return separator.join(
        template.format(c=name, n=n) for n, name in enumerate(names, start=1)
    )


def finite(column: str) -> str:
    return f"(CASE WHEN isfinite({column}) THEN {column} + 0.0 END)"


def present(column: str) -> str:
    return finite(column) if column in INPUTS else column


def cells(table: str, columns: Sequence[str], keep: str = "txn_id") -> str:
    """Build SQL that unpivots to (keep, feature, position, x), with x null if not finite."""
    return f"""(SELECT {keep}, unnest([{format_each("'{c}'", columns)}]) AS feature,
        unnest([{format_each("{n}", columns)}]) AS position,
        unnest([{format_each(finite("{c}::DOUBLE"), columns)}]) AS x FROM {table})"""


def quantile(
    probability: str, values: str = "list(x ORDER BY x) FILTER (x IS NOT NULL)"
) -> str:
    """Build SQL for a linearly interpolated quantile of a sorted list, using a decimal rank."""
    rank = f"({probability} * (len({values}) - 1) + 1)"
    lower = f"({values})[floor({rank})::BIGINT]"
    upper = f"({values})[ceil({rank})::BIGINT]"
    return f"({lower} + ({rank} - floor({rank}))::DOUBLE * ({upper} - {lower}))"


def zscore_fences(table: str) -> str:
    mean = "CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END"
    return f"""(SELECT feature, position, {mean} - 3 * stddev_samp(x) AS lo,
        {mean} + 3 * stddev_samp(x) AS hi FROM {cells(table, MEASURES)} GROUP BY ALL)"""


def top_outlier_fences(table: str) -> str:
    """Build SQL listing the fences and outlier counts of the five features with most outliers."""
    return f"""(SELECT list({{feature: feature, lo: lo, hi: hi}} ORDER BY n DESC, position)[:5]
        AS fences,
            list(n ORDER BY n DESC)[:5] AS outliers
        FROM (SELECT feature, position, lo, hi, count(*) FILTER (x < lo OR x > hi) AS n
            FROM {cells(table, MEASURES)} JOIN {zscore_fences(table)} USING (feature, position)
            GROUP BY ALL))"""


def _outlier_flag(number: int) -> str:
    fence = f"fences[{number}]"
    value = f"""CASE {fence}.feature {format_each("WHEN '{c}' THEN {c}", INPUTS, " ")} END"""
    is_outlier = f"{finite(value)} NOT BETWEEN {fence}.lo AND {fence}.hi"
    return f"coalesce({is_outlier}, false)::INT AS outlier_{number}"


FLAGGED_COLUMNS = (
    "array_to_string([fence.feature FOR fence IN fences], ',') AS outlier_columns"
)
FLAGS = ", ".join(map(_outlier_flag, range(1, 6)))

TIME_FEATURES = f"""
    ((floor({finite("time_s")} / 3600) % 24 + 24) % 24)::INT AS hour_of_day,
    ((floor({finite("time_s")} / 86400) % 7 + 7) % 7)::INT AS day_of_week,
    (hour_of_day >= 22 OR hour_of_day <= 6)::INT AS is_night,
    (day_of_week >= 5)::INT AS is_weekend,
    (hour_of_day BETWEEN 9 AND 17)::INT AS is_business_hr,
    sin(2 * pi() * hour_of_day / 24) AS hour_sin,
    cos(2 * pi() * hour_of_day / 24) AS hour_cos"""


def amount_statistics_sql(table: str) -> str:
    quintiles = ", ".join(quantile(p, "xs") for p in ("0.2", "0.4", "0.6", "0.8"))
    return f"""(SELECT amount_mean, amount_std, {quantile("0.95", "xs")} AS amount_p95,
            [edge FOR edge IN list_distinct([{quintiles}])
                IF edge <> xs[1] AND edge <> {quantile("0.99", "xs")}] AS amount_edges
        FROM (SELECT avg(amount) AS amount_mean, stddev_samp(amount) AS amount_std,
            list(amount ORDER BY amount) AS xs FROM {table} WHERE isfinite(amount)))"""


_UNSCALED_EXPRESSIONS = {
    "amount": "t.amount",
    "log_amount": "ln(1 + t.amount)",
    "amount_zscore": "(t.amount - amount_mean) / (amount_std + 1e-9)",
}


def _scaled_feature_sql(name: str) -> str:
    entry = f"[entry FOR entry IN scaler IF entry.feature = '{name}'][1]"
    return f"({_UNSCALED_EXPRESSIONS[name]} - ({entry}).center) / ({entry}).spread AS {name}"


# The 46 features of a valid row `t`. Requires a join to statistics in the model bundle schema.
FEATURES = f"""{FLAGGED_COLUMNS}, {", ".join(COMPONENTS)}, {_scaled_feature_sql("amount")}, {FLAGS},
    {TIME_FEATURES}, {_scaled_feature_sql("log_amount")}, {_scaled_feature_sql("amount_zscore")},
    sqrt(t.amount) AS amount_sqrt,
    len([edge FOR edge IN amount_edges IF edge < t.amount])::INT AS amount_bin,
    (t.amount > amount_p95)::INT AS is_high_value"""

CLEAN_CTE = f"""clean AS (
    SELECT min(txn_id) AS txn_id, {format_each("{c} + 0.0 AS {c}", INPUTS)}, fraud
    FROM card_txns WHERE {VALID} AND fraud IN (0, 1) GROUP BY ALL)"""

_FITTED_SCALER = ", ".join(
    f"{{feature: '{name}', center: avg({x}), spread: coalesce(nullif(stddev_pop({x}), 0), 1)}}"
    for name, x in _UNSCALED_EXPRESSIONS.items()
)


def fitted_statistics_sql(table: str) -> str:
    """Build SQL that computes the table's feature statistics in the model bundle schema."""
    return f"""(SELECT * FROM {top_outlier_fences(table)}, {amount_statistics_sql(table)},
        (SELECT [{_FITTED_SCALER}] AS scaler FROM {table} t, {amount_statistics_sql(table)}))"""


ENGINEERED_CTES = f"""{CLEAN_CTE},
    engineered AS (SELECT txn_id, fraud, {FEATURES} FROM clean t, {fitted_statistics_sql("clean")})"""


def unpivot_features_sql(table: str, keep: str) -> str:
    """Build SQL that unpivots a `FEATURES` table, naming each outlier flag after its feature."""
    flag_name = "string_split(outlier_columns, ',')[position - 29] || '_is_outlier'"
    return f"""(SELECT * REPLACE (CASE WHEN feature LIKE 'outlier%' THEN {flag_name} ELSE feature END
        AS feature) FROM {cells(table, FEATURE_COLUMNS, f"{keep}, outlier_columns")})"""


def tree_scoring_ctes(table: str, key: str, bundle_filter: str) -> str:
    """Build CTEs that score the valid rows of `table` with the bundles matching `bundle_filter`.

    Requires WITH RECURSIVE. `leaves` holds each row's leaf value per tree, and `scores` holds
    the predictions.
    """
    return f"""
    bundles AS (SELECT * FROM model_bundles WHERE {bundle_filter}),
    valid_rows AS MATERIALIZED (SELECT * FROM {table} WHERE {VALID}),
    derived AS (SELECT {key}, bundle_id, {FEATURES} FROM valid_rows t, bundles),
    inputs AS MATERIALIZED {unpivot_features_sql("derived", f"{key}, bundle_id")},
    nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS pos, unnest(nodes, recursive := true)
        FROM model_trees),
    walk AS (
        SELECT {key}, bundle_id, tree_id, tree_no, 0 AS pos
        FROM derived JOIN model_trees USING (bundle_id)
        UNION ALL
        SELECT {key}, bundle_id, tree_id, tree_no,
            CASE WHEN coalesce(x, 0) < cut THEN left_pos ELSE right_pos END
        FROM walk JOIN nodes USING (tree_id, pos)
        LEFT JOIN inputs USING ({key}, bundle_id, feature) WHERE leaf IS NULL),
    leaves AS (
        SELECT {key}, bundle_id, tree_no, leaf
        FROM walk JOIN nodes USING (tree_id, pos) WHERE leaf IS NOT NULL),
    scores AS (
        SELECT {key}, 1 / (1 + exp(-(base_margin + total))) AS p, round(p, 6) AS probability,
            (p >= coalesce(bundles.threshold, 0.5))::INT AS prediction, prediction = 1 AS is_fraud,
            coalesce(bundles.threshold, 0.5) AS threshold, model_version
        FROM (SELECT {key}, bundle_id, sum(leaf) AS total FROM leaves GROUP BY ALL)
        JOIN bundles USING (bundle_id))"""


LATEST_BUNDLE_FILTER = "bundle_id = (SELECT max(bundle_id) FROM model_bundles)"
PSI_BAND = """CASE WHEN psi >= 0.2 THEN 'high' WHEN psi >= 0.1 THEN 'mild'
    WHEN psi IS NOT NULL THEN 'stable' END AS band"""


def psi_sql(binned_table: str, keys: str) -> str:
    """Build SQL for n_reference, n_new and psi per group from (keys, is_new, bin, x) rows."""
    return f"""(SELECT {keys}, sum(n_old)::BIGINT AS n_reference, sum(n)::BIGINT AS n_new,
            CASE WHEN n_reference > 0 AND n_new > 0 THEN round(sum((q - p) * ln(q / p)), 6) END
                AS psi
        FROM (SELECT *, greatest(n_old / (sum(n_old) OVER series + 1e-8), 1e-8) AS p,
                greatest(n / (sum(n) OVER series + 1e-8), 1e-8) AS q
            FROM (SELECT {keys}, bin, count(x) FILTER (NOT is_new) AS n_old,
                count(x) FILTER (is_new) AS n FROM {binned_table} GROUP BY ALL)
            WINDOW series AS (PARTITION BY {keys}))
        GROUP BY {keys})"""
