"""DuckDB SQL equivalents of the variance and correlation feature selection filters."""

from cardsift.queries.profiling_sql import correlation
from cardsift.queries.shared_sql import ENGINEERED_CTES, unpivot_features_sql

_MELTED = f"{ENGINEERED_CTES}, melted AS MATERIALIZED {unpivot_features_sql('engineered', 'txn_id')}"

FEATURE_VARIANCES = f"""
WITH {_MELTED}
SELECT position AS feature_no, feature, var_pop(x) AS variance, var_pop(x) > 0.01 AS kept
FROM melted GROUP BY ALL"""

FEATURE_REDUNDANCY = f"""
WITH {_MELTED},
pairs AS (
    SELECT a.position, a.feature, b.position AS partner_no, b.feature AS partner,
        CASE WHEN b.position < a.position THEN abs({correlation("a.x", "b.x")}) END AS strength
    FROM melted a JOIN melted b ON a.txn_id = b.txn_id AND b.position <= a.position
    GROUP BY a.position, a.feature, b.position, b.feature)
SELECT position AS feature_no, feature, max(strength) AS max_abs_correlation,
    coalesce(max(strength) <= 0.95, true) AS kept,
    arg_min(partner, partner_no) FILTER (strength > 0.95) AS first_partner
FROM pairs GROUP BY ALL"""
