"""DuckDB SQL equivalent of the data preparation job for CSV exports.

SQL cannot reproduce the random split, so it is supplied as a `splits` table (line_id, split_name).
"""

from cardsift.queries.ingestion_sql import INGESTED_LINES
from cardsift.queries.shared_sql import FEATURES, VALID, fitted_statistics_sql
from cardsift.schema import INPUTS

PREPARED_LINES = f"""
WITH marked AS MATERIALIZED (
    SELECT *, line_id AS txn_id, CASE WHEN NOT {VALID} THEN 'invalid'
        WHEN split_name = 'train' AND line_id > min(line_id) OVER copies THEN 'repeat'
        ELSE 'kept' END AS outcome
    FROM ({INGESTED_LINES}) LEFT JOIN splits USING (line_id) WHERE fraud IN (0, 1)
    WINDOW copies AS (PARTITION BY split_name, fraud, {", ".join(INPUTS)})),
kept AS MATERIALIZED (FROM marked WHERE outcome = 'kept'),
train AS (FROM kept WHERE split_name = 'train'),
derived AS (SELECT line_id, {FEATURES} FROM kept t, {fitted_statistics_sql("train")})
SELECT * FROM (SELECT line_id, fraud, split_name, outcome FROM marked)
LEFT JOIN derived USING (line_id)"""
