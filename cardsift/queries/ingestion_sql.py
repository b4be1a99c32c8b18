"""DuckDB SQL reference queries for ingestion."""

from cardsift.queries.shared_sql import DECIMAL, VALID, format_each, finite
from cardsift.schema import EXTERNAL_NAMES, INPUTS

_IS_NON_BLANK = r"regexp_matches(line_text, '[^ \t\n\x0B\f\r]')"
_NULL_TOKENS = "('', 'NA', 'NaN', 'null')"
_FIELD = r'("([^"]|"")*"|[^",]*)'
_JSON_STRING = r'"([^"\\]|\\.)*"'
_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def number(field: str, pattern: str = DECIMAL) -> str:
    parsed = finite(f"try_cast({field} AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({field}, '{pattern}') THEN {parsed} END)"


INGESTED_LINES = rf"""
WITH split AS (
    SELECT line_id, file_id, line_no,
        [trim(f, ' "') FOR f IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS fields
    FROM export_lines WHERE line_no <> 1 AND {_IS_NON_BLANK}),
checked AS (
    SELECT *, [{number("f")} FOR f IN fields] AS xs,
        len([f FOR f IN fields IF f IN {_NULL_TOKENS}]) AS n_missing,
        CASE WHEN len(fields) <> 31 OR list_count(xs) + n_missing <> 31 OR xs[31] NOT IN (0, 1)
            THEN 'malformed' WHEN n_missing > 0 THEN 'incomplete' ELSE 'ok' END AS status,
        CASE WHEN status <> 'malformed' THEN xs END AS kept
    FROM split)
SELECT line_id, file_id, line_no, status, {format_each("kept[{n}] AS {c}", INPUTS)}, kept[31]::INT AS fraud
FROM checked"""

UPLOAD_FIELDS = rf"""
stripped AS (
    SELECT * REPLACE (regexp_replace(CASE WHEN line_no = 1
        THEN regexp_replace(line_text, '^\x{{FEFF}}', '') ELSE line_text END, '\r$',
            '') AS line_text)
    FROM upload_lines),
split AS (
    SELECT line_id, file_id, line_no,
        CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN
            [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] END AS fields
    FROM stripped WHERE {_IS_NON_BLANK}),
headers AS (SELECT file_id, fields AS names FROM split WHERE line_no = 1),
records AS (SELECT * FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 1)"""

COLUMN_TYPES = f"""
WITH {UPLOAD_FIELDS},
texts AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, trim(unnest(fields), ' ') AS f
    FROM records WHERE len(fields) = len(names)),
typed AS (
    SELECT *, {number("f")} AS x, CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN f END AS whole
    FROM texts WHERE f NOT IN {_NULL_TOKENS})
SELECT file_id, column_no, column_name, count(f) AS n_values, count(f) - count(x) AS n_not_numeric,
    CASE WHEN count(f) = 0 THEN 'empty' WHEN count(x) < count(f) THEN 'string'
        WHEN count(try_cast(whole AS INT)) = count(f) THEN 'int'
        WHEN count(try_cast(whole AS BIGINT)) = count(f) THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM (SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM headers)
LEFT JOIN typed USING (file_id, column_no) GROUP BY ALL"""

_EXTRACTED_INPUTS = ", ".join(
    number(f"arg_max_null(text, id) FILTER (key = '{external_name}')", _JSON_NUMBER)
    + f" AS {name}"
    for name, external_name in EXTERNAL_NAMES.items()
)

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject them explicitly.
REQUEST_RECORDS = rf"""
documents AS MATERIALIZED (
    SELECT request_id, received_at, endpoint,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') AND NOT regexp_matches(
            regexp_replace(body, '{_JSON_STRING}', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]')
        THEN body END::JSON AS document
    FROM (SELECT DISTINCT * FROM score_requests)),
envelopes AS (
    SELECT request_id, received_at, endpoint,
        CASE WHEN endpoint = '/predict' AND document IS NOT NULL THEN [document]
            WHEN endpoint = '/predict/batch' AND json_type(document, '$.transactions') = 'ARRAY'
            THEN json_extract(document, '$.transactions[*]') END AS items
    FROM documents),
items AS (
    SELECT request_id, (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS item
    FROM envelopes),
members AS (
    SELECT request_id, item_no, member.key, member.id, member.value ->> '$' AS text
    FROM items, json_each(item) member WHERE json_type(item) = 'OBJECT'),
records AS (
    SELECT request_id, item_no, {_EXTRACTED_INPUTS}
    FROM items LEFT JOIN members USING (request_id, item_no) GROUP BY ALL)"""

PARSED_REQUESTS = f"""
WITH {REQUEST_RECORDS}
SELECT request_id, item_no, {VALID} AS valid, {", ".join(INPUTS)} FROM records"""
