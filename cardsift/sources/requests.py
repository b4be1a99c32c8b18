"""Parse JSON scoring requests from the single-record and batch endpoints.

Most bodies contain only unquoted numbers and take a fast path that parses directly to doubles.
The rest are reparsed with every value as a string, so that quoted numbers are accepted and a bad
field does not invalidate its record or request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql, text
from cardsift.schema import BATCH_ENDPOINT, EXTERNAL_NAMES, INPUTS, SINGLE_ENDPOINT

_FIELDS = [EXTERNAL_NAMES[name] for name in INPUTS]
_DOUBLE_SCHEMA = ", ".join(f"{field} double" for field in _FIELDS)
_STRING_SCHEMA = ", ".join(f"{field} string" for field in _FIELDS)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OPENING_WITH_BRACKET = r'"(?:[\[{]|\\u00[57][bB])'


def _parse_with_sentinel(body_column: str, schema: str) -> Column:
    """Parse a body as the first element of an array whose second element is a sentinel.

    Spark's parser ignores trailing content after the first JSON value. The sentinel (`seal`), a
    hash of the body, is parsed as the second element only if the body is exactly one value.
    """
    prefix, separator, suffix = map(F.lit, ('{"items":[', ',{"seal":"', '"}]}'))
    return F.from_json(
        F.concat(prefix, body_column, separator, F.xxhash64(body_column), suffix),
        f"items array<struct<{schema}, seal string>>, corrupt string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
    )


def _extract_verified_object(parsed_column: str, body_column: str) -> Column:
    """Return the parsed body if it is exactly one object matching the schema, otherwise null."""
    return F.expr(f"""if(
        {parsed_column}.corrupt is null and size({parsed_column}.items) = 2
            and get({parsed_column}.items, 1).seal = string(xxhash64({body_column})),
        get({parsed_column}.items, 0), null)""")


def _select_by_endpoint(single: Column, batch: Column) -> Column:
    endpoint = F.col("endpoint")
    return F.when(endpoint == SINGLE_ENDPOINT, single).when(
        endpoint == BATCH_ENDPOINT, batch
    )


def _with_numeric_records(requests_df: DataFrame) -> DataFrame:
    """Add the parsed body (`plain`) and its records (`numbers`) if inputs are unquoted numbers."""
    record = F.col("plain").dropFields("transactions", "seal")
    numeric_records = _select_by_endpoint(F.array(record), F.col("plain.transactions"))
    schema = f"{_DOUBLE_SCHEMA}, transactions array<struct<{_DOUBLE_SCHEMA}>>"
    return (
        requests_df.withColumn("parsed", _parse_with_sentinel("body", schema))
        .withColumn("plain", _extract_verified_object("parsed", "body"))
        .withColumn("numbers", F.when(F.isnotnull("plain"), numeric_records))
    )


def _with_record_json(requests_df: DataFrame) -> DataFrame:
    """Add each record's JSON (`texts`) for bodies that the numeric fast path could not parse."""
    # With a string schema, an object or array is indistinguishable from a string containing its
    # JSON. No relevant string starts with a bracket, so masking that bracket disambiguates them.
    body = F.regexp_replace(
        F.btrim("body", F.lit(" \t\r\n")), _STRING_OPENING_WITH_BRACKET, '"_'
    )
    batch_json = F.col("loose.transactions")
    items = F.when(
        batch_json.startswith("["),
        F.from_json(batch_json, "array<string>", _STRICT_JSON_OPTIONS),
    )
    return (
        requests_df.withColumn("body", F.when(F.isnull("plain"), body))
        .withColumn("parsed", _parse_with_sentinel("body", "transactions string"))
        .withColumn("loose", _extract_verified_object("parsed", "body"))
        .withColumn(
            "texts",
            F.when(F.isnotnull("loose"), _select_by_endpoint(F.array("body"), items)),
        )
    )


def flatten_requests(
    requests_df: DataFrame, max_records: int | None = None
) -> DataFrame:
    """Explode requests into one row per record, with a 0-based `item_no` and the 30 inputs.

    An input is null unless it is a finite JSON number, quoted or unquoted. A rejected request
    produces one row with `item_no` -1 and a `rejection`: 'unknown_endpoint', 'bad_body',
    'empty_batch' or, above `max_records`, 'batch_too_large'. Columns other than `body` are
    preserved. Supports batch and streaming DataFrames, without a shuffle.
    """
    n_records = F.coalesce(F.array_size("numbers"), F.array_size("texts"))
    rejection = (
        F.when(
            ~F.col("endpoint").isin(SINGLE_ENDPOINT, BATCH_ENDPOINT), "unknown_endpoint"
        )
        .when(n_records.isNull(), "bad_body")
        .when(n_records == 0, "empty_batch")
        .when(n_records > F.lit(max_records), "batch_too_large")
    )
    records = "arrays_zip(coalesce(numbers, array()), coalesce(texts, array()))"
    raw_json = F.col("record.1")
    fields = F.when(
        raw_json.startswith("{"),
        F.from_json(raw_json, _STRING_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    fallback_values = F.transform(
        F.expr(sql.array(f"fields.{field}" for field in _FIELDS)),
        lambda field: text.number(field, text.JSON_NUMBER_PATTERN),
    )
    input_exprs = [
        f"coalesce(record.`0`.{field}, read[{index}]) as {name}"
        for index, (name, field) in enumerate(zip(INPUTS, _FIELDS))
    ]
    request_columns = [
        *(sql.quote(name) for name in requests_df.columns if name != "body"),
        "rejection",
    ]
    return (
        _with_record_json(_with_numeric_records(requests_df))
        .withColumn("rejection", rejection)
        .selectExpr(
            *request_columns,
            f"posexplode_outer(if(rejection is null, {records}, null)) (at, record)",
        )
        .withColumn("fields", fields)
        .withColumn("read", F.when(F.isnotnull("fields"), fallback_values))
        .selectExpr(*request_columns, "coalesce(at, -1) as item_no", *input_exprs)
        .selectExpr(
            *request_columns,
            "item_no",
            *[f"{sql.finite(name)} as {name}" for name in INPUTS],
        )
    )
