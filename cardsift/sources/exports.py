"""Parse labelled CSV exports containing the 30 inputs and the label in a fixed order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql, text
from cardsift.schema import INPUTS, LABEL

EXPORT_FIELDS = (*INPUTS, LABEL)
EXPORT_SCHEMA = ", ".join(f"{name} double" for name in EXPORT_FIELDS)

_FIELD_PATTERN = (
    f"""[ "]*+(?:{text.DECIMAL_PATTERN}|{'|'.join(text.NULL_MARKERS)})?+[ "]*+"""
)
_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_FIELDS) - 1}}}\r?"


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Add `status` and the typed fields to each line, skipping headers and blank lines.

    `status` is 'malformed' (all fields null) unless the line has exactly the expected fields,
    each a finite number or missing, and a label of 0, 1 or null. Other lines are 'incomplete'
    if a field is missing, and 'ok' otherwise.
    """
    line = F.col("line_text")
    record = F.from_csv(
        F.translate(line, ' "\r', ""), EXPORT_SCHEMA, {"nullValue": "NaN"}
    )
    fields_sql = sql.array(f"record.{name}" for name in EXPORT_FIELDS)
    status_sql = f"""case
        when record is null or record.{LABEL} not in (0, 1) then 'malformed'
        when greatest(array_max(fields), -array_min(fields)) = double('inf') then 'malformed'
        when size(array_compact(fields)) < {len(EXPORT_FIELDS)} then 'incomplete'
        else 'ok' end"""
    return (
        lines_df.filter((F.col("line_no") != 1) & text.has_content(line))
        .withColumn("record", F.when(text.is_full_match(line, _LINE_PATTERN), record))
        .withColumn("fields", F.expr(fields_sql))
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *map(sql.quote, lines_df.columns),
            "status",
            *[
                f"if(status = 'malformed', null, record.{name}) as {name}"
                for name in INPUTS
            ],
            f"if(status = 'malformed', null, int(record.{LABEL})) as {LABEL}",
        )
    )
