"""Read and write uploaded CSV files, each with its own header and column order.

Spark's CSV reader applies one column order to every file in a folder, so uploads are read as
text lines and parsed against their own header. No step collects a whole file in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql, text
from cardsift.plans.lookup import join_lookup
from cardsift.plans.staging import checkpointed
from cardsift.schema import EXTERNAL_NAMES, INPUTS

LINES_PER_PART = 1_000_000

_REQUIRED_COLUMNS = tuple(EXTERNAL_NAMES[name] for name in INPUTS)
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_BYTES_PER_LAYOUT = 80


def read_headers(lines: DataFrame) -> DataFrame:
    """Return (file_id, header, names) per file; `names` is empty if the header is unreadable."""
    is_header = F.col("line_no") == 1
    first_line = F.min_by("line_text", "line_id")
    header = text.strip_carriage_return(
        F.regexp_replace(first_line, _BYTE_ORDER_MARK, "")
    )
    headers = lines.filter(is_header).groupBy("file_id").agg(header.alias("header"))
    return (
        lines.select("file_id")
        .distinct()
        .join(headers, "file_id", "left")
        .withColumn(
            "names", F.coalesce(text.parse_csv_fields(F.col("header")), F.array())
        )
    )


def read_records(lines: DataFrame) -> DataFrame:
    """Parse non-blank data lines into `fields`, which is null if the quoting is malformed."""
    line = F.col("line_text")
    return (
        lines.filter((F.col("line_no") != 1) & text.has_content(line))
        .withColumn("line_text", text.strip_carriage_return(line))
        .withColumn("fields", text.parse_csv_fields(line))
    )


def read_file_layouts(
    lines: DataFrame, columns: Sequence[str] = _REQUIRED_COLUMNS
) -> DataFrame:
    """Return each file's header, the positions of `columns` (`places`) and `missing_columns`.

    Name matching is exact and case-sensitive. Positions are 1-based; 0 marks a missing column.
    """
    expected = sql.array(map(sql.string, columns))
    return checkpointed(
        read_headers(lines).selectExpr(
            "file_id",
            "header",
            "size(names) as n_fields",
            f"transform({expected}, name -> int(array_position(names, name))) as places",
            f"array_except({expected}, names) as missing_columns",
        )
    )


def read_records_with_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join records to their file's layout; `problem` is 'bad_quoting', 'field_count' or null."""
    positions = layouts.select("file_id", "n_fields", "places")
    size_bytes = (
        positions.agg(F.sum(_BYTES_PER_LAYOUT + 4 * F.size("places"))).first()[0] or 0
    )
    problem = F.when(F.isnull("fields"), "bad_quoting").when(
        F.size("fields") != F.col("n_fields"), "field_count"
    )
    records = join_lookup(read_records(lines), positions, ["file_id"], size_bytes)
    return records.withColumn("problem", problem)


def field_at(position: Column) -> Column:
    """Return a trimmed field of a `read_records_with_layout` row, or null for position 0."""
    return F.trim(F.get("fields", position - 1))


def parse_upload_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add the 30 input columns to every record, with null for values that cannot be parsed.

    `problem` says why a whole line failed: 'missing_columns', 'bad_quoting' or 'field_count'.
    """
    problem = F.when(F.array_contains("places", 0), "missing_columns").otherwise(
        F.col("problem")
    )
    inputs = F.transform("places", lambda position: text.number(field_at(position)))
    return (
        read_records_with_layout(lines, layouts)
        .withColumn("problem", problem)
        .withColumn("inputs", F.when(F.isnull("problem"), inputs))
        .selectExpr(
            *map(sql.quote, lines.columns),
            "problem",
            *[f"inputs[{index}] as {name}" for index, name in enumerate(INPUTS)],
        )
    )


def write_annotated_files(
    records: DataFrame, layouts: DataFrame, columns: Sequence[str], path: str
) -> None:
    """Write each file's records back as CSV with `columns` appended, in their original order.

    A file is split every `LINES_PER_PART` lines into `file_id=<id>/part=<n>` partitions, each
    containing one CSV file that starts with the header.
    """
    body = records.select(
        "file_id",
        F.expr(f"line_no div {LINES_PER_PART}").alias("part"),
        "line_no",
        F.concat_ws(",", "line_text", *columns).alias("line"),
    )
    headers = (
        body.select("file_id", "part")
        .distinct()
        .join(layouts, "file_id")
        .select(
            "file_id",
            "part",
            F.concat_ws(",", "header", *map(F.lit, columns)).alias("line"),
        )
    )
    (
        body.unionByName(headers, allowMissingColumns=True)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_id", "part")
        .text(path)
    )
