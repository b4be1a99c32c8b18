"""Read text files with line numbers, so that bad records can be reported by file and line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsift.plans.lookup import join_lookup
from cardsift.plans.running_totals import with_row_number
from cardsift.plans.staging import checkpointed
from cardsift.sources.folders import materialize

_LINE_BITS = 36
_BYTES_PER_BLOCK = 64


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return (line_id, file_id, line_no, file_path, line_text) for every line of every file.

    Files are numbered in path order and lines from 1, so ids are deterministic. Large files are
    still split into blocks: a line's number is its position within its block plus the line count
    of the file's preceding blocks.
    """
    # The generated ids depend on scan order, so materialize them before aggregating.
    lines_df = materialize(
        spark.read.text(str(input_dir), lineSep="\n").select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    blocks_df = checkpointed(
        lines_df.groupBy("file_path", "block")
        .agg(F.max("place").alias("last_place"), F.count("*").alias("n_lines"))
        .withColumn("last_line", F.sum("n_lines").over(file_window))
    )
    files_df = with_row_number(
        blocks_df.select("file_path").distinct(), ["file_path"], "file_id"
    )
    lookup_bytes = (
        blocks_df.agg(F.sum(F.octet_length("file_path") + _BYTES_PER_BLOCK)).first()[0]
        or 0
    )
    return (
        join_lookup(
            lines_df,
            blocks_df.join(files_df, "file_path"),
            ["file_path", "block"],
            lookup_bytes,
        )
        .withColumn("line_no", F.expr("last_line - (last_place - place)"))
        .withColumn("line_id", F.shiftleft("file_id", _LINE_BITS) + F.col("line_no"))
        .select("line_id", "file_id", "line_no", "file_path", "line_text")
    )
