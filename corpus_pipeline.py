"""From raw documents to packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the folder of input tables. All but the last preserve the columns of `docs`. Null and empty texts
pass the filters, count as duplicates of each other and are packed as a single end token; empty
input gives empty output. See the operators' docstrings for how ties, null ids and duplicate rows
are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm import queries
from cardsift.llm.decontamination import drop_contaminated
from cardsift.llm.packing import split_into_pieces, pack_pieces
from cardsift.llm.secret_scan import redact_secrets
from cardsift.llm.simhash import drop_near_duplicates
from cardsift.llm.tokenization import tokenize
from cardsift.session import get_session
from cardsift.settings import validate_choice
from cardsift.sources.folders import get_latest_run, new_run, resolve_output_folder
from cardsift.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, updating `n_chars` where the text changes."""
    return redact_secrets(docs, **queries.OWNERSHIP_COLUMNS, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into training sequences.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids) for every piece.
    Use `packing.assemble_sequences` to concatenate the pieces into one row per sequence.
    """
    pieces = split_into_pieces(
        tokenize(docs, queries.SEQUENCE_END_ID), queries.SEQUENCE_TOKENS
    )
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    start_at: str = STAGES[0][0],
) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet for the next stage to read.

    A stage's output is published under `<output>/<name>` once complete. After a failure, use
    `start_at` to resume at that stage from the previous stage's latest published output.
    """
    root = resolve_output_folder(spark, output)
    stage_names = [name for name, _ in STAGES]
    validate_choice("stage", start_at, *stage_names)
    docs = queries.documents(spark, sf_dir)
    if start_index := stage_names.index(start_at):
        docs = read_stage(spark, root.path, stage_names[start_index - 1])
    for name, stage in STAGES[start_index:]:
        with new_run(spark, (root / name).path) as folder:
            docs = folder.write_table("rows", stage(spark, docs, sf_dir))
    return docs


def read_stage(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a stage's latest published output."""
    return get_latest_run(spark, f"{output}/{name}").read_table("rows")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from a shell or through `spark-submit`, and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output")
    parser.add_argument("--start-at", choices=dict(STAGES), default=STAGES[0][0])
    args = parser.parse_args(argv)
    spark = get_session()
    run(spark, args.input, args.output, args.start_at)
    for name, _ in STAGES:
        print(f"{name}: {read_stage(spark, args.output, name).count()} rows")


if __name__ == "__main__":
    main()
