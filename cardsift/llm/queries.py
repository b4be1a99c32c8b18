"""Queries that run each corpus operator on a full table. Every query takes `(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Token ids and spans are returned
as checksums, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.decontamination import contamination_report
from cardsift.llm.language import LanguageModel
from cardsift.llm.packing import split_into_pieces, pack_pieces
from cardsift.llm.quality import QualityModel, compute_document_statistics
from cardsift.llm.search import quantize, search_top_k
from cardsift.llm.simhash import find_near_duplicate_groups
from cardsift.llm.token_files import read_tokens, write_tokens
from cardsift.llm.tokenization import tokenize
from cardsift.llm.toxicity import ToxicityModel
from cardsift.session import set_defaults
from cardsift.sources.folders import new_run, materialize
from cardsift.sources.tables import TaskSize, read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1
FILE_END_ID = 2
# `documents` has no repository column, so use `doc_id` as the repository and `source` as the owner.
OWNERSHIP_COLUMNS = {"owner": "source", "repository": "doc_id"}

# At Spark's default limit of 64 MB per batch, a Python worker uses several times that in memory.
_TEXT_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Brute-force equivalent of `nearest_embeddings` in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
pairs AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM pairs
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5"""


def documents(
    spark: SparkSession, data_dir: str, task_size: TaskSize | None = TaskSize.HEAVY
) -> DataFrame:
    """Read the `documents` table and lower the session's Arrow batch size unless already set."""
    set_defaults(spark, _TEXT_DEFAULTS)
    return read_table(spark, data_dir, "documents", task_size)


def is_holdout(n_folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC-32 of its id.

    Documents with a null id are also held out.
    """
    doc_fold = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return (F.coalesce(doc_fold, F.lit(fold)) == fold).alias("held_out")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_holdout())


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return ToxicityModel.fit(
        documents(spark, data_dir, None), read_training_labels(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token shards and read back each document's position in them."""
    with new_run(spark, output) as run:
        write_tokens(tokenize(documents(spark, data_dir), FILE_END_ID), run)
    return read_tokens(run).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences."""
    scores = train_toxicity_model(spark, data_dir).score(
        documents(spark, data_dir), threshold=0.5
    )
    return scores.select("doc_id", is_holdout(), "score", "predicted", "sentences")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th id, quantizing to 1/256 units."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return search_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of good quality. A low threshold keeps borderline cases."""
    statistics = materialize(compute_document_statistics(documents(spark, data_dir)))
    model = QualityModel.fit(statistics, read_training_labels(spark, data_dir))
    scores = model.score(statistics, threshold=0.3)
    return scores.select("doc_id", is_holdout(), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage and how closely it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return contamination_report(documents(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    held_out = is_holdout(n_folds=4, fold=2)
    model = LanguageModel.fit(documents(spark, data_dir, None).filter(~held_out))
    predictions = model.predict(documents(spark, data_dir))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = split_into_pieces(
        tokenize(documents(spark, data_dir), SEQUENCE_END_ID), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
