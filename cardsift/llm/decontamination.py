"""Detect benchmark contamination in training text using spaced seeds, allowing word substitutions.

A seed is a hash of the words selected by a fixed mask, ignoring those in its gaps. Documents and
benchmark items are joined on their seeds, and each candidate match is verified by comparing its
context word by word. The masks guarantee that every valid overlap has at least one matching seed.

The corpus is scanned once, using only built-in Spark functions. A fixed-size Bloom filter removes
99% of non-matching seeds before the join for benchmarks of up to two million words. Larger
benchmarks raise the false positive rate, but the join result is still exact.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.llm.rows import (
    HASHED_ROW_BYTES,
    measure_and_join,
    broadcast_or_salted_join,
    with_row_key,
    row_key,
)
from cardsift.plans import lookup
from cardsift.sources.folders import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
BLOOM_FILTER_SLOTS = 2**20
STRETCH_WORDS = 512


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration for overlap detection.

    An overlap is `window` consecutive words with at most `substitutions` mismatches. In a mask,
    1 marks a hashed word. The first mask has no gaps and also detects items shorter than a window,
    which must match exactly and in full.
    """

    masks: tuple[str, ...] = ("11111", "1101011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if "0" in self.masks[0] or not max(map(len, self.masks)) <= self.window <= 32:
            raise ValueError(
                "Give a gapless mask first, and a window of up to 32 that fits all"
            )
        placements = [
            {shift + offset for offset in self.places(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap whose words {mismatches} are swapped"
                )

    @staticmethod
    def places(mask: str) -> list[int]:
        return [offset for offset, bit in enumerate(mask) if bit == "1"]

    @property
    def reach(self) -> range:
        """Word offsets, relative to a seed's start, covered by the windows containing the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return (doc_id, item_id, start, end, item_start, similarity) per document-item alignment.

    `benchmark` must have `item_id` and `text` columns. Words are lowercased runs of letters and
    digits, and positions are zero-based word indices. The span [`start`, `end`) covers the verified
    seeds, and `similarity` is the fraction of matching words in its best window.

    Null texts, empty texts and items shorter than the first mask never match. Null IDs are
    preserved, duplicate rows are reported once, and an empty input produces no rows.
    """
    overlaps = _compute_overlaps(docs, benchmark, seeds)
    return overlaps.select("key.doc_id", *overlaps.drop("key").columns)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, longest_overlap, similarity) per row of `docs`.

    Aggregates `find_overlaps`, with zeros for clean documents. Duplicate rows are preserved.
    """
    summary = (
        _compute_overlaps(docs, benchmark, seeds)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max(F.col("end") - F.col("start")).alias("longest_overlap"),
            F.max("similarity").alias("similarity"),
        )
    )
    report = measure_and_join(docs.select(row_key()), summary, ["key"], "left").fillna(
        0
    )
    return report.selectExpr(
        "key.doc_id", "n_items > 0 as contaminated", *summary.columns[1:]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows with no match in `find_overlaps`, preserving all columns.

    Item IDs are not needed, so passages shared by several items are deduplicated and checked once.
    """
    contexts = (
        _build_seed_index(benchmark, seeds).drop("item_id", "item_position").distinct()
    )
    match_counts = _find_verified_matches(docs, contexts, seeds).groupBy("key").count()
    joined = measure_and_join(with_row_key(docs), match_counts, ["key"], "left")
    return joined.filter(F.isnull("count")).select("row.*")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    return (
        _find_verified_matches(docs, _build_seed_index(benchmark, seeds), seeds)
        .groupBy("key", "item_id", F.expr("position - item_position as diagonal"))
        .agg(
            F.min("position").alias("start"),
            F.expr("max(position + span) as end"),
            F.min("item_position").alias("item_start"),
            F.expr("max(agreeing / compared) as similarity"),
        )
        .drop("diagonal")
    )


def _build_seed_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each benchmark seed with its context words and comparison length (`compared`)."""
    return _extract_seeds(benchmark.select("item_id", "text"), seeds).selectExpr(
        "seed",
        "item_id",
        "position as item_position",
        f"least(n_words, {seeds.window}) as compared",
        f"{_context_words_sql(seeds)} as item_around",
    )


def _find_verified_matches(
    docs: DataFrame, index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the seed matches within an overlap, with its matching word count (`agreeing`)."""
    index = materialize(index)
    context_size = len(seeds.reach)
    index_bytes = index.count() * (HASHED_ROW_BYTES + 8 * context_size)
    candidates = _apply_bloom_filter(
        _extract_seeds(docs.select(row_key(), "text"), seeds), index
    ).selectExpr(
        "key", "seed", "position", "span", f"{_context_words_sql(seeds)} as around"
    )
    if index_bytes > lookup.BROADCAST_BYTES:
        # Hot key detection reads the candidates again, so materialize to avoid a corpus rescan.
        candidates = materialize(candidates)

    match_bitmask = " | ".join(
        f"if(around[{i}] = item_around[{i}], {1 << i}L, 0L)"
        for i in range(context_size)
    )
    window_match_counts = sql.array(
        f"bit_count(agreement & {(2**seeds.window - 1) << shift}L)"
        for shift in range(context_size - seeds.window + 1)
    )
    # The explode_outer generator prevents Spark from inlining the comparisons into every window.
    return (
        broadcast_or_salted_join(candidates, index, ["seed"], index_bytes)
        .selectExpr("*", f"explode_outer(array({match_bitmask})) as agreement")
        .selectExpr("*", f"array_max({window_match_counts}) as agreeing")
        .filter(f"agreeing >= least({seeds.window - seeds.substitutions}, compared)")
    )


def _apply_bloom_filter(doc_seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter with a blocked Bloom filter in which each seed sets three bits of a 64-bit slot."""
    slot = F.pmod("seed", F.lit(BLOOM_FILTER_SLOTS)).alias("slot")
    seed_bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in (40, 46, 52)
        )
    )
    bloom = index.groupBy(slot).agg(F.bit_or(seed_bits).alias("bits"))
    might_contain = (slot == bloom.slot) & (
        bloom.bits.bitwiseAND(seed_bits) == seed_bits
    )
    return doc_seeds.join(F.broadcast(bloom), might_contain, "left_semi")


def _extract_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per mask placement, with `position`, `span`, `seed` and the text's `n_words`.

    Each row carries only a chunk of the word hashes (`stretch`), padded to cover the seed's
    context, and its offset in that chunk (`at`). This keeps the cost linear in the text length.
    """
    words = F.coalesce(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0), F.array()
    )
    chunk_end_sql = f"least(first + {STRETCH_WORDS - 1}, size(words))"
    padding = -seeds.reach.start
    word_hashes_sql = f"""transform(
        sequence(first - {padding}, {chunk_end_sql} + {seeds.reach[-1]}),
        n -> if(n < 0 or n >= size(words), null, xxhash64(words[n])))"""
    chunks_sql = f"""transform(
        sequence(0, size(words), {STRETCH_WORDS}), first -> struct(first, {chunk_end_sql}, {word_hashes_sql}))"""
    seed_exprs = []
    for mask_index, mask in enumerate(seeds.masks):
        hash_args = ", ".join(
            f"get(stretch, at + {offset})" for offset in seeds.places(mask)
        )
        seed_exprs.append((str(len(mask)), f"xxhash64({mask_index}, {hash_args})"))
    # With nullable words or a non-outer explode, Spark infers a filter that retokenizes every text.
    return (
        texts.withColumn("words", words)
        .withColumn("n_words", F.size("words"))
        .selectExpr("*", f"inline_outer({chunks_sql}) as (first, last, stretch)")
        .drop("text", "words")
        .selectExpr("*", "explode_outer(sequence(first, last)) as position")
        .selectExpr("*", f"position - first + {padding} as at")
        .selectExpr("*", sql.stack(seed_exprs, "span", "seed"))
        .filter("position + span <= n_words")
    )


def _context_words_sql(seeds: SpacedSeeds) -> str:
    """Build SQL for the context words of an `_extract_seeds` row, with nulls outside the text."""
    return sql.array(f"get(stretch, at + {offset})" for offset in seeds.reach)
