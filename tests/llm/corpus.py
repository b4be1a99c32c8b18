"""Small test corpora. All text, including insults and credentials, is synthetic."""

import os
import random
import struct
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsift.llm.tokenization import DEFAULT_VOCABULARY
from cardsift.plans.staging import local_table

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row fingerprint component_id n_winners score verdict predicted findings redacted count"
    " words seed position label ids item statistics lang_pred owner a.b"
).split()

SYLLABLES = "ba ko mi tu ren sal vo di ne pa lu ster".split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return " ".join(sentences)


LONG_TEXT = generate_text(999, 100_000)
# Null ids and texts, blank and very long texts, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "123 … !!"),
    (9005, "Ünïcode İ ΣΑΣ 日本語 😀 é a b \x00 <|endoftext|>"),
    (9006, LONG_TEXT),
    (9007, generate_text(901, 50)),
    (9007, generate_text(901, 50)),
    (9008, generate_text(902, 50)),
    (9008, generate_text(903, 50)),
    (None, generate_text(904, 50)),
    (None, None),
]


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) rows.

    Also adds `n_chars` and the `CONFLICTING_COLUMNS`.
    """
    padded = [(*row, *[None] * (4 - len(row))) for row in rows]
    docs = local_table(
        spark, padded, "doc_id long, text string, lang string, source string"
    )
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns({"n_chars": F.length("text").cast("long"), **extra_columns})


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_tokenizer_path(name: str = DEFAULT_VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(
    text: str | None, end_id: int, name: str = DEFAULT_VOCABULARY
) -> bytes:
    """Encode the whole text directly with `tokenizers`, append `end_id` and pack as uint32."""
    ids = [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
    return struct.pack(f"<{len(ids)}I", *ids)
