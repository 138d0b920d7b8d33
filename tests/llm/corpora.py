"""Small test corpora. All words, texts and ids are synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from vialflow.llm.tokens import DEFAULT_TOKENIZER

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bWORDS",
    "Ärger ärger\u00a0and\u2003wide 😀 spaces\x85",
    "it's  a\n\n<|endoftext|> trap, isn't.it?  \n x\x00y ",
]

INVALID_VECTORS = [None, [1.0, None], [1.0, np.nan], [-np.inf, 1.0], [np.inf]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key group node block size rank count weight luck profile rate length piece ids start "
    "slot shard digest text_hash token example rule host vector code _salt _word _pieces"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str) -> str:
    return text.translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))


def reference_ngram_features(text: str) -> list:
    """Return the n-gram models' features before hashing. Consecutive repeated words become None."""
    words = text.split()
    unigrams = [
        None if word == previous else word
        for previous, word in zip(["", *words], words)
    ]
    suffixes = [word.encode()[-2:] for word in words]
    return [*unigrams, *zip(["", *unigrams], unigrams), *suffixes]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdklmnrst"
) -> str:
    """Generate short words from `alphabet`, giving a mix of frequent and rare words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def with_edge_case_rows(
    texts: Iterable[str | None], long_words: int = 30_000
) -> list[tuple]:
    """Assign ids and append edge cases, a very long text, a duplicate row and a null-id row."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, random_text(random.Random(0), long_words)])
    )
    return [*rows, rows[0], (None, "a text without an id")]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def make_labelled_embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `vec_id`, `embedding` and `label`, plus the conflicting columns."""
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def library_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
