"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a session, the output of the previous stage, and the directory of input tables.
All stages process texts without truncation and return an empty result for empty input. The first
three pass extra columns through unchanged, regardless of their names; the last ignores them.
"""

from pyspark.sql import DataFrame, SparkSession

from vialflow.llm.mixing import fit_mixture
from vialflow.llm.near_duplicates import drop_near_duplicates
from vialflow.llm.packing import split_into_pieces, pack_pieces
from vialflow.llm.queries import (
    LANGUAGE_WEIGHTS,
    fit_language_classifier,
    read_table,
    select_clean_text,
)
from vialflow.storage import Scratch, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents by resampling towards those labelled as clean.

    Null and blank texts are also dropped. Duplicate rows are kept or dropped together, and ties
    at the cutoff key are kept.
    """
    return select_clean_text(docs, sf_dir).kept


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps its smallest id, with null ids ordered last. Duplicate rows are reduced to
    one, and texts without words are retained.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample overrepresented languages, capping rates at 1 to avoid reintroducing duplicates.

    A null or empty text counts as one token of no particular language. Duplicate rows share the
    same random draw.
    """
    return fit_mixture(
        docs, fit_language_classifier(spark, sf_dir), LANGUAGE_WEIGHTS, most_rate=1
    ).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    A null or empty text yields only the end token, and duplicate rows are packed separately.
    Placement among pieces of equal length is not deterministic.
    """
    return pack_pieces(split_into_pieces(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    *filter_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "corpus-pipeline") as scratch:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in filter_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
