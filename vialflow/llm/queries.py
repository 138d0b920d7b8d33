"""Corpus jobs with their production settings. Each reads Parquet tables from a single folder.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) for a subset of
the documents, `pages` (page_id, url) and `embeddings` (vec_id, embedding, label).
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from vialflow.llm.fingerprints import with_fingerprint
from vialflow.llm.hard_negatives import mine_hard_negatives
from vialflow.llm.mixing import DomainClassifier, fit_domain_classifier, fit_mixture
from vialflow.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from vialflow.llm.neighbours import build_index
from vialflow.llm.packing import split_into_pieces, pack_pieces
from vialflow.llm.quality import (
    ImportanceModel,
    Selection,
    fit_importance_model,
    resample,
)
from vialflow.llm.repeats import longest_repeats, remove_repeated_passages
from vialflow.llm.sharding import write_shards
from vialflow.llm.suffix_tree import fit_suffix_tree
from vialflow.llm.token_files import read_token_files, write_token_files
from vialflow.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from vialflow.llm.vector_codes import train_codebooks
from vialflow.operators.skew import with_group_aggregates
from vialflow.storage import materialize, new_scratch_path

SHARDS = [f"shard-{number:03d}" for number in range(64)]
NEAR_DUPLICATE_CONFIG = SimilarityConfig(threshold=Fraction(85, 100), shingle_words=3)
URL_RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}

# The temperature scales log weights to an eight-word passage. The shares are sampling fractions.
QUALITY_TEMPERATURE = 32
QUALITY_SHARES = [Fraction(1, 10), Fraction(1, 2)]

PASSAGE_WORDS = 20
ANCHOR_INTERVAL = 50

# Number of labelled documents used to train a classifier. All other statistics use the full corpus.
DEFAULT_SAMPLE_SIZE = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to `SHARDS`, read it back and return each document's slot and shard."""
    documents = read_table(spark, folder, "documents")
    sharded = write_shards(documents, new_scratch_path(spark, "shards"), SHARDS)
    return sharded.select("doc_id", "slot", "shard", crc32("text").alias("text_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates using `NEAR_DUPLICATE_CONFIG` and flag the document to keep per group."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_CONFIG
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences and return the position of each document piece."""
    return pack_pieces(
        split_into_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fitted with a 10% holdout.

    The `held_out` split is chosen by a checksum of the id and includes documents with a null id.
    """
    documents = read_table(spark, folder, "documents")
    id_text = coalesce(col("doc_id").cast("string"), lit(""))
    held_out = crc32(id_text.cast("binary")) % 10 == 0
    tree = fit_suffix_tree(documents.filter(~held_out))
    return tree.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages as allowed or blocked, by `URL_RULES` or by similarity to the URLs they match."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return a locality-sensitive fingerprint per document: larger text edits change it more."""
    return with_fingerprint(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint"
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and sample membership, targeting clean labelled text.

    `kept` flags a sample sized to the number of documents that score as clean. `least_share` is
    the smallest fraction in `QUALITY_SHARES` whose sample includes the document.
    """
    selection = select_clean_text(read_table(spark, folder, "documents"), folder)
    return selection.verdicts.withColumn(
        "least_share", selection.least_share(QUALITY_SHARES)
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(embeddings.filter(col("vec_id") % 100 == 0))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and return document locations and checksums."""
    output_path = new_scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), output_path, end_id=2)
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document sampling rates that match `LANGUAGE_WEIGHTS` at the same corpus size."""
    documents = read_table(spark, folder, "documents")
    return fit_mixture(
        documents, fit_language_classifier(spark, folder), LANGUAGE_WEIGHTS
    ).rates


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of words removed as repeats and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), PASSAGE_WORDS
    )
    normalized = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def repeat_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate length of each document's longest passage that also occurs elsewhere."""
    return longest_repeats(read_table(spark, folder, "documents"), PASSAGE_WORDS)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine training triplets for each vector whose id is divisible by `ANCHOR_INTERVAL`."""
    embeddings = read_table(spark, folder, "embeddings")
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_INTERVAL == 0)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's hex code, its quantization error and the total error for its label."""
    embeddings = read_table(spark, folder, "embeddings")
    codebooks = train_codebooks(embeddings)
    encoded = codebooks.encode(embeddings).select("vec_id", "label", "code", "error")
    codes = materialize(encoded, "codes")
    label_error = F.sum("error").alias("label_error")
    return with_group_aggregates(
        codes, ["label"], label_error, spread_by="vec_id"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def select_clean_text(raw: DataFrame, folder: str, seed: int = 0) -> Selection:
    return resample(
        raw,
        fit_clean_text_model(raw, folder),
        seed=seed,
        temperature=QUALITY_TEMPERATURE,
    )


def fit_clean_text_model(
    raw: DataFrame, folder: str, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> ImportanceModel:
    """Fit an importance model of high-quality, non-toxic labelled documents against `raw`."""
    is_clean = "quality = 1 AND toxic IS DISTINCT FROM 1"
    return fit_importance_model(
        sample_labelled_documents(raw.sparkSession, folder, is_clean, sample_size), raw
    )


def fit_language_classifier(
    spark: SparkSession, folder: str, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> DomainClassifier:
    """Train a language classifier on the text and `lang` of documents labelled as high quality."""
    training_df = sample_labelled_documents(spark, folder, "quality = 1", sample_size)
    return fit_domain_classifier(training_df, list(LANGUAGE_WEIGHTS), label="lang")


def sample_labelled_documents(
    spark: SparkSession, folder: str, condition: str, sample_size: int
) -> DataFrame:
    """Return documents whose labels match `condition`, downsampled to about `sample_size` if needed.

    Sampling is by id hash. The size limit allows the ids to be broadcast, so no text is shuffled.
    """
    ids = read_table(spark, folder, "labels").filter(condition).select("doc_id")
    sampled_ids = ids.filter(
        pmod(xxhash64("doc_id"), lit(max(ids.count(), 1))) < sample_size
    )
    documents = read_table(spark, folder, "documents")
    return documents.join(broadcast(sampled_ids.distinct()), "doc_id", "left_semi")
