"""Classify URLs as allowed or blocked by rule, falling back to character n-gram models.

Two character-level Markov models are trained, one on URLs the rules allow and one on URLs they
block. Each interpolates all orders up to a limit with Witten-Bell smoothing. Unmatched URLs are
classified by their per-character log-likelihood ratio, calibrated on held-out rule-labeled URLs.

Only DataFrame operations are used: the rules and the models are tables, applied with joins.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    from_json,
    inline,
    least,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    var_pop,
    when,
    xxhash64,
)

from vialflow.functions.numbers import or_zero
from vialflow.operators.joins import bloom_semi_join
from vialflow.operators.ordered import first_per_group
from vialflow.operators.skew import find_skewed_keys, salted_join
from vialflow.storage import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
_VERDICTS = (ALLOW, BLOCK)

# Control characters that pad the start and end of every URL.
_START, _END = "\x02", "\x03"

# The base distribution of each model is uniform over this many characters.
_ALPHABET_SIZE = 128

# Keeps the calibration finite when all URLs within each class have the same score.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in _VERDICTS:
            raise ValueError(f"a verdict is one of {_VERDICTS}, not {self.verdict!r}")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    order: int = 4,
    block_above: float = 0.5,
    calibration_folds: int = 5,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_chance`.

    `rules` may be a DataFrame of any size with the fields of `Rule`. Hosts are compared with A-Z
    lowercased. The longest matching rule wins, with ties going to the earlier rule. If none
    matches, the URL is blocked when its `block_chance` exceeds `block_above`. The models use
    `order` characters of context. URLs are deduplicated across pages, and one in
    `calibration_folds` of the rule-labeled URLs is held out from training for calibration.

    A null URL is treated as empty, and any URL without `://` has an empty host and path. If either
    class has no training examples, `block_chance` is 0.5. Every row is classified regardless of
    its id, other columns are ignored, and empty input returns no rows.
    """
    urls = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    with Scratch(pages.sparkSession, "url-models") as scratch:
        is_held_out = pmod(xxhash64("url"), lit(calibration_folds)) == 0
        distinct_urls = scratch.materialize(urls.select("url").distinct())
        examples = scratch.materialize(
            distinct_urls.join(
                _match_rules(distinct_urls, rules, scratch), "url", "left"
            ).select(
                monotonically_increasing_id().alias("example"),
                "*",
                when(~is_held_out, col("ruling")).alias("trains"),
                when(is_held_out, col("ruling")).alias("calibrates"),
            )
        )
        scored = examples.join(_compute_log_ratios(examples, order, scratch), "example")
        scored = materialize(scored.drop("example", "trains"), "url-scores")

    calibrated = scored.withColumn("block_chance", _block_probability(scored))
    scored_pages = _parse_urls(
        salted_join(urls, calibrated, ["url"], spread_by=["page_id"])
    )
    prediction = when(col("block_chance") > block_above, BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruling", prediction).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "log_ratio", "block_chance"
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return urls.withColumns({"host": _ascii_lower(host), "path": path})


def _build_rule_table(
    spark: SparkSession, rules: Sequence[Rule] | DataFrame
) -> DataFrame:
    """Return the first rule per `domain` and path `prefix`, with its `ruling` and order (`place`)."""
    if not isinstance(rules, DataFrame):
        rules_json = lit(json.dumps([asdict(rule) for rule in rules]))
        schema = "array<struct<verdict: string, host: string, path: string>>"
        rules = spark.range(1, numPartitions=1).select(
            inline(from_json(rules_json, schema))
        )
    verdict = col("verdict")
    verdict_error = raise_error(f"a verdict is one of {_VERDICTS}")
    indexed_rules = rules.select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        when(verdict.isin(*_VERDICTS), verdict)
        .otherwise(verdict_error)
        .alias("ruling"),
        monotonically_increasing_id().alias("place"),
    )
    return first_per_group(indexed_rules, ["domain", "prefix"], "place")


def _match_rules(
    urls: DataFrame, rules: Sequence[Rule] | DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each matched `url` with the name (`rule`) and `ruling` of its winning rule.

    Each URL is joined on every suffix of its host, then on every prefix of its path that has the
    length of one of that domain's rules. The cost per URL therefore does not grow with the number
    of rules.
    """
    rules = scratch.materialize(_build_rule_table(urls.sparkSession, rules))
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    def count_labels(host_col: str) -> Column:
        return regexp_count(host_col, lit(r"\.")) + 1

    max_labels = least(
        count_labels("host"),
        lit(rules.agg(F.max(count_labels("domain"))).first()[0] or 1),
    )
    host_suffixes = expr(
        "transform(sequence(1, labels), kept -> substring_index(host, '.', -kept))"
    )
    candidates = (
        _parse_urls(urls)
        .withColumn("labels", max_labels)
        .withColumn("domain", explode(host_suffixes))
    )
    candidates = bloom_semi_join(
        candidates.select("url", "path", "domain"), ["domain"], rules
    )
    candidates = salted_join(candidates, prefix_lengths, ["domain"], spread_by=["url"])
    candidates = candidates.withColumn("length", explode("lengths"))
    candidates = candidates.select(
        "url", "domain", left("path", "length").alias("prefix")
    )
    matches = salted_join(candidates, rules, ["domain", "prefix"], spread_by=["url"])
    rule_name = concat("domain", "prefix")
    named_matches = matches.select("url", rule_name.alias("rule"), "ruling", "place")
    return first_per_group(
        named_matches, ["url"], struct(-length("rule"), "place")
    ).drop("place")


def _compute_log_ratios(examples: DataFrame, order: int, scratch: Scratch) -> DataFrame:
    """Compute each `example`'s mean log-likelihood ratio of the block model to the allow model."""
    padded = concat(lit(_START * order), _ascii_lower(col("url")), lit(_END))
    # The lookahead finds overlapping n-grams in one scan, regardless of URL length.
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."))
    example_ngrams = examples.select(
        "example", "trains", explode(ngrams).alias("ngram")
    )
    counts = scratch.materialize(
        example_ngrams.groupBy("ngram").agg(
            count("*").alias("occurrences"),
            *[
                count_if(col("trains") == verdict).alias(verdict)
                for verdict in _VERDICTS
            ],
        )
    )
    # Spark estimates exploded rows at the size of their source and might broadcast them. Use a
    # left join, whose left side is never broadcast.
    return (
        salted_join(
            example_ngrams.drop("trains"),
            _compute_ngram_log_ratios(counts, order),
            ["ngram"],
            "left",
            spread_by=["example"],
            large=find_skewed_keys(counts, ["ngram"], counted_in="occurrences"),
        )
        .groupBy("example")
        .agg(avg("log_ratio").alias("log_ratio"))
    )


def _compute_ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio for the last character of each `ngram`."""
    suffixes = (
        counts.withColumn("order", explode(sequence(lit(0), lit(order))))
        .withColumn("suffix", right("ngram", col("order") + 1))
        .drop("occurrences")
    )
    # Each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy(left("suffix", length("suffix") - 1))
    suffix_stats = (
        suffixes.groupBy("suffix")
        .agg(*[F.sum(verdict).alias(verdict) for verdict in _VERDICTS])
        .select(
            "suffix",
            *[
                struct(
                    col(verdict).alias("count"),
                    F.sum(verdict).over(context_window).alias("total"),
                    count_if(col(verdict) > 0).over(context_window).alias("kinds"),
                ).alias(verdict)
                for verdict in _VERDICTS
            ],
        )
    )
    ngram_stats = (
        salted_join(
            suffixes.drop(*_VERDICTS),
            suffix_stats,
            ["suffix"],
            "left",
            spread_by=["ngram"],
        )
        .groupBy("ngram")
        .agg(sort_array(collect_list(struct("order", *_VERDICTS))).alias("orders"))
    )
    allow_stats, block_stats = (col("orders")[verdict] for verdict in _VERDICTS)
    both_trained = (allow_stats[0]["total"] > 0) & (block_stats[0]["total"] > 0)
    log_ratio = when(
        both_trained, log(_witten_bell(block_stats) / _witten_bell(allow_stats))
    )
    return ngram_stats.select("ngram", or_zero(log_ratio).alias("log_ratio"))


def _witten_bell(stats_by_order: Column) -> Column:
    """Interpolate probabilities from the lowest order to the highest, skipping unseen contexts."""

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        interpolated = (stats["count"] + stats["kinds"] * lower_order_prob) / (
            stats["total"] + stats["kinds"]
        )
        return when(stats["total"] > 0, interpolated).otherwise(lower_order_prob)

    return aggregate(stats_by_order, lit(1 / _ALPHABET_SIZE), interpolate)


def _block_probability(scored: DataFrame) -> Column:
    """Return the logistic posterior of two Gaussians with equal priors and a shared variance.

    The Gaussians are fitted to the held-out scores of each class. If a class has none, or the block
    mean does not exceed the allow mean, the uncalibrated log ratio is used as the log odds.
    """
    moments = (
        scored.filter("calibrates IS NOT NULL")
        .groupBy("calibrates")
        .agg(avg("log_ratio"), var_pop("log_ratio"))
        .collect()
    )
    means = {verdict: mean for verdict, mean, _ in moments}
    log_odds = col("log_ratio")
    if len(means) == 2 and means[BLOCK] > means[ALLOW]:
        pooled_variance = max(
            sum(variance for *_, variance in moments) / 2, _MIN_VARIANCE
        )
        log_odds = (
            (log_odds - sum(means.values()) / 2)
            * (means[BLOCK] - means[ALLOW])
            / pooled_variance
        )
    return 1 / (1 + exp(-log_odds))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
