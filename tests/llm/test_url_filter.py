"""Test URL classification against expected parses and a reference character n-gram model.

All URLs are synthetic.
"""

import random
import re
from collections import Counter, defaultdict
from math import log
from statistics import NormalDist, fmean, pvariance

import pytest
from pyspark.sql.functions import lit, posexplode, xxhash64

from tests.llm.corpora import with_conflicting_columns, lower, random_text
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_final_plan,
    collect_rows,
)
from vialflow.llm.queries import URL_RULES, url_verdicts
from vialflow.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

SPAM_RULES = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]


def make_pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id bigint, url string")
    )


def random_urls(seed, count, host, alphabet):
    rng = random.Random(seed)
    return [
        f"https://{host}/{random_text(rng, 8, alphabet).replace(' ', '-')}"
        for _ in range(count)
    ]


def fit_reference_model(urls, order):
    def extract_ngrams(url):
        padded = "\x02" * order + lower(url) + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (ngram for url in urls for ngram in extract_ngrams(url)):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1

    def probability(context, character):
        lower_order_prob = probability(context[1:], character) if context else 1 / 128
        counts = counts_by_context[context]
        if not counts:
            return lower_order_prob
        return (counts[character] + len(counts) * lower_order_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: sum(
        log(probability(*ngram)) for ngram in extract_ngrams(url)
    ) / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("ftp://net/", "net", "/", "net/", BLOCK),
        (
            "x://example.com/de/a\nb://c",
            "example.com",
            "/de/a\nb://c",
            "example.com/de/",
            BLOCK,
        ),
        ("://É.org/fr/", "É.org", "/fr/", "org/fr/", ALLOW),
    ]
    unmatched_cases = [
        ("http://a.net?x=/", "a.net", ""),
        ("http://planet/", "planet", "/"),
        ("http://a.net:80/", "a.net:80", "/"),
        ("http://long.test/" + "ab" * 20_000, "long.test", "/" + "ab" * 20_000),
        ("example.net/en/", "", ""),
        ("", "", ""),
        (None, "", ""),
    ]
    expected = [*enumerate(cases + unmatched_cases), (0, cases[0]), (None, cases[1])]
    classified_df = classify_urls(
        make_pages(spark, [(page_id, case[0]) for page_id, case in expected]), URL_RULES
    )
    actual = collect_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert_same_rows(
        [row if row[3] else row[:3] for row in actual],
        [(page_id, *case[1:]) for page_id, case in expected],
    )
    assert {row[4] for row in actual} == {ALLOW, BLOCK}
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_final_plan(classified_df)
    )


def test_unmatched_urls_are_classified_by_character_ngrams(spark, configure):
    allowed = random_urls(1, 150, "good.test", "aeioulmn")
    blocked = random_urls(2, 150, "bad.test", "aexzq0189😀")
    similar_to_allowed = random_urls(3, 40, "new.test", "aeioulmn")
    similar_to_blocked = random_urls(4, 40, "new.test", "aexzq0189😀")
    urls = [
        *allowed,
        *blocked,
        *similar_to_allowed,
        *similar_to_blocked,
        *[allowed[0]] * 100,
    ]
    pages_df = make_pages(spark, enumerate(urls))
    configure({**LARGE_SCALE_CONF, "spark.vialflow.maxGroupRows": 50})
    results_by_url = {
        urls[row.page_id]: row
        for row in classify_urls(pages_df, SPAM_RULES, order=3).collect()
    }
    assert {results_by_url[url].verdict for url in similar_to_allowed} == {ALLOW}
    assert {results_by_url[url].verdict for url in similar_to_blocked} == {BLOCK}

    train_urls = {
        url for (url,) in collect_rows(pages_df.filter(xxhash64("url") % 5 != 0), "url")
    }
    allow_model, block_model = (
        fit_reference_model(train_urls & set(class_urls), 3)
        for class_urls in (allowed, blocked)
    )
    for url, row in results_by_url.items():
        assert row.log_ratio == pytest.approx(block_model(url) - allow_model(url))


def test_block_probability_is_posterior_of_gaussians_fitted_to_held_out_urls(spark):
    urls = random_urls(1, 200, "x.test/a", "aeioulm") + random_urls(
        2, 200, "x.test/b", "aeiouln"
    )
    pages_df = make_pages(spark, enumerate(urls))
    classified_df = classify_urls(
        pages_df, [Rule(ALLOW, "x.test", "/a"), Rule(BLOCK, "x.test", "/b")], order=1
    )
    held_out = classified_df.join(
        pages_df.filter(xxhash64("url") % 5 == 0), "page_id", "semi"
    ).collect()
    scores = [
        [r.log_ratio for r in held_out if r.verdict == verdict]
        for verdict in (ALLOW, BLOCK)
    ]
    allow_dist, block_dist = (
        NormalDist(fmean(class_scores), fmean(map(pvariance, scores)) ** 0.5)
        for class_scores in scores
    )
    for score, block_prob in collect_rows(classified_df, "log_ratio", "block_chance"):
        assert block_prob == pytest.approx(
            block_dist.pdf(score) / (allow_dist.pdf(score) + block_dist.pdf(score))
        )


def test_joins_large_mixed_case_rule_table_without_python_workers(spark, monkeypatch):
    rules_df = spark.range(100_000).selectExpr(
        "IF(id % 3 = 0, 'allow', 'block') AS verdict",
        "IF(id < 50000, concat('Site', id, '.Test'), 'VIDEOS.test') AS host",
        "IF(id < 50000, NULL, concat('/watch/', id div 2)) AS path",
    )
    cases = [
        ("https://www.site7.test/x", "site7.test", BLOCK),
        ("https://SITE9.test", "site9.test", ALLOW),
        ("https://videos.test/watch/30000/hd", "videos.test/watch/30000", ALLOW),
        ("https://m.videos.test/watch/300019", "videos.test/watch/30001", BLOCK),
    ]
    urls = [url for url, *_ in cases] + [
        "https://mysite7.test/",
        "https://videos.test/watch/3",
    ]
    monkeypatch.delattr("pyspark.core.rdd._prepare_for_python_RDD")
    pages_df = spark.range(1).select(posexplode(lit(urls)).alias("page_id", "url"))
    matched_df = (
        classify_urls(pages_df, rules_df).filter("rule IS NOT NULL").orderBy("page_id")
    )
    assert collect_rows(matched_df, "rule", "verdict") == [case[1:] for case in cases]


def test_unmatched_urls_are_allowed_without_examples_of_both_classes(spark):
    urls = [*random_urls(1, 30, "bad.test", "xyz"), "https://new.test/xyz"]
    unmatched_df = classify_urls(make_pages(spark, enumerate(urls)), SPAM_RULES).filter(
        "rule IS NULL"
    )
    assert collect_rows(unmatched_df, "verdict", "block_chance") == [(ALLOW, 0.5)]
    assert classify_urls(make_pages(spark, []), []).isEmpty()


def test_models_agree_with_rules_on_sample_data(spark, large_sample):
    matched = url_verdicts(spark, large_sample).filter("rule IS NOT NULL").collect()
    assert sum(
        (r.block_chance > 0.5) == (r.verdict == BLOCK) for r in matched
    ) > 0.97 * len(matched)
