"""Test each operator against a naive reference implementation."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    last,
    row_number,
    spark_partition_id,
)

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_final_plan,
    collect_rows,
    get_shuffle_stats,
    started_jobs,
)
from vialflow.operators import set_similarity
from vialflow.operators.allotment import allocate_resources
from vialflow.operators.components import connected_components
from vialflow.operators.cooccurrence import count_cooccurrences
from vialflow.operators.edit_distance import match_within_edit_distance
from vialflow.operators.itemsets import find_frequent_itemsets
from vialflow.operators.joins import (
    join_back,
    lookup_join,
    range_pruned_semi_join,
    bloom_semi_join,
    bloom_anti_join,
    filter_by_key_range,
)
from vialflow.operators.ordered import build_ordered_groups
from vialflow.operators.ranks import cumulative_counts, quantile
from vialflow.operators.sampling import stratified_sample
from vialflow.operators.set_similarity import find_earlier_similar_sets
from vialflow.operators.skew import (
    GROUP_ROWS_SETTING,
    find_skewed_keys,
    salted_fan_out,
    salted_lookup_join,
    with_group_aggregates,
)
from vialflow.storage import Scratch


@pytest.fixture
def skewed(spark):
    """3,000 rows: a third with key 0 and a third with a null key. `value` is mostly null."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END AS key",
        "nullif(hash(id) % 5, 0) AS at",
        "if(hash(id, 1) % 40 = 0, id, NULL) AS value",
    )


@pytest.mark.parametrize("most_rows", [25, 10_000])
def test_ordered_groups_match_window_functions(skewed, configure, most_rows):
    configure({GROUP_ROWS_SETTING: most_rows})
    value = col("value")
    predicate = col("id") % 7 > 0
    actual = (
        build_ordered_groups(
            skewed.union(skewed), ["key"], ["at", "id"], drop_copies=True
        )
        .with_previous("before", value)
        .then(lambda df: df.filter(predicate))
        .with_next("after", value)
        .with_running_count("nth")
        .with_running_count("values", value.isNotNull())
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = (
        skewed.withColumn(
            "before", last(value, True).over(window.rowsBetween(-3000, -1))
        )
        .filter(predicate)
        .withColumn("after", first(value, True).over(window.rowsBetween(1, 3000)))
        .withColumn("nth", row_number().over(window))
        .withColumn("values", F.count(value).over(window))
    )
    assert_same_rows(collect_rows(actual.rows), collect_rows(expected_df))


def test_large_group_is_split_across_partitions(skewed, configure):
    configure(
        {GROUP_ROWS_SETTING: 50, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    numbered_df = (
        build_ordered_groups(skewed, ["key"], ["id"]).with_running_count("nth").rows
    )
    rows = collect_rows(numbered_df.select("key", "nth", spark_partition_id()))
    assert (
        max(Counter(partition_id for key, _, partition_id in rows if key == 0).values())
        < 500
    )


def test_small_groups_need_only_a_count_and_one_shuffle(spark, skewed):
    with started_jobs(spark) as jobs:
        groups = build_ordered_groups(skewed, ["key"], ["id"], drop_copies=True)
    numbered_df = (
        groups.with_previous("before", col("value")).with_running_count("nth").rows
    )
    assert len(jobs) <= 3 and [
        num_rows for _, num_rows in get_shuffle_stats(numbered_df)
    ] == [3000]


def test_salted_lookup_join_matches_unsalted_join_and_spreads_hot_keys(
    spark, skewed, configure
):
    configure({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": False})
    lookup_df = spark.range(150).selectExpr("id", "concat('no. ', id) AS name")
    salted_df = salted_lookup_join(
        skewed, "key", lookup_df, {"name": "name"}, spread_by=["id"]
    )
    assert_same_rows(
        collect_rows(salted_df),
        collect_rows(lookup_join(skewed, "key", lookup_df, {"name": "name"})),
    )
    partition_sizes = Counter(
        pid for _, pid in collect_rows(salted_df.select("name", spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 750


def test_salting_has_no_limit_on_skewed_keys_or_salt_buckets(spark, configure):
    configure(
        {**LARGE_SCALE_CONF, GROUP_ROWS_SETTING: 1, "spark.sql.adaptive.enabled": False}
    )
    df = spark.range(265_000).selectExpr("id", "least(id div 20, 12000) AS key")
    assert Counter(collect_rows(find_skewed_keys(df, ["key"]), "_pieces")) == {
        (20,): 12_000,
        (25_000,): 1,
    }
    joined_df = salted_lookup_join(
        df, "key", spark.range(12_001), {"found": "id"}, spread_by=["id"]
    )
    partition_counts_df = (
        joined_df.select("found", spark_partition_id())
        .distinct()
        .groupBy("found")
        .count()
    )
    assert partition_counts_df.filter("count > 1").count() == 12_001


def test_salted_fan_out_matches_left_join_and_spreads_duplicate_rows(
    spark, skewed, configure
):
    configure(
        {**LARGE_SCALE_CONF, GROUP_ROWS_SETTING: 2, "spark.sql.adaptive.enabled": False}
    )
    left_df = spark.range(-5, 150).toDF("key")
    right_df = skewed.selectExpr("key", "value % 2 AS odd")
    joined_df = salted_fan_out(left_df, right_df, ["key"])
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key", "left"))
    )
    assert get_final_plan(joined_df).count("Range (") == 2
    assert (
        max(Counter(collect_rows(joined_df.select(spark_partition_id()))).values())
        < 500
    )


def test_salted_fan_out_assigns_row_ids_before_any_shuffle(spark, configure):
    configure({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": False})
    left_df = spark.range(3).toDF("key")
    right_df = spark.range(100).selectExpr("id % 2 AS key")
    plan = get_final_plan(salted_fan_out(left_df, right_df, ["key"]))
    plan_before_row_ids = plan.split("monotonically_increasing_id")[1].split("Range (")[
        0
    ]
    assert "Exchange" not in plan_before_row_ids


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 20 = 0")
    matched = set(collect_rows(bloom_semi_join(df, ["key"], keys_df)))
    assert matched >= set(collect_rows(keys_df)) and len(matched) < 10_100
    unmatched = collect_rows(bloom_anti_join(df, ["key"], keys_df))
    assert matched.isdisjoint(unmatched) and len(matched) + len(unmatched) == 200_000


def test_group_aggregates_match_window_and_spread_hot_keys(skewed, configure):
    configure({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": False})
    size = F.count("*").alias("size")
    actual_df = with_group_aggregates(
        skewed, ["key"], size, spread_by="id", having="size > 5"
    )
    expected_df = skewed.withColumn(
        "size", F.count("*").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        collect_rows(actual_df), collect_rows(expected_df.filter("size > 5"))
    )
    assert (
        max(Counter(collect_rows(actual_df.select(spark_partition_id()))).values())
        < 500
    )


def test_join_back_allows_aqe_skew_join(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = join_back(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)
    expected_df = skewed.withColumn(
        "count", F.count("*").over(Window.partitionBy("key"))
    )
    assert_same_rows(collect_rows(joined_df), collect_rows(expected_df))


def test_key_range_pruning_handles_nulls_and_empty_key_set(spark):
    df = spark.sql("SELECT explode(array(NULL, 1, 2, 3, 4, 5)) AS key")
    keys_df = df.filter("key IN (2, 4)")
    empty_df = df.filter("key > 9")
    assert sorted(collect_rows(filter_by_key_range(df, "key", keys_df))) == [
        (2,),
        (3,),
        (4,),
    ]
    assert filter_by_key_range(df, "key", empty_df).isEmpty()
    assert sorted(collect_rows(range_pruned_semi_join(df, "key", keys_df))) == [
        (2,),
        (4,),
    ]


def test_quantiles_are_exact_across_buckets_and_duplicates(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.randint(-(10**6), 10**6) for _ in range(500)] + [7] * 250,
        1: [-(2**63), 2**63 - 1],
        2: [65535, 65536, -1, 0] * 5,
        3: [5],
    }
    probabilities = [
        Fraction(1, 1000),
        Fraction(1, 4),
        Fraction(1, 2),
        Fraction(9, 10),
        Fraction(1),
    ]
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts_df = cumulative_counts(
        spark.createDataFrame(rows, "key int, v bigint"), ["key"], "v"
    )
    assert_same_rows(
        collect_rows(
            counts_df.groupBy("key").agg(*[quantile("v", p) for p in probabilities])
        ),
        [
            (
                key,
                *[
                    sorted(values)[math.ceil(p * len(values)) - 1]
                    for p in probabilities
                ],
            )
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("one_in", [1, 3, 50])
def test_stratified_sample_has_exact_sizes_and_ignores_row_order(skewed, one_in):
    sampled = collect_rows(
        stratified_sample(skewed, ["key"], "id", one_in, seed=0), "key", "id"
    )
    stratum_sizes = Counter(key for (key,) in collect_rows(skewed, "key"))
    expected_sizes = {
        key: math.ceil(size / one_in) for key, size in stratum_sizes.items()
    }
    assert Counter(key for key, _ in set(sampled)) == expected_sizes
    resampled_df = stratified_sample(
        skewed.repartition(5, "at"), ["key"], "id", one_in, seed=0
    )
    assert_same_rows(collect_rows(resampled_df, "key", "id"), sampled)


@pytest.mark.parametrize("chunk_edges", [20, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, chunk_edges
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": chunk_edges})
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(-300, 0)] + [
        (1, 2**62 + n) for n in range(300)
    ]
    edges += [(rng.randrange(10, 400), rng.randrange(10, 400)) for _ in range(200)] + [
        (5, 5)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), chunk_edges
    )
    components = collect_rows(result_df.groupBy("component").agg(collect_list("node")))
    assert all(
        sorted(nodes) == sorted(component_by_node[label]) for label, nodes in components
    )
    assert sum(len(nodes) for _, nodes in components) == len(component_by_node)


def test_iterative_job_cleans_up_intermediate_results(spark, shared):
    scratch_dir = shared / "vialflow"
    paths_before = set(scratch_dir.glob("*"))
    connected_components(
        spark.range(200).selectExpr("id AS a", "id + 1 AS b"), chunk_edges=150
    )
    remaining = {
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*")) - paths_before
    }
    assert remaining - {"code", "large-groups"} == {"components"}


def test_allocation_matches_sequential_greedy_reference(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rng, requests = random.Random(7), []
    for request_id in range(200):
        offset = 10 * rng.randrange(3)
        choices = rng.sample(range(offset, offset + 10), rng.randint(0, 6))
        requests.append(
            (rng.choice([None, *range(7)]), request_id, rng.randint(0, 3), choices)
        )
    allocated, expected = set(), []
    for request in sorted(requests, key=lambda request: len(request[3])):
        pool, _, quantity, choices = request
        expected.append(
            (*request, [c for c in choices if (pool, c) not in allocated][:quantity])
        )
        allocated.update((pool, choice) for choice in expected[-1][-1])
    requests_df = spark.createDataFrame(
        requests, "pool int, id int, wanted long, choices array<long>"
    )
    assert_same_rows(
        collect_rows(allocate_resources(requests_df, ["pool"], ["id"])), expected
    )


@pytest.mark.parametrize("most", [0, 1, 3])
def test_edit_distance_join_matches_brute_force(spark, most):
    def levenshtein(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                )
        return row[-1]

    rng = random.Random(3)
    texts, names = (
        {"".join(rng.choices("aé🩸 ", k=rng.randint(1, 11))) for _ in range(150)}
        for _ in range(2)
    )
    actual_df = match_within_edit_distance(
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string"),
        spark.createDataFrame([(name,) for name in [*names, None]], "name string"),
        most,
    )
    pairs = [(text, name, levenshtein(text, name)) for text in texts for name in names]
    assert_same_rows(
        collect_rows(actual_df), [pair for pair in pairs if pair[2] <= most]
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_set_similarity_has_full_recall_across_set_sizes(spark, threshold):
    rng, sets = random.Random(4), []
    vocabulary = [f"w{n}" for n in range(260)]
    for size in [1, 2, 5, 8, 9, 11, 12, 13, 15, 20, 31, 33, 40, 63, 66, 90] * 2:
        original = rng.sample(vocabulary, size)
        for _ in range(8):
            num_removed, num_added = (rng.randint(0, size // 6 + 1) for _ in range(2))
            retained = rng.sample(original, max(size - num_removed, 1))
            sets.append({*retained, *rng.sample(vocabulary, num_added)})
    rng.shuffle(sets)

    def jaccard(a, b):
        return Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))

    df = spark.createDataFrame(
        enumerate(map(sorted, sets)), "id long, words array<string>"
    )
    actual = collect_rows(find_earlier_similar_sets(df, threshold, risk=1e-6))
    expected_ids = [
        a for a in range(len(sets)) if any(jaccard(a, b) >= threshold for b in range(a))
    ]
    assert sorted(a for a, _, _ in actual) == expected_ids
    for a, b, similarity in actual:
        assert (
            b < a and jaccard(a, b) >= threshold and similarity == float(jaccard(a, b))
        )


def test_matches_sets_that_share_only_frequent_tokens(spark, configure):
    configure(LARGE_SCALE_CONF)
    sets, expected = [], []
    for group in range(30):
        common_tokens = [f"{group}-{n}" for n in range(8)]
        sets += [[*common_tokens, f"{group}a{n}", f"{group}b{n}"] for n in range(100)]
        sets += [[*common_tokens, f"{group}x"], [*common_tokens, f"{group}y"]]
        expected.append((len(sets) - 1, len(sets) - 2, 0.8))
    df = spark.createDataFrame(
        enumerate(map(sorted, sets)), "id long, words array<string>"
    )
    assert_same_rows(
        collect_rows(find_earlier_similar_sets(df, Fraction(4, 5))), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_large_bucket_join_matches_brute_force(spark, threshold):
    rng = random.Random(9)
    sizes = [(rng.randint(1, 12), 14) for _ in range(200)]
    sizes += [(rng.randint(30, 42), int(40 / threshold)) for _ in range(200)]
    sets = [
        {f"w{n}" for n in rng.sample(range(vocab_size), size)}
        for size, vocab_size in sizes
    ]
    matches = {
        (later, earlier)
        for (earlier, a), (later, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    }
    df = spark.createDataFrame(
        enumerate(map(sorted, sets)), "id long, words array<string>"
    )
    with Scratch(spark, "crowd") as scratch:
        match_dfs = set_similarity._match_large_buckets(
            df, df.limit(0), threshold, scratch
        )
        actual = [row[:2] for match_df in match_dfs for row in collect_rows(match_df)]
    assert actual and set(actual) <= matches
    assert sorted(later for later, _ in actual) == sorted(
        {later for later, _ in matches}
    )


@pytest.mark.parametrize("template_words, vocabulary", [(0, 60), (10, 400)])
def test_candidate_pairs_grow_linearly_for_templated_sets(
    spark, monkeypatch, template_words, vocabulary
):
    pair_counts = Counter()
    original_verified = set_similarity._verified

    def count_and_verify(pairs_df, *args):
        pair_counts[num_sets] += pairs_df.count()
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(set_similarity, "_verified", count_and_verify)
    for num_sets in (2000, 8000):
        rng, template = random.Random(8), [*range(-template_words, 0)]
        sets = [
            template + rng.sample(range(vocabulary), 14 - template_words)
            for _ in range(num_sets)
        ]
        near_duplicates = [
            [*words[:-2], vocabulary + n]
            for n, words in enumerate(sets[: num_sets // 10])
        ]
        all_sets = [
            sorted(map(str, words)) for words in [*sets, *near_duplicates, *sets[-50:]]
        ]
        df = spark.createDataFrame(enumerate(all_sets), "id long, words array<string>")
        matched_ids = {
            set_id
            for set_id, _, _ in collect_rows(
                find_earlier_similar_sets(df, Fraction(4, 5))
            )
        }
        assert len(
            matched_ids & set(range(num_sets, num_sets + len(near_duplicates)))
        ) >= 0.97 * len(near_duplicates)
        assert matched_ids >= set(range(num_sets + len(near_duplicates), len(all_sets)))
    assert pair_counts[8000] < 6 * pair_counts[2000]


@pytest.mark.parametrize("chunk_items", [1, 1_000_000])
def test_cooccurrence_counts_match_brute_force(spark, configure, chunk_items):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(5)
    items = [-(2**62), *range(60)]
    baskets = [
        sorted(rng.sample(items, rng.choice([0, 1, 2, 3, 50]))) for _ in range(200)
    ]
    baskets += [[]] * 30
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations_with_replacement(basket, 2)
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<bigint>")
    assert_same_rows(
        collect_rows(count_cooccurrences(df, "items", chunk_items)),
        [
            (None, None, len(baskets)),
            *[(*pair, count) for pair, count in pair_counts.items()],
        ],
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(-3, 12), rng.choice([0, 1, 2, 4, 9])))
        for _ in range(150)
    ]
    baskets += [[-3, 0, 2, 5, 7, 10, 11]] * 5
    itemset_counts = Counter(
        s for items in baskets for n in range(2, 10) for s in combinations(items, n)
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<bigint>")
    assert_same_rows(
        collect_rows(find_frequent_itemsets(df, "items", min_baskets=5)),
        [
            (list(itemset), count)
            for itemset, count in itemset_counts.items()
            if count >= 5
        ],
    )
