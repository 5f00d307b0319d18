"""Test generic operators against brute-force results on inputs with skew, ties and nulls."""

import math
import random
from datetime import date
from fractions import Fraction
from itertools import accumulate, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    last,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tests import brute_force
from tests.support import assert_same_rows, columns, measured_work, collect_sorted_rows
from tillhouse.operators import graphs, itemsets, joins, ordering

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def skewed(spark):
    """Return 600 rows, most in the "hot" group so that it spans several slices."""
    rng = random.Random(0)
    return columns(
        spark,
        id=range(600),
        group=rng.choices(["hot", "a", "z", "", None], [12, 1, 1, 1, 4], k=600),
        time=rng.choices([None, *range(20)], k=600),
        value=[rng.randrange(9) if rng.random() < 0.02 else None for _ in range(600)],
    ).repartition(5)


def test_rows_are_numbered_in_code_point_order_regardless_of_partitioning(spark):
    ids = [f"STORE_{n}" for n in range(200)] + ["store_1", "STORE_1 ", "", "Ａ", "😀"]
    numbered_df = ordering.number_rows(
        columns(spark, id=ids).repartition(5), ["id"], "key", start=11
    )
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted(ids), start=11))


def test_running_totals_continue_across_slices(skewed):
    result_df, totals = ordering.running_totals(
        skewed, [desc("id")], {"so_far": col("id")}
    )
    descending_ids = range(599, -1, -1)
    assert collect_sorted_rows(result_df, "id", "so_far") == sorted(
        zip(descending_ids, accumulate(descending_ids))
    )
    assert totals == {"so_far": sum(descending_ids)}


@pytest.mark.parametrize("value", ["id", "value"], ids=["every row", "rare values"])
@pytest.mark.parametrize(
    "long", [1, 80, 250, 1000], ids=["all", "two", "one", "no groups sliced"]
)
def test_with_previous_matches_window_function(skewed, value, long):
    window = Window.partitionBy("group").orderBy("time", "id").rowsBetween(-600, -1)
    expected_df = skewed.withColumn(
        "previous", last(value, ignorenulls=True).over(window)
    )
    result_df = ordering.with_previous(
        skewed, ["group"], ["time", "id"], value, "previous", long
    )
    assert_same_rows(result_df, expected_df)


def test_only_skewed_group_is_shuffled_twice_and_split_across_partitions(spark):
    group = when(col("id") % 3 > 0, col("id") % 1000)
    df = spark.range(30_000, numPartitions=4).withColumn("group", group)
    with measured_work(spark) as metrics:
        result_df = ordering.with_previous(
            df, ["group"], ["id"], "id", "previous", 5000
        )
        rows = collect_sorted_rows(
            result_df.select("group", spark_partition_id(), "previous")
        )
    assert len(rows) == 30_000 and 40_000 <= metrics["shuffled"] < 42_000
    assert len({partition_id for group, partition_id, _ in rows if group is None}) > 1


def test_as_of_join_includes_version_start_time(spark):
    events_df = columns(
        spark,
        id=[1, 2, 3, 4, 5],
        key=["a", "a", "a", "a", "b"],
        time=[4, 5, 9, None, 9],
    )
    versions_df = columns(
        spark, key=["a", "a", "c"], since=[5, 8, 1], price=[1.5, None, 7.0]
    )
    joined_df = ordering.join_as_of(
        events_df, versions_df, "key", "time", "id", "since"
    )
    assert collect_sorted_rows(joined_df, "id", "since", "price") == [
        (1, None, None),
        (2, 5, 1.5),
        (3, 8, None),
        (4, None, None),
        (5, None, None),
    ]


def test_exact_quantiles_use_nearest_rank(skewed):
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    times_by_group = {}
    for group, time in collect_sorted_rows(
        skewed.dropna(subset="time"), "group", "time"
    ):
        times_by_group.setdefault(group, []).append(time)
    expected = [
        (group, *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()))
        for group, values in times_by_group.items()
    ]
    assert_same_rows(
        ordering.exact_quantiles(skewed, ["group"], "time", quantiles), expected
    )


def test_find_new_rows_keeps_unmatched_and_null_keys(spark):
    batch_df = columns(spark, k=["a", "b", "b", None])
    existing_df = columns(spark, k=["a", "a", None, "c"])
    assert collect_sorted_rows(joins.find_new_rows(batch_df, existing_df, ["k"])) == [
        (None,),
        ("b",),
        ("b",),
    ]


@pytest.mark.parametrize("words", [2, 2**21], ids=["saturated filter", "sparse filter"])
def test_find_new_rows_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    new_df = joins.find_new_rows(spark.range(5000), spark.range(0, 50_000, 2), ["id"])
    assert collect_sorted_rows(new_df) == [(n,) for n in range(1, 5000, 2)]


def test_join_periods_supports_inclusive_bounds_and_open_ended_ranges(spark):
    jan = date(2026, 1, 31)
    feb = date(2026, 2, 1)
    mar = date(2026, 3, 15)
    periods_df = columns(
        spark,
        name=["closed", "open", "backwards", "unstarted"],
        first=[jan, feb, mar, None],
        last=[feb, None, jan, mar],
    )
    days_df = columns(spark, day=[jan, feb, mar, None])
    joined_df = joins.join_periods(days_df, periods_df, "day", "first", "last")
    expected = [("closed", jan), ("closed", feb), ("open", feb), ("open", mar)]
    assert collect_sorted_rows(joined_df, "name", "day") == expected


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *pairwise(range(200, 260)),
        (7, 7),
        (900, 900),
    ]
    edges += [(599, leaf) for leaf in range(300, 599)]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(150)]
    components_df = graphs.connected_components(
        columns(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    expected = [
        pair
        for pair in brute_force.connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(components_df, expected)


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=graphs.materialize_as_table)
    monkeypatch.setattr(graphs, "materialize_as_table", materialize_spy)
    chain_df = spark.range(20_000).select(xxhash64("id"), xxhash64(col("id") + 1))
    sizes_df = graphs.connected_components(chain_df).groupBy("root").count()
    assert collect_sorted_rows(sizes_df, "count") == [(20_000,)]
    assert materialize_spy.call_count < 20


def test_page_rank_handles_dangling_and_isolated_nodes(spark):
    edges_df = columns(
        spark,
        source=["a", "a", "b", "d", None],
        target=["b", "c", "a", "c", "e"],
        weight=[3, 1, 1, 2, 9],
    )
    transitions = [*[("a", "b")] * 3, ("a", "c"), ("b", "a"), *[("d", "c")] * 2]
    assert_same_rows(
        graphs.page_rank(edges_df, 6), brute_force.page_ranks("abcde", transitions, 6)
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_itemsets_are_exact_with_oversized_and_chunked_baskets(
    spark, monkeypatch, min_baskets
):
    monkeypatch.setattr(itemsets, "_ITEMS_PER_CHUNK", 4)
    rng = random.Random(0)
    baskets = [
        rng.sample(range(14), size) for size in (14, 12, 11, 9, 6, 4, 3, 3, 2, 1, 1)
    ]
    lines = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    basket_items_df = columns(
        spark, basket=[b for b, _ in lines], item=[i for _, i in lines]
    )
    itemsets_df = itemsets.frequent_sets(basket_items_df, min_baskets, max_size=4)
    assert_same_rows(
        itemsets_df, brute_force.frequent_itemsets(baskets, min_baskets, max_size=4)
    )


def test_frequent_itemsets_shuffle_is_near_linear_for_large_disjoint_baskets(spark):
    items_df = spark.range(50 * 2000).withColumnRenamed("id", "item")
    large_baskets_df = items_df.select((col("item") % 50).alias("basket"), "item")
    singletons_df = items_df.select(
        explode(sequence(lit(1), lit(4))).alias("n"), "item"
    )
    singletons_df = singletons_df.select(
        (-4 * col("item") - col("n")).alias("basket"), "item"
    )
    with measured_work(spark) as metrics:
        assert itemsets.frequent_sets(
            large_baskets_df.union(singletons_df), min_baskets=5, max_size=4
        ).isEmpty()
    # Enumerating all pairs within the large baskets would produce 100 million rows.
    assert metrics["shuffled"] < 10 * 500_000
