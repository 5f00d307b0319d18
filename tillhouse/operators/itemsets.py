"""Exact frequent itemsets up to a given size, mined level by level.

MLlib's FP-growth cannot limit itemset size, and holds a whole basket in one row and a popular
item's tree in one task. Here every occurrence of an itemset in a basket is a row, and three
optimizations reduce the row count without losing results:

- A candidate is only generated from two frequent itemsets in the same basket that share all but
  their last item. Items are ordered by ascending frequency, so few itemsets share a prefix.
- A frequent itemset occurs in a small basket, or else in ``min_baskets`` large ones. So a large
  basket is expanded in chunks, and only over the items that occur in that many large baskets.
- The resulting candidates are then counted in all large baskets using joins, with no expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    product,
    sequence,
    shiftleft,
    sort_array,
    when,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.ordering import number_rows
from tillhouse.session import materialize

# A basket is large if it has more than one chunk.
_ITEMS_PER_CHUNK = 64
# Flag bits of an item's code: occurs in any large basket; occurs in ``min_baskets`` large baskets.
_IN_SOME_LARGE = 1
_IN_MANY_LARGE = 2
_FLAG_BITS = 2


def frequent_sets(pairs: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` items found in at least ``min_baskets`` baskets.

    ``pairs`` has two non-null columns, basket and item, and may contain duplicates. The result has
    the sorted ``items``, their ``baskets`` count, ``support`` (share of all baskets) and ``lift``.
    """
    pairs = materialize(pairs.toDF("basket", "item").distinct())
    basket_sizes = materialize(pairs.groupBy("basket").count())
    large = basket_sizes.filter(col("count") > _ITEMS_PER_CHUNK)
    chunks = coalesce(ceil(col("count") / _ITEMS_PER_CHUNK), lit(1)).cast("int")
    is_large = col("chunks") > 1
    chunked = pairs.join(large, "basket", "left").select(
        "basket", "item", chunks.alias("chunks")
    )
    items = _coded_items(chunked, is_large, min_baskets)
    encoded = materialize(
        chunked.join(items, "item").select("basket", "chunks", "code")
    )
    large_baskets = encoded.filter(is_large).select("basket", "code")

    occurrences = encoded.filter(~is_large | _all_have(_IN_MANY_LARGE, ["code"]))
    occurrences = occurrences.withColumnRenamed("code", "member_1")
    levels = []
    for size in range(2, max_size + 1):
        members = [f"member_{position}" for position in range(1, size + 1)]
        extended = _grow(occurrences, members)
        small_basket_count = count_if(~is_large).alias("baskets")
        candidates = materialize(extended.groupBy(*members).agg(small_basket_count))
        frequent = materialize(
            union_all([candidates, _occurrences_in(large_baskets, candidates, members)])
            .groupBy(*members)
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
        levels.append(frequent.select(array(*members).alias("codes"), "baskets"))
        if size < max_size:
            occurrences = materialize(extended.join(frequent, members, "left_semi"))
    return _describe(union_all(levels), items, basket_sizes.count())


def _coded_items(pairs: DataFrame, is_large: Column, min_baskets: int) -> DataFrame:
    """Give each frequent item a ``code``: its rank by ascending frequency, then the flag bits."""
    large_basket_count = count_if(is_large)
    flags = when(large_basket_count >= min_baskets, _IN_SOME_LARGE | _IN_MANY_LARGE)
    flags = flags.when(large_basket_count > 0, _IN_SOME_LARGE).otherwise(0)
    frequent = (
        pairs.groupBy("item")
        .agg(count("*").alias("item_baskets"), flags.alias("flags"))
        .filter(col("item_baskets") >= min_baskets)
    )
    code = shiftleft("rank", _FLAG_BITS).bitwiseOR(col("flags"))
    ranked = number_rows(frequent, ["item_baskets", "item"], "rank")
    return ranked.select("item", "item_baskets", code.alias("code"))


def _all_have(flag: int, members: list[str]) -> Column:
    common_bits = lit(flag)
    for name in members:
        common_bits = common_bits.bitwiseAND(col(name))
    return common_bits != 0


def _occurrences_in(
    baskets: DataFrame, candidates: DataFrame, members: list[str]
) -> DataFrame:
    """Return a row per candidate occurrence in a large basket, joining on the rarest item first."""
    rarest, *others = members
    matches = candidates.filter(_all_have(_IN_SOME_LARGE, members))
    matches = matches.join(baskets.toDF("basket", rarest), rarest)
    for member in others:
        matches = matches.join(
            baskets.toDF("basket", member), ["basket", member], "left_semi"
        )
    return matches.select(*members, lit(1).alias("baskets"))


def _grow(occurrences: DataFrame, members: list[str]) -> DataFrame:
    """Generate k-itemset occurrences by self-joining (k-1)-itemset occurrences on their prefix."""
    *prefix, last_member, new_member = members
    left = occurrences.withColumn("chunk", pmod(F.hash(last_member), col("chunks")))
    right = occurrences.select(
        "basket",
        *prefix,
        col(last_member).alias(new_member),
        explode(sequence(lit(0), col("chunks") - 1)).alias("chunk"),
    )
    return (
        left.join(right, ["basket", *prefix, "chunk"])
        .filter(col(last_member) < col(new_member))
        .select("basket", "chunks", *members)
    )


def _describe(itemsets: DataFrame, items: DataFrame, total_baskets: int) -> DataFrame:
    support = col("baskets") / total_baskets
    return (
        itemsets.withColumn("code", explode("codes"))
        .join(items, "code")
        .groupBy("codes", "baskets")
        .agg(
            sort_array(collect_list("item")).alias("items"),
            product(col("item_baskets") / total_baskets).alias("by_chance"),
        )
        .withColumns({"support": support, "lift": support / col("by_chance")})
        .select("items", "baskets", "support", "lift")
    )
