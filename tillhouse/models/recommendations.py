"""Product recommendations using item-based collaborative filtering on co-purchases.

The model consists of two tables: each product's share of all purchases, and its *neighbours*, the
products co-purchased with it more often than expected by chance. Candidates are ranked by their
share plus their mean affinity to the customer's purchased products. Top candidates are therefore
neighbours or bestsellers, so no customer is scored against every product or every other customer.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    expm1,
    inline,
    lit,
    sequence,
    struct,
)

from tillhouse.functions.columns import coalesce_zero
from tillhouse.models.co_purchases import (
    AFFINITY_UNIT,
    generate_candidates,
    build_neighbour_lists,
)
from tillhouse.models.purchases import read_purchases
from tillhouse.models.registry import report_metrics
from tillhouse.operators.dedupe import top_per_group
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_summary
from tillhouse.operators.ordering import number_rows
from tillhouse.session import materialize, materialize_as_table
from tillhouse.sources.archive import DEFAULT_CUTOFF, split_at_cutoff
from tillhouse.sources.lake import Lake

MODEL_NAME = "product_neighbours"
RECOMMENDATIONS = 10

_MODEL_PARTS = ("ranking", "neighbours")
_PURCHASE_KEY = ["customer_id", "product_id"]


@dataclass(frozen=True)
class NeighbourModel:
    """Item-based recommender that combines product popularity with co-purchase affinity.

    ``ranking`` holds each product's ``share`` and popularity rank (``place``). ``neighbours`` holds
    the ``affinity`` of each product pair. ``lists`` holds the same pairs as compact adjacency lists
    for storage and scoring, and is derived from ``neighbours`` if omitted.
    """

    ranking: DataFrame
    neighbours: DataFrame
    lists: DataFrame | None = None

    @classmethod
    def fit(cls, purchases: DataFrame) -> NeighbourModel:
        """Fit the model on distinct (``customer_id``, ``product_id``) pairs."""
        share = F.count("*") / max(purchases.count(), 1)
        shares = purchases.groupBy("product_id").agg(share.alias("share"))
        ranking = number_rows(shares, [desc("share"), "product_id"], "place")
        buyers = number_rows(
            _count_products_per_customer(purchases), ["customer_id"], "buyer"
        )
        products = (
            purchases.join(buyers, "customer_id")
            .groupBy("product_id")
            .agg(
                F.sum(col("products") - 1).alias("pairs"),
                collect_list(col("buyer").cast("int")).alias("members"),
            )
            .join(_select_product_ranks(ranking), "product_id")
        )
        return cls._of_lists(
            ranking, build_neighbour_lists(products.drop("product_id"))
        )

    @classmethod
    def load(cls, lake: Lake) -> NeighbourModel:
        """Load the latest model, stored either as adjacency lists or as one row per neighbour."""
        ranking, neighbours = (
            lake.table("models", f"{MODEL_NAME}/{part}").read() for part in _MODEL_PARTS
        )
        return (cls._of_lists if "members" in neighbours.columns else cls)(
            ranking, neighbours
        )

    def store(self, lake: Lake) -> None:
        """Overwrite the model tables in the lake."""
        for part, df in zip(_MODEL_PARTS, (self.ranking, self._listed()), strict=True):
            lake.table("models", f"{MODEL_NAME}/{part}").replace(df)

    def bestsellers(
        self, purchases: DataFrame, count: int = RECOMMENDATIONS
    ) -> DataFrame:
        """Return the ``count`` most popular products that each customer has not purchased.

        These rank within ``count`` positions of the top or of a product the customer has purchased,
        so only those ranks are considered.
        """
        rank, step = col("place"), col("step")
        purchased_ranks = _with_product_counts(purchases).join(
            self.ranking, "product_id"
        )
        purchased_ranks = purchased_ranks.filter(
            rank <= col("products") + count
        ).select("customer_id", rank)
        candidate_ranks = (
            union_all(
                [
                    purchases.select("customer_id")
                    .distinct()
                    .withColumn("place", lit(0)),
                    purchased_ranks,
                ]
            )
            .withColumn("step", explode(sequence(lit(0), lit(count))))
            .groupBy("customer_id", (rank + step).alias("place"))
            .agg(F.min(step).alias("step"))
            .filter(step > 0)
        )
        top_ranks = top_per_group(
            candidate_ranks, ["customer_id"], [rank], count, "rank"
        )
        return top_ranks.join(self.ranking, "place").select(*_PURCHASE_KEY)

    def recommend(
        self, purchases: DataFrame, count: int = RECOMMENDATIONS
    ) -> DataFrame:
        """Return the top ``count`` unpurchased products for each customer.

        Customers need not appear in the training data. ``score`` is the probability that the
        product is among the customer's next N purchases, where N is their purchase count so far.
        """
        product_ranks = _select_product_ranks(self.ranking)
        bestsellers = materialize_as_table(
            self.bestsellers(purchases, count).join(product_ranks, "product_id")
        )
        customers = (
            purchases.join(product_ranks, "product_id", "left")
            .groupBy("customer_id")
            .agg(F.count("*").alias("products"), collect_list("place").alias("members"))
            .join(
                bestsellers.groupBy("customer_id").agg(F.min("share").alias("floor")),
                "customer_id",
            )
        )
        neighbour_candidates = generate_candidates(customers, self._listed(), count)
        candidates = (
            union_all(
                [neighbour_candidates, bestsellers.select("customer_id", "place")]
            )
            .groupBy("customer_id", "place")
            .agg(coalesce_zero(F.sum("affinity")).alias("affinity"))
            .join(product_ranks, "place")
        )
        expected_purchases = (
            col("products") * col("share") + col("affinity") * AFFINITY_UNIT
        )
        scored_df = join_summary(
            candidates, _count_products_per_customer(purchases), ["customer_id"]
        )
        scored_df = scored_df.withColumn("expected", expected_purchases)
        order_by = [desc("expected"), "product_id"]
        top_candidates = top_per_group(
            scored_df, ["customer_id"], order_by, count, "recommendation_rank"
        )
        score = -expm1(-col("expected"))
        return top_candidates.select(
            "customer_id", "recommendation_rank", "product_id", score.alias("score")
        )

    @classmethod
    def _of_lists(
        cls, ranking: DataFrame, neighbour_lists: DataFrame
    ) -> NeighbourModel:
        neighbours = (
            neighbour_lists.select("place", inline(arrays_zip("members", "affinities")))
            .join(
                ranking.select("place", col("product_id").alias("neighbour")), "place"
            )
            .join(
                ranking.select(col("place").alias("members"), "product_id"), "members"
            )
            .select(
                "product_id",
                "neighbour",
                col("affinities").cast("long").alias("affinity"),
            )
        )
        return cls(ranking, neighbours, neighbour_lists)

    def _listed(self) -> DataFrame:
        if self.lists is not None:
            return self.lists
        product_ranks = _select_product_ranks(self.ranking)
        link = struct("members", col("affinity").cast("int").alias("affinities"))
        sources = product_ranks.select("product_id", col("place").alias("members"))
        return (
            self.neighbours.join(sources, "product_id")
            .join(
                product_ranks.withColumnRenamed("product_id", "neighbour"), "neighbour"
            )
            .groupBy("place", "share")
            .agg(collect_list(link).alias("links"))
            .select("place", "share", "links.members", "links.affinities")
        )


def _select_product_ranks(ranking: DataFrame) -> DataFrame:
    return ranking.select(
        "product_id", col("place").cast("int").alias("place"), "share"
    )


def _count_products_per_customer(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.count("*").alias("products"))


def _with_product_counts(purchases: DataFrame) -> DataFrame:
    return join_summary(
        purchases, _count_products_per_customer(purchases), ["customer_id"]
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish and return ten unpurchased products for each customer who bought before the cutoff.

    Also saves the model and reports its hit count against a popularity baseline. A hit is a
    recommended product that the customer bought on or after the cutoff.
    """
    lake = Lake(spark, lake_root)
    first_purchases = materialize(
        read_purchases(spark, data_dir)
        .groupBy(*_PURCHASE_KEY)
        .agg(F.min("transaction_date").alias("first_bought_at"))
    )
    train_df, test_df = split_at_cutoff(first_purchases, cutoff, "first_bought_at")
    NeighbourModel.fit(train_df).store(lake)
    model = NeighbourModel.load(lake)
    recommendations = lake.publish(
        lake.gold("recommendations"), model.recommend(train_df)
    )
    hits = {
        f"{method}_hits": df.join(test_df, _PURCHASE_KEY, "left_semi").count()
        for method, df in (
            ("model", recommendations),
            ("baseline", model.bestsellers(train_df)),
        )
    }
    report_metrics(lake, MODEL_NAME, hits)
    return recommendations
