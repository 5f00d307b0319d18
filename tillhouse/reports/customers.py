"""Customer reports: customer 360, RFM scores, cohort retention and identity resolution."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    months_between,
    regexp_replace,
    struct,
    to_date,
    unix_date,
    when,
)

from tillhouse.feeds import CUSTOMERS, FOOTFALL, ORDERS, SALES
from tillhouse.functions.columns import all_not_null, coalesce_zero, zero_fill_exprs
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import from_cents, sum_money, to_cents
from tillhouse.functions.parsing import lower_label
from tillhouse.labels import STORE_ENTRY
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_summary
from tillhouse.operators.ordering import exact_quantiles
from tillhouse.plans.silver import read_silver, read_silver_tables
from tillhouse.reports.sales import read_priced_lines
from tillhouse.session import materialize
from tillhouse.sources.archive import read_deliveries
from tillhouse.sources.lake import Lake

SCORE_LEVELS = 5
MIN_PHONE_DIGITS = 7


def build_customer_360(
    customers: DataFrame, lines: DataFrame, orders: DataFrame, footfall: DataFrame
) -> DataFrame:
    """Build one row per customer summarizing priced sale lines, online orders and store visits.

    Each source is aggregated to one row per customer before joining to avoid fan-out.
    ``top_category`` is the customer's category with the most lines; ties break alphabetically.
    """
    purchases = lines.groupBy("customer_id").agg(
        count("*").alias("line_count"),
        count_distinct("channel").alias("channel_count"),
        sum_money("total_price").alias("spend"),
        F.min("transaction_date").alias("first_purchase_at"),
        F.max("transaction_date").alias("last_purchase_at"),
    )
    top_categories = (
        lines.filter(col("category").isNotNull())
        .groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(F.min(struct(-col("count"), "category"))["category"].alias("top_category"))
    )
    order_counts = orders.groupBy("customer_id").agg(count("*").alias("online_orders"))
    visit_counts = (
        footfall.filter(col("event_type") == STORE_ENTRY)
        .groupBy("customer_id")
        .agg(count("*").alias("store_entries"))
    )
    view = customers.select("customer_id", "loyalty_tier", "country")
    for summary in (purchases, top_categories, order_counts, visit_counts):
        view = view.join(summary, "customer_id", "left")
    metric_cols = [
        "line_count",
        "channel_count",
        "spend",
        "online_orders",
        "store_entries",
    ]
    return view.withColumns(zero_fill_exprs(metric_cols))


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute each buyer's recency, distinct order count and net spend.

    Recency is the number of days from the buyer's last sale to the latest sale of any buyer.
    """
    buyers = materialize(
        sales.filter(all_not_null("customer_id", "transaction_date"))
        .groupBy("customer_id")
        .agg(
            unix_date(to_date(F.max("transaction_date"))).alias("last_day"),
            count_distinct("order_id").alias("frequency"),
            coalesce_zero(sum_money("total_price")).alias("monetary"),
        )
    )
    latest_day = buyers.agg(F.max("last_day")).first()[0]
    recency = lit(latest_day).cast("int") - col("last_day")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend; ties get the same score.

    A score is 1 plus the number of exact quintile thresholds the value strictly exceeds, with
    recency negated. Twelve thresholds determine all scores, so no per-buyer rank is needed.
    """
    buyers = compute_rfm_metrics(sales)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = {
        f"bar_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    quintile_rows = exact_quantiles(unpivoted, ["score"], "merit", quintiles).collect()
    thresholds = {name: values for name, *values in quintile_rows}

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > t).cast("int") for t in thresholds.get(name, [])), lit(1)
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by first purchase month.

    Both windows run over monthly totals, so each partition has at most one row per calendar month.
    """
    monthly = (
        sales.filter(all_not_null("customer_id", "transaction_date"))
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.sum(to_cents("total_price")).alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def extract_customer_contacts(deliveries: DataFrame) -> DataFrame:
    """Extract each customer's past and current contacts: lowercase emails and phone number digits.

    Placeholders (no ``@`` or too few digits) are dropped. Emails and phone numbers cannot collide.
    """
    email = lower_label("email")
    digits = regexp_replace("phone_number", "[^0-9]", "")
    contacts = array(
        when(email.contains("@"), email),
        when(length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    exploded = deliveries.select("customer_id", explode(contacts).alias("contact"))
    return exploded.filter(all_not_null("customer_id", "contact"))


def find_linked_accounts(deliveries: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by shared past or current contacts.

    ``cluster_id`` is the cluster's minimum customer id. Each account links only to the minimum id
    with the same contact, so the edge count stays linear even if millions share an email address.
    """
    contacts = extract_customer_contacts(deliveries)
    min_ids = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges = join_summary(contacts, min_ids, ["contact"]).select(
        "customer_id", "first_holder"
    )
    roots = connected_components(edges).toDF("customer_id", "root")
    non_root_counts = roots.groupBy(col("root").alias("cluster_id")).count()
    accounts = (
        deliveries.filter(col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .join(roots, "customer_id", "left")
        .withColumn("cluster_id", coalesce("root", "customer_id"))
    )
    return join_summary(accounts, non_root_counts, ["cluster_id"]).select(
        "customer_id", "cluster_id", (coalesce_zero("count") + 1).alias("cluster_size")
    )


def customer_360(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish and return the customer 360 gold table, including inactive customers."""
    customers, orders, footfall = read_silver_tables(
        spark, data_dir, CUSTOMERS, ORDERS, FOOTFALL
    )
    view = build_customer_360(
        customers, read_priced_lines(spark, data_dir), orders, footfall
    )
    lake = Lake(spark, lake_root)
    return lake.publish(lake.gold("customer_360"), view)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per buyer, for campaign targeting."""
    return compute_rfm_scores(read_silver(spark, data_dir, SALES))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for monthly cohorts of first-time buyers."""
    return compute_cohort_retention(read_silver(spark, data_dir, SALES))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts clustered by shared email addresses and phone numbers."""
    return find_linked_accounts(read_deliveries(spark, data_dir, CUSTOMERS))
