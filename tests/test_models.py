"""Tests for the ML models, evaluated on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest

from tests.support import (
    at,
    columns,
    measured_work,
    make_record,
    collect_sorted_rows,
    run_reference_sql,
    write_archive,
)
from tillhouse.feeds import CAMPAIGNS, ORDER_EVENTS, ORDERS, SALES
from tillhouse.models import (
    attribution,
    audiences,
    co_purchases,
    forecast,
    propensity,
    recommendations,
)
from tillhouse.models.purchases import read_purchases
from tillhouse.models.registry import load_model, read_metrics
from tillhouse.models.segments import assign_segments, fit_segments

CUTOFF = at("2026-03-01")


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def purchases(data_dir):
    query = """
        FROM stated WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity > 0
    """
    lines = run_reference_sql("silver_sales_transactions", data_dir, query)
    return collect_sorted_rows(lines, "customer_id", "product_id", "transaction_date")


@pytest.mark.parametrize("job", ["customer_segments"])
@pytest.mark.parametrize("archive", ["sample", "large"])
def test_segments_have_low_within_cluster_variance(job, archive, archives, result):
    rfm_cols = ["customer_id", "recency_days", "frequency", "monetary"]
    expected = run_reference_sql("customer_rfm_scores", archives[archive])
    assert collect_sorted_rows(result, *rfm_cols) == collect_sorted_rows(
        expected, *rfm_cols
    )
    log_rfm = np.log1p(
        np.maximum(np.column_stack([result[name] for name in rfm_cols[1:]]), 0)
    )
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    segments = np.array(result["segment"])
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_segmentation_handles_fewer_customers_than_segments(spark):
    rfm_df = columns(
        spark, recency_days=[0, 9], frequency=[1, 1], monetary=[-5.0, math.inf]
    )
    model = fit_segments(rfm_df)
    assert collect_sorted_rows(assign_segments(model, rfm_df), "segment") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("job", ["repeat_purchase_model"])
@pytest.mark.parametrize("archive", ["sample", "large"])
def test_repeat_model_meets_auc_threshold(job, archive, archives, result):
    lines = purchases(archives[archive])
    prior_counts = Counter(customer for customer, _, ts in lines if ts < CUTOFF)
    repeat_customers = {
        customer for customer, _, ts in lines if CUTOFF <= ts < CUTOFF + timedelta(28)
    }
    expected = sorted(
        (customer, count, customer in repeat_customers)
        for customer, count in prior_counts.items()
    )
    assert (
        collect_sorted_rows(result, "customer_id", "prior_lines", "bought_again")
        == expected
    )
    assert area_under_roc(result["bought_again"], result["probability"]) >= 0.68


def test_repeat_model_ignores_post_cutoff_sales_and_can_be_loaded(
    spark, lake, tmp_path
):
    lines = [
        make_record(
            SALES,
            transaction_id=f"{n}-{age}",
            customer_id=f"c{n}",
            transaction_date=f"{day}",
        )
        for n in range(30)
        for age in range(n - 20, 90, n + 3)
        for day in [CUTOFF - timedelta(age)]
    ]
    pre_cutoff_lines = [
        line for line in lines if line["transaction_date"] < f"{CUTOFF}"
    ]
    full_dir = write_archive(tmp_path / "whole", sales_transactions=lines)
    pre_cutoff_dir = write_archive(
        tmp_path / "cut", sales_transactions=pre_cutoff_lines
    )

    def approx_probabilities(scored_df):
        return pytest.approx(
            dict(collect_sorted_rows(scored_df, "customer_id", "probability")), abs=1e-9
        )

    full_scored_df = propensity.repeat_purchase_model(spark, full_dir, str(lake.root))
    expected = dict(collect_sorted_rows(full_scored_df, "customer_id", "probability"))
    assert expected == approx_probabilities(
        propensity.repeat_purchase_model(spark, pre_cutoff_dir)
    )
    features_df = propensity.buyer_features(
        read_purchases(spark, full_dir), CUTOFF.date()
    )
    assert expected == approx_probabilities(
        propensity.predict(load_model(lake, propensity.REPEAT_MODEL), features_df)
    )
    assert read_metrics(lake, propensity.REPEAT_MODEL)["cases"] == 30


@pytest.mark.parametrize("job", ["order_cancellation_model"])
@pytest.mark.parametrize("archive", ["awkward", "large"])
def test_cancellation_model_meets_auc_threshold(job, archive, archives, result):
    events = run_reference_sql("silver_order_events", archives[archive])
    order_events = set(collect_sorted_rows(events, "order_id", "event_type"))
    orders = run_reference_sql(
        "silver_orders",
        archives[archive],
        f"FROM stated WHERE order_date >= '{CUTOFF}'",
    )
    expected = [
        (order_id, (order_id, "ORDER_CANCELLED") in order_events)
        for (order_id,) in collect_sorted_rows(orders, "order_id")
    ]
    assert collect_sorted_rows(result, "order_id", "cancelled") == expected
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )
    if archive == "large":
        assert area_under_roc(result["cancelled"], result["probability"]) >= 0.68


@pytest.mark.parametrize("job", ["demand_forecast"])
@pytest.mark.parametrize("archive", ["awkward", "large"])
def test_forecast_beats_seasonal_naive_baseline(job, archive, archives, result):
    query = """
        SELECT category, transaction_date::DATE - DATE '2026-03-01', sum(quantity)::BIGINT
        FROM stated
        WHERE category IS NOT NULL AND transaction_date IS NOT NULL AND quantity > 0 GROUP BY ALL
    """
    units_sold = Counter(
        {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                run_reference_sql("priced_lines", archives[archive], query)
            )
        }
    )
    expected = [
        (
            category,
            CUTOFF.date() + timedelta(day),
            units_sold[category, day],
            units_sold[category, day % 7 - 7],
        )
        for category in sorted({category for category, day in units_sold if day < 0})
        for day in range(28)
    ]
    assert [row[:4] for row in collect_sorted_rows(result)] == expected
    actual, baseline, predicted = (np.array(column) for column in result.columns[2:])
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if archive == "large":
        assert abs(predicted - actual).sum() < abs(baseline - actual).sum()


def test_forecast_recovers_weekly_seasonality_despite_outliers(spark):
    weekly_pattern = [10, 10, 10, 10, 20, 40, 0]
    units_sold = {
        (category, day): scale * weekly_pattern[day % 7]
        for category, scale in (("a", 1), ("b", 3))
        for day in range(-56, 0)
    }
    units_sold["a", -2] = 10**9
    units_sold["a", 3] = 10**9
    daily_df = columns(
        spark,
        category=[c for c, _ in units_sold],
        day=[d for _, d in units_sold],
        units=list(units_sold.values()),
    )
    predicted = [
        units
        for *_, units in collect_sorted_rows(
            forecast.forecast_units(daily_df, horizon=7)
        )
    ]
    assert predicted == pytest.approx(
        weekly_pattern + [3 * units for units in weekly_pattern]
    )


@pytest.mark.parametrize("job", ["product_recommendations"])
@pytest.mark.parametrize("archive", ["awkward", "large"])
def test_top_ten_recommendations_are_unpurchased_and_meet_hit_threshold(
    job, archive, archives, result
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, ts in purchases(archives[archive]):
        (train if ts < CUTOFF else holdout)[customer].add(product)
    customer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )
    recs_by_customer = {
        customer: list(rows)
        for customer, rows in groupby(collect_sorted_rows(result), lambda row: row[0])
    }
    assert recs_by_customer.keys() <= train.keys()
    hits = baseline_hits = 0
    for customer, products in train.items():
        candidates = [product for product in popular if product not in products]
        _, ranks, recommended, scores = (
            zip(*recs_by_customer[customer]) if candidates else [()] * 4
        )
        assert list(ranks) == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(recommended) & set(candidates)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += len(holdout[customer] & set(recommended))
        baseline_hits += len(holdout[customer] & set(candidates[:10]))
    if archive == "large":
        assert hits >= 0.8 * baseline_hits > 0


def test_recommendations_ignore_post_cutoff_purchases(spark, tmp_path):
    rng = np.random.default_rng(0)
    lines = [
        make_record(
            SALES,
            transaction_id=f"{n}",
            customer_id=f"{rng.integers(60)}",
            product_id=f"{rng.integers(40)}",
            transaction_date="2026-02-28" if n < 400 else "2026-03-01",
        )
        for n in range(700)
    ]

    def run_recommendations(name, records):
        data_dir = write_archive(tmp_path / name, sales_transactions=records)
        return collect_sorted_rows(
            recommendations.product_recommendations(spark, data_dir)
        )

    assert run_recommendations("whole", lines) == run_recommendations(
        "cut", lines[:400]
    )


def test_recommendations_exclude_purchased_products_for_any_history_size(spark):
    ranking_df = columns(
        spark, place=range(1, 31), product_id=range(1, 31), share=[0.01] * 30
    )
    neighbours_df = columns(spark, product_id=[1], neighbour=[2], affinity=[10**9])
    history = {
        "light": [2, 30],
        "heavy": [n for n in range(1, 28) if n != 9],
        "all": list(range(1, 31)),
    }
    purchases_df = columns(
        spark,
        customer_id=[c for c in history for _ in history[c]],
        product_id=sum(history.values(), []),
    )
    recs_df = recommendations.NeighbourModel(ranking_df, neighbours_df).recommend(
        purchases_df, count=3
    )
    assert [row[2] for row in collect_sorted_rows(recs_df)] == [9, 28, 29, 1, 3, 4]


def test_neighbour_model_does_not_truncate_pairs_or_neighbours(spark):
    interactions = [
        (customer, product) for customer in range(10) for product in range(60)
    ]
    interactions += [(customer, 60) for customer in range(10, 5410)]
    customers, products = map(list, zip(*interactions))
    purchases_df = columns(spark, customer_id=customers, product_id=products)
    model = recommendations.NeighbourModel.fit(purchases_df)
    actual = collect_sorted_rows(
        model.neighbours, "product_id", "neighbour", "affinity"
    )
    expected_count = 590 * 10 / 6000
    affinity = (10 - expected_count - 2 * math.sqrt(expected_count) - 0.75) / 590 * 1e9
    assert [row[:2] for row in actual] == [
        (a, b) for a in range(60) for b in range(60) if a != b
    ]
    assert [row[2] for row in actual] == pytest.approx([affinity] * len(actual))


def test_recommendations_avoid_quadratic_shuffle_for_high_volume_customer(spark, lake):
    product_ids = list(range(700))
    purchases_df = columns(
        spark, customer_id=[-1] * 700 + product_ids, product_id=product_ids * 2
    )
    with measured_work(spark) as metrics:
        recommendations.NeighbourModel.fit(purchases_df).store(lake)
        assert (
            recommendations.NeighbourModel.load(lake).recommend(purchases_df).count()
            == 7000
        )
    assert metrics["shuffled"] < 700 * 699 / 4


def test_blockwise_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(co_purchases, "_BLOCK_MEMBERS", 600)
    monkeypatch.setattr(co_purchases, "_PIECE", 200)
    rng = np.random.default_rng(0)
    is_preferred = np.arange(300)[:, None] % 15 == np.arange(150) % 15
    interactions = (
        rng.random((300, 150)) < 0.5 / np.arange(1, 151) + 0.25 * is_preferred
    )
    interactions[0, :145] = True
    interactions = interactions[interactions.any(axis=1)][
        :, interactions.any(axis=0)
    ].astype(int)
    cooccurrence = interactions.T @ interactions
    shares = interactions.sum(axis=0) / interactions.sum()
    np.fill_diagonal(cooccurrence, 0)
    pair_counts = cooccurrence.sum(axis=1, keepdims=True)
    excess = (
        cooccurrence - pair_counts * shares - 2 * np.sqrt(pair_counts * shares) - 0.75
    )
    affinities = np.ceil(excess.clip(0) / pair_counts.clip(1) / 1e-9)
    scores = (
        interactions.sum(axis=1, keepdims=True) * shares
        + interactions @ affinities * 1e-9
    )
    expected = [
        (
            customer,
            rank,
            product,
            pytest.approx(-math.expm1(-scores[customer, product]), rel=1e-12),
        )
        for customer, ranking in enumerate(np.argsort(-scores, kind="stable"))
        for rank, product in enumerate(
            ranking[interactions[customer, ranking] == 0][:10], start=1
        )
    ]
    customers, products = interactions.nonzero()
    purchases_df = columns(
        spark, customer_id=customers.tolist(), product_id=products.tolist()
    )
    assert (
        collect_sorted_rows(
            recommendations.NeighbourModel.fit(purchases_df).recommend(purchases_df)
        )
        == expected
    )


def test_recommendations_beat_popularity_baseline_on_synthetic_preferences(
    spark, lake, tmp_path
):
    rng, lines = np.random.default_rng(0), []
    for customer in range(2000):
        for purchase_index, product in enumerate(rng.permutation(16)[:8]):
            sale = {
                "customer_id": f"{customer}",
                "product_id": f"{customer % 50}-{product}",
            }
            day = "2026-02-01" if purchase_index < 6 else "2026-03-02"
            sale |= {"transaction_id": f"{len(lines)}", "transaction_date": day}
            lines.append(make_record(SALES, **sale))
    data_dir = write_archive(tmp_path / "tastes", sales_transactions=lines)
    recommendations.product_recommendations(spark, data_dir, str(lake.root))
    metrics = read_metrics(lake, recommendations.MODEL_NAME)
    assert metrics["model_hits"] > 3800 and metrics["baseline_hits"] < 200


def test_repeat_model_trains_on_25_days_of_history(spark, lake, tmp_path):
    lines = [
        make_record(
            SALES,
            transaction_id=f"{n}-{age}",
            customer_id=f"{n}",
            transaction_date=f"{day}",
        )
        for n in range(300)
        for age in (range(25 - n % 3, -9, -3) if n % 2 else [25 - n % 10])
        for day in [CUTOFF - timedelta(age)]
    ]
    data_dir = write_archive(tmp_path / "short", sales_transactions=lines)
    propensity.repeat_purchase_model(spark, data_dir, str(lake.root))
    assert load_model(lake, propensity.REPEAT_MODEL).stages
    assert read_metrics(lake, propensity.REPEAT_MODEL)["area_under_roc"] > 0.95


def test_cancellation_model_has_no_post_cutoff_leakage(spark, tmp_path):
    def make_order(n, status):
        order_date = "2026-02-01" if n < 60 else "2026-03-05"
        fields = {
            "order_date": order_date,
            "payment_method": f"{n % 3}",
            "order_status": status,
        }
        return make_record(ORDERS, order_id=f"{n}", **fields)

    def make_cancellation(n, day):
        fields = {
            "order_id": f"{n}",
            "event_type": "ORDER_CANCELLED",
            "occurred_at": day,
        }
        return make_record(ORDER_EVENTS, event_id=f"{n}", **fields)

    def score_orders(name, status, events):
        orders = [make_order(n, status) for n in range(90)]
        data_dir = write_archive(
            tmp_path / name, ecommerce_orders=orders, order_events=events
        )
        scored_df = propensity.order_cancellation_model(spark, data_dir)
        return dict(collect_sorted_rows(scored_df, "order_id", "probability"))

    pre_cutoff_events = [make_cancellation(n, "2026-02-02") for n in range(0, 60, 3)]
    post_cutoff_events = [make_cancellation(n, "2026-03-06") for n in range(1, 90, 3)]
    expected = score_orders("before", "PENDING", pre_cutoff_events)
    assert expected["60"] > 0.8 > 0.2 > expected["61"]
    assert score_orders(
        "after", "CANCELLED", pre_cutoff_events + post_cutoff_events
    ) == pytest.approx(expected, abs=1e-9)


def test_forecast_weights_full_history_by_half_life(spark):
    days = range(-1400, 0)
    units = [50 if day < -560 else 10 for day in days]
    daily_df = columns(spark, category=["a"] * len(days), day=days, units=units)
    forecasts = [
        forecast.forecast_units(daily_df, 1, half_life) for half_life in (56, 10_000)
    ]
    assert [collect_sorted_rows(df, "forecast_units") for df in forecasts] == [
        [(10.0,)],
        [(50.0,)],
    ]


def run_campaign_attribution(
    spark, archive_dir, base_date, period, daily_amounts, cancelled=()
):
    """Return one campaign's active days, incremental revenue and standard error from daily order amounts."""
    start_date, end_date = (f"{base_date + timedelta(day)}" for day in period)
    campaign = make_record(
        CAMPAIGNS, start_date=start_date, end_date=end_date, status="ACTIVE"
    )
    order_rows = [(day, amount, "PENDING") for day, amount in daily_amounts.items()]
    order_rows += [(day, 10**6, "CANCELLED") for day in cancelled]
    orders = [
        make_record(
            ORDERS,
            order_id=f"{n}",
            order_date=f"{base_date + timedelta(day)}",
            **fields,
        )
        for n, (day, amount, status) in enumerate(order_rows)
        for fields in [{"total_amount": f"{amount}", "order_status": status}]
    ]
    data_dir = write_archive(archive_dir, campaigns=[campaign], ecommerce_orders=orders)
    estimates_df = attribution.campaign_attribution(spark, data_dir)
    return collect_sorted_rows(
        estimates_df, "active_days", "extra_revenue", "standard_error"
    )[0]


@pytest.mark.parametrize("start", [date(2026, 1, 1), date(2019, 6, 1)])
def test_attribution_fits_13_days_of_history_in_any_year(spark, tmp_path, start):
    daily_amounts = {day: 1500 if 4 <= day <= 8 else 1000 for day in range(13)} | {
        -9000: 70
    }
    active_days, extra_revenue, _ = run_campaign_attribution(
        spark, tmp_path, start, (4, 8), daily_amounts, cancelled=[5]
    )
    assert (active_days, extra_revenue) == (5, pytest.approx(2500, rel=0.02))


def test_attribution_counts_days_without_orders_as_zero(spark, tmp_path):
    daily_amounts = {day: 1000 for day in range(121) if day % 5 == 0 or 45 <= day < 75}
    active_days, extra_revenue, std_error = run_campaign_attribution(
        spark, tmp_path, date(2026, 1, 1), (45, 74), daily_amounts
    )
    assert active_days == 30 and abs(extra_revenue - 24_000) < std_error < 3000


def test_attribution_zero_fills_gaps_below_closure_threshold(spark):
    campaigns_df = spark.sql(
        "SELECT 'x' AS campaign_id, 'email' AS channel, 1D AS budget, "
        "DATE '2026-05-01' AS start_date, DATE '2026-05-20' AS end_date"
    )
    revenue_df = spark.range(-120, 140).filter(
        "id BETWEEN 0 AND 19 OR id IN (-120, 139)"
    )
    revenue_df = revenue_df.selectExpr(
        "DATE '2026-05-01' + int(id) AS day", "1000D AS revenue"
    )
    estimates_df = attribution.attribute_revenue(
        campaigns_df, revenue_df, closed_after_days=365
    )
    assert collect_sorted_rows(estimates_df, "active_days", "extra_revenue") == [
        (20, pytest.approx(20_000, rel=0.03))
    ]


def test_always_on_campaign_has_no_estimate(spark, tmp_path):
    daily_amounts = dict.fromkeys(range(20), 100)
    assert run_campaign_attribution(
        spark, tmp_path, date(2026, 1, 1), (-5, 40), daily_amounts
    ) == (20, None, None)


def test_audience_lift_controls_for_holiday_effect(spark, tmp_path):
    # All spend doubles on the single campaign day; the audience spends an additional 30.
    spend = {("in", 1): 10, ("in", 2): 50, ("out", 1): 100, ("out", 2): 200}
    orders = [
        make_record(ORDERS, order_id=f"{amount}", total_amount=f"{amount}", **fields)
        for (customer, day), amount in spend.items()
        for fields in [{"customer_id": customer, "order_date": f"2026-01-0{day}"}]
    ]
    audience_rows = [
        ("x", "in"),
        ("x", "in"),
        ("x", "idle"),
        ("x", None),
        ("unknown", "out"),
    ]
    data_dir = write_archive(
        tmp_path,
        campaigns=[make_record(CAMPAIGNS, start_date="2026-01-02", status="ACTIVE")],
        ecommerce_orders=orders,
        campaign_audiences=[
            {"campaign_id": campaign, "customer_id": customer}
            for campaign, customer in audience_rows
        ],
    )
    assert collect_sorted_rows(audiences.campaign_audience_lift(spark, data_dir)) == [
        ("x", 2, 50, 30, 53.85)
    ]


def test_attribution_recovers_known_lifts_of_overlapping_campaigns(spark, tmp_path):
    rng = np.random.default_rng(0)
    base_date = date(2026, 1, 1)
    ground_truth = {
        "strong": (20, 59, 300),
        "weak": (45, 84, 100),
        "idle": (70, 99, 0),
        "draft": (5, 30, 0),
    }
    campaigns = [
        make_record(
            CAMPAIGNS,
            campaign_id=name,
            start_date=f"{base_date + timedelta(start_day)}",
            end_date=f"{base_date + timedelta(end_day)}",
            status="DRAFT" if name == "draft" else "ACTIVE",
        )
        for name, (start_day, end_day, _) in ground_truth.items()
    ]

    def simulate_revenue(day):
        total_lift = sum(
            lift
            for start_day, end_day, lift in ground_truth.values()
            if start_day <= day <= end_day
        )
        return 1000 + 2 * day + 200 * (day % 7 == 2) + total_lift + rng.normal(0, 10)

    orders = [
        make_record(
            ORDERS,
            order_id=f"{n}",
            order_date=f"{base_date + timedelta(n)}",
            total_amount=f"{simulate_revenue(n)}",
        )
        for n in range(120)
    ]
    data_dir = write_archive(tmp_path, campaigns=campaigns, ecommerce_orders=orders)
    estimates_df = attribution.campaign_attribution(spark, data_dir)
    draft_row, *active_rows = collect_sorted_rows(
        estimates_df, "campaign_id", "active_days", "extra_revenue", "standard_error"
    )
    assert draft_row == ("draft", 0, 0.0, None)
    for name, active_days, extra_revenue, std_error in active_rows:
        start_day, end_day, lift = ground_truth[name]
        assert active_days == end_day - start_day + 1
        assert abs(extra_revenue - lift * active_days) < 3 * std_error < 500
