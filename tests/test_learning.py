"""Tests for the propensity and recommendation models: data leakage, exact candidate search and holdout accuracy."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import event, create_input_df, rows, run_sql, write_data_folder
from tillwise.learning.propensity import checkout_propensity, build_cart_features
from tillwise.learning.recommendations import (
    INTEREST_WEIGHTS,
    PRIOR_INTEREST,
    product_recommendations,
    recommend,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop(request, sample_data) -> str:
    return str(sample_data / request.param)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_cart_features_do_not_leak_label_or_future_events(spark):
    def get_features(events: list[dict]) -> list[tuple]:
        return rows(
            build_cart_features(create_input_df(spark, "live_events", events))
            .where("session_id = 'now'")
            .drop("purchased")
        )

    base_events = [
        event("add_to_cart", "2025-06-01", session_id="past"),
        event("add_to_cart", "2025-06-05", session_id="now"),
    ]
    leakage_events = [
        event("purchase", "2025-06-02", session_id="now"),
        event("purchase", "2025-06-05", session_id="past"),
        event("add_to_cart", "2025-06-05", session_id="meanwhile"),
    ]
    assert get_features([*base_events, *leakage_events]) == get_features(base_events)
    assert get_features(
        [*base_events, event("purchase", "2025-06-04", session_id="past")]
    ) != get_features(base_events)


def test_training_cart_ignores_events_after_training_period(spark):
    before_cutoff = [event("add_to_cart", "2025-05-31 23:50")]
    from_cutoff = [
        event("add_to_cart", "2025-06-01 00:00"),
        event("purchase", "2025-06-01 00:05"),
    ]
    features = [
        rows(build_cart_features(create_input_df(spark, "live_events", events)))
        for events in (before_cutoff, before_cutoff + from_cutoff)
    ]
    assert features[0] == features[1]


def test_single_class_training_data_gives_constant_score(spark, tmp_path):
    events = [
        event("add_to_cart", day, session_id=day)
        for day in ("2025-05-01", "2025-06-01", "2025-06-02")
    ]
    scores = checkout_propensity(spark, write_data_folder(tmp_path, live_events=events))
    assert rows(scores) == [("2025-06-01", False, 0.5), ("2025-06-02", False, 0.5)]


def test_checkout_scores_meet_auc_and_calibration_thresholds(spark, shop):
    carts_sql = """
        select session_id, bool_or(event_type = 'purchase') from live_events where session_id is not null group by 1
        having min(event_timestamp) filter (event_type = 'add_to_cart') >= '2025-06-01'
    """
    result = checkout_propensity(spark, shop).toArrow()
    assert [row[:2] for row in rows(result)] == rows(run_sql(shop, carts_sql))
    scores = result.to_pandas()
    num_positive = scores.purchased.sum()
    num_negative = (~scores.purchased).sum()
    roc_auc = (
        scores.checkout_probability.rank()[scores.purchased].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert roc_auc >= 0.6
    assert scores.checkout_probability.mean() == pytest.approx(
        scores.purchased.mean(), abs=0.08
    )
    assert rows(checkout_propensity(spark, shop)) == rows(result)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("count", [3, 10])
def test_recommendations_match_brute_force_scoring(spark, count):
    tables = generate_edge_case_tables(seed=7)
    catalog_categories = defaultdict(list)
    for row in tables["products"]:
        catalog_categories[row["product_id"]] += (
            [] if row["category"] is None else [row["category"]]
        )
    category_by_product = {
        product_id: min(names, default=None)
        for product_id, names in catalog_categories.items()
    }
    interests = defaultdict(Counter)
    for row in tables["live_events"]:
        if (
            row["event_type"] in INTEREST_WEIGHTS
            and row["user_id"] is not None
            and row["product_id"] in category_by_product
        ):
            interests[row["user_id"]] |= Counter(
                {row["product_id"]: INTEREST_WEIGHTS[row["event_type"]]}
            )
    popularity = sum(interests.values(), Counter())

    def score(user_interests: Counter, product_id: str) -> float:
        peers = [
            other
            for other in popularity
            if category_by_product[other] == category_by_product[product_id]
        ]
        affinity = sum(user_interests[peer] for peer in peers) / sum(
            popularity[peer] for peer in peers
        )
        return popularity[product_id] * (
            (affinity + PRIOR_INTEREST / popularity.total())
            / (user_interests.total() + PRIOR_INTEREST)
        )

    expected = []
    for user, user_interests in interests.items():
        candidates = sorted(
            (-score(user_interests, product_id), product_id)
            for product_id in popularity
            if product_id not in user_interests
        )
        expected += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(candidates[:count], start=1)
        ]
    events, products = (
        create_input_df(spark, name, tables[name])
        for name in ("live_events", "products")
    )
    assert rows(recommend(events, products, count)) == sorted(expected)


def test_recommendations_outperform_popularity_baseline(spark, shop):
    interactions_cte = """
        with interactions as (
            select distinct user_id, product_id, event_timestamp < '2025-06-01' as is_training
            from live_events semi join products using (product_id)
            where user_id is not null and event_type in ('product_view', 'add_to_cart', 'purchase')
        ), training as (select user_id, product_id from interactions where is_training)
    """
    baseline_sql = f"""{interactions_cte}
        select user_id, product_id
        from (select distinct user_id from training)
        cross join (select product_id, count(*) as fans from training group by 1)
        anti join training using (user_id, product_id)
        qualify row_number() over (partition by user_id order by fans desc, product_id) <= 10
    """
    holdout_sql = f"{interactions_cte} select user_id, product_id from interactions where not is_training"
    holdout = set(rows(run_sql(shop, holdout_sql)))
    personalized = rows(
        product_recommendations(spark, shop).select("user_id", "product_id")
    )
    baseline = rows(run_sql(shop, baseline_sql))
    assert Counter(user for user, _ in personalized) == Counter(
        user for user, _ in baseline
    )
    assert len(holdout.intersection(personalized)) > len(holdout.intersection(baseline))
