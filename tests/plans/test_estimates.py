"""Test sketches against exact results, and models against baselines on holdout data."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, run_sql
from weirhouse.functions.times import date_to_epoch_seconds
from weirhouse.plans.behavior import popularity, recommendations
from weirhouse.plans.behavior.sql import ACTIONS
from weirhouse.plans.traffic import bounce_risk, estimates
from weirhouse.plans.traffic.sql import LABELLED_PAGE_VIEWS_SQL
from weirhouse.plans.transport.records import even_spread
from weirhouse.sources.feeds import APP_LOG

NULL = "(null)"


@pytest.fixture(scope="module")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def views(larger_dir) -> pd.DataFrame:
    page_views = run_sql(LABELLED_PAGE_VIEWS_SQL, larger_dir).to_pandas()
    return page_views.fillna({"ch": NULL, "page_id": NULL})


@pytest.fixture(scope="module")
def actions(larger_dir) -> pd.DataFrame:
    return run_sql(ACTIONS, larger_dir).to_pandas()


def test_visitor_estimates_are_within_five_percent(spark, larger_dir, views):
    rows = estimates.approx_channel_visitors(spark, larger_dir).fillna(NULL).collect()
    assert {(row.date_id, row.ch): row.pv_ct for row in rows} == dict(
        views.groupby(["date_id", "ch"]).size()
    )
    days = pd.to_datetime(views.date_id)
    for row in rows:
        age_days = (pd.Timestamp(row.date_id) - days).dt.days
        for estimate, lookback_days in ((row.day_visitors, 0), (row.week_visitors, 6)):
            exact = views.mid[
                (views.ch == row.ch) & age_days.between(0, lookback_days)
            ].nunique()
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    views_df = spark.range(700_000).selectExpr(
        "string(id % 400000) AS mid",
        "'web' AS ch",
        "concat('2024-03-0', 1 + id % 7) AS date_id",
    )
    sketches = estimates.build_daily_channel_sketches(views_df)
    assert sketches.agg(F.max(F.length("devices"))).first()[0] < 20_000
    latest = (
        estimates.estimate_trailing_visitors(sketches)
        .where("date_id = '2024-03-07'")
        .first()
    )
    assert (latest.day_visitors, latest.week_visitors) == pytest.approx(
        (100_000, 400_000), rel=0.05
    )


def test_approx_quantiles_are_within_rank_error(spark, larger_dir, views):
    groups = (
        views.dropna(subset="during_time").groupby(["date_id", "page_id"]).during_time
    )
    rows = estimates.approx_dwell_quantiles(spark, larger_dir).fillna(NULL).collect()
    assert {(row.date_id, row.page_id): row.view_count for row in rows} == dict(
        groups.size()
    )
    for row in rows:
        durations, n = (
            sorted(groups.get_group((row.date_id, row.page_id))),
            row.view_count,
        )
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            allowed = [
                t
                for rank, t in enumerate(durations, 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]
            assert estimate in allowed


def assert_heavy_hitters(result_df, actions: pd.DataFrame) -> None:
    page_views = actions[actions.behavior == "pv"]
    days = pd.to_datetime(page_views.ts, unit="s").dt.strftime("%F")
    totals = Counter(days)
    counts = Counter(zip(days, page_views.item_id))
    actual = {(row.date_id, row.item_id): row for row in result_df.collect()}
    assert {key for key, n in counts.items() if n >= 0.005 * totals[key[0]]} <= set(
        actual
    )
    for (day, item), row in actual.items():
        assert row.day_views == totals[day]
        assert counts[day, item] >= 0.004 * totals[day]
        assert abs(row.view_estimate - counts[day, item]) <= 0.001 * totals[day]


def test_finds_daily_heavy_hitters(spark, larger_dir, actions):
    assert_heavy_hitters(popularity.approx_hot_items(spark, larger_dir), actions)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_df = spark.range(400_000).selectExpr(
        "bigint(pow(1e7, pmod(xxhash64(id), 1000003) / 1000003)) AS item_id",
        "'pv' AS behavior",
        "0L AS ts",
    )
    assert_heavy_hitters(
        popularity.find_heavy_hitters(skewed_df), skewed_df.toArrow().to_pandas()
    )


def test_buckets_are_balanced_regardless_of_key_distribution(spark, data_dir):
    bucketed_df = even_spread(spark, data_dir)
    source_df = APP_LOG.load(spark, data_dir)
    assert_rows_equal(bucketed_df.drop("bucket_id"), source_df.select("seq", "msg_key"))
    sizes = dict(bucketed_df.groupBy("bucket_id").count().collect())
    n = source_df.count()
    assert sorted(sizes) == list(range(16))
    assert all(abs(size - n / 16) <= 2 * math.sqrt(n) for size in sizes.values())


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_bounce_model_auc_meets_baseline_on_holdout(spark, larger_dir, views):
    entries = views[views.is_entry]
    is_train = entries.ts < date_to_epoch_seconds(bounce_risk.HOLDOUT_FROM) * 1_000
    train = entries[is_train]
    holdout = entries[~is_train]
    rates = train.groupby(["ch", "page_id"]).bounced.mean().rename("rate")
    baseline = holdout.join(rates, on=["ch", "page_id"]).rate.fillna(
        train.bounced.mean()
    )

    scored = bounce_risk.bounce_risk_model(spark, larger_dir).toPandas()
    assert dict(zip(scored.seq, scored.bounced)) == dict(
        zip(holdout.seq, holdout.bounced)
    )
    assert scored.risk.between(0, 1).all()
    assert area_under_curve(scored.risk, scored.bounced) >= area_under_curve(
        baseline, holdout.bounced
    )
    assert scored.risk.mean() == pytest.approx(scored.bounced.mean(), abs=0.05)


def test_bounce_model_predicts_fifty_percent_without_training_data(spark):
    schema = "ch string, page_id string, is_new string, bounced boolean"
    model = bounce_risk.train_bounce_model(frame(spark, schema, []))
    scored = bounce_risk.score_entries(
        frame(spark, schema, [("unseen", None, "1", True)]), model
    )
    assert scored.first().risk == pytest.approx(0.5)


def test_recommendations_outperform_popularity_baseline(spark, larger_dir, actions):
    is_train = actions.ts < date_to_epoch_seconds(recommendations.HOLDOUT_START_DATE)
    seen, holdout = (
        set(zip(a.user_id, a.item_id)) for a in (actions[is_train], actions[~is_train])
    )
    users_per_item = Counter(item for _, item in seen)
    popular = sorted(users_per_item, key=lambda item: (-users_per_item[item], item))[
        :200
    ]
    users = {user for user, _ in seen}
    baseline_pairs = {
        (user, item)
        for user in users
        for item in [i for i in popular if (user, i) not in seen][:5]
    }

    rows = recommendations.item_recommendations(spark, larger_dir).collect()
    pairs = {(row.user_id, row.item_id) for row in rows}
    assert sorted(row[:2] for row in rows) == [
        (u, r) for u in sorted(users) for r in range(1, 6)
    ]
    assert len(pairs) == len(rows) and not pairs & seen
    assert {item for _, item in pairs} <= set(users_per_item)
    assert len(pairs & holdout) > len(baseline_pairs & holdout)


def test_recommends_all_unseen_items_when_few_remain(spark, either_size):
    interactions = [(1, item, item % 2) for item in range(7)] + [
        (2, item, 0) for item in range(5)
    ]
    df = frame(
        spark, "user_id bigint, item_id bigint, category_id int", interactions * 2
    )
    assert_rows_equal(recommendations.recommend(df).drop("rank"), [(2, 5), (2, 6)])
