"""Edge-case tests for the traffic jobs."""

from __future__ import annotations

import time

from tests.plans.feeds import DAY_MS, write_log_feed, view
from tests.support import assert_rows_equal, frame
from weirhouse.plans.traffic import funnel, identity, retention


def test_identity_groups_link_devices_by_user_and_ignore_id_collisions(spark):
    edges = [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("a", "2"),
        ("a", None),
        ("1", "a"),
        ("z", None),
    ]
    assert_rows_equal(
        identity.build_identity_groups(frame(spark, "mid string, uid string", edges)),
        [
            ("a", "a", 3, 2),
            ("b", "a", 3, 2),
            ("c", "a", 3, 2),
            ("1", "1", 1, 1),
            ("z", "z", 1, 0),
        ],
    )


def test_funnel_stages_must_be_reached_in_order(spark, tmp_path, either_size):
    def make_visit(mid, start_ts, *pages, has_entry=True):
        return [
            view(
                mid,
                start_ts + step,
                None if has_entry and not step else "x",
                page,
                ch=mid,
            )
            for step, page in enumerate(pages)
        ]

    views = make_visit(
        "whole", DAY_MS - 2, "cart", "good_detail", "home", "cart", "trade", "payment"
    )
    views += make_visit(
        "skips", 0, "good_detail", "trade", "cart", "payment", has_entry=False
    )
    views += make_visit("twice", 0, "good_detail") + make_visit("twice", 1, "cart")
    assert_rows_equal(
        funnel.run_visit_funnel(
            spark, write_log_feed(tmp_path, views[::-1]), f"{tmp_path}/out"
        ),
        [
            ("1970-01-01", "whole", 1, 6, 1, 1, 1, 1),
            ("1970-01-01", "skips", 1, 4, 1, 1, 0, 0),
            ("1970-01-01", "twice", 2, 2, 1, 0, 0, 0),
        ],
    )


def test_retention_cohort_uses_first_registration_date(spark):
    signups = [
        ("a", "1970-01-03"),
        ("a", "1970-01-02"),
        ("b", "1970-01-02"),
        ("c", "1970-01-09"),
    ]
    signups_df = frame(
        spark, "user_id string, date_id string", [*signups, (None, "1970-01-02")]
    )
    activity = [
        ("a", 0),
        ("a", 3 * DAY_MS),
        ("a", 3 * DAY_MS + 1),
        ("stranger", DAY_MS),
    ]
    assert_rows_equal(
        retention.compute_retention(
            signups_df, frame(spark, "uid string, ts bigint", activity)
        ),
        [
            ("1970-01-02", 0, 2, 0, 0.0),
            ("1970-01-02", 2, 2, 1, 0.5),
            ("1970-01-09", 0, 1, 0, 0.0),
        ],
    )
