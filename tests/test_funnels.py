"""Carts and repeat purchases on small hand-made tables with replays, ties and null accounts."""

from __future__ import annotations

from datetime import date, datetime

from quarry.plans.funnels import cart_abandonment, repeat_purchase_gaps


def test_carts_without_a_purchase_within_a_day(spark, tmp_path):
    at = lambda day, hour=0, minute=0: datetime(2025, 1, day, hour, minute)
    rows = [(1, 1, "add_to_cart", at(1, 10)), (1, 1, "add_to_cart", at(1, 10)),      # a replay
            (2, 1, " Purchase", at(2, 10)),                                          # exactly 24 hours later
            (3, 2, "add_to_cart", at(1, 10)), (4, 2, "purchase", at(2, 10, 1)),      # a minute too late
            (5, 3, "ADD_TO_CART\t", at(1)), (6, 3, "purchase", at(1)),               # at the same moment
            (7, 3, "add_to_cart", at(1, 5)),                                         # the second cart is left
            (8, None, "add_to_cart", at(1)), (9, 4, "purchase", at(3)), (10, 4, "add_to_cart", at(3, 1)), (11, 5, None, at(1))]
    spark.createDataFrame(rows, "event_id long, user_id long, event_type string, event_ts timestamp_ntz").write.parquet(
        f"{tmp_path}/web_events.parquet")
    got = {tuple(r) for r in cart_abandonment(spark, str(tmp_path)).collect()}
    assert got == {(date(2025, 1, 1), 3, 2), (date(2025, 1, 3), 1, 1)}


def test_days_between_orders(spark, tmp_path):
    rows = [(1, 1, datetime(2025, 1, 5, 23)), (2, 1, datetime(2025, 1, 1)), (3, 1, datetime(2025, 1, 5, 1)),
            (4, 1, datetime(2025, 1, 6)), (5, 1, datetime(2025, 1, 5, 1)), (6, 2, datetime(2025, 1, 1)),
            (7, None, datetime(2025, 1, 1)), (8, None, datetime(2025, 1, 2)),
            (9, 3, datetime(2025, 2, 28)), (10, 3, datetime(2025, 3, 1)), (11, 3, datetime(2025, 3, 5))]
    spark.createDataFrame(rows, "order_id long, shopper_id long, placed_at timestamp_ntz").write.parquet(f"{tmp_path}/shop_orders.parquet")
    got = {r.shopper_id: (r.gaps_days, r.median_gap_days) for r in repeat_purchase_gaps(spark, str(tmp_path)).collect()}
    assert got == {1: ([4, 0, 0, 1], 0.5), 3: ([1, 4], 2.5)}
