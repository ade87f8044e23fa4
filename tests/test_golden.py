"""Edge cases: interval ends, ties, unknown keys, rounding, overflow and null groups."""

from decimal import Decimal

from golden import edge_case_tables, ts
from touchpoint.plans.attribution import attribute_checkouts
from touchpoint.plans.reports import (checkouts_by_category_of, checkouts_by_gender_of, checkouts_by_source_of,
                                      failures_by_reason_of, gender_share_of, published, revenue_profit_series_of)

AS_OF = "2024-01-01 11:30:00"


def _by_id(df):
    return {r.checkout_id: r for r in df.collect()}


def test_per_checkout_edge_cases(spark):
    rows = _by_id(attribute_checkouts(*edge_case_tables(spark), scope="checkout"))
    assert set(rows) == {"o1", "o2", "o3", "o4", "o5", "o6", "o7"}
    want = {"o1": ("Google", "50.00", "4.50"), "o2": ("Google", "10.00", "0.50"),
            "o3": ("Facebook", "5.03", "-0.80"), "o4": ("Tiktok", None, "624.50"),
            "o5": (None, "5.00", "0.40"), "o6": (None, "4.02", "0.60"), "o7": ("Youtube", "90.00", "8.80")}
    for k, (src, amt, prof) in want.items():
        r = rows[k]
        assert r.source == src, k
        assert r.total_amount == (Decimal(amt) if amt else None), k
        assert r.profit == Decimal(prof), k
    assert rows["o1"].click_timestamp == ts("10:00:00")
    assert rows["o7"].gender is None


def test_per_user_keeps_one_row_per_clicking_user_and_one_clickless(spark):
    rows = _by_id(attribute_checkouts(*edge_case_tables(spark), scope="user"))
    assert set(rows) == {"o1", "o4", "o5", "o7"}
    assert rows["o5"].source is None


def test_fifteen_second_lookback(spark):
    rows = _by_id(attribute_checkouts(*edge_case_tables(spark), scope="checkout", lookback="15 seconds"))
    assert {k for k, r in rows.items() if r.source is not None} == {"o4", "o7"}


def test_reports_at_one_instant(spark):
    df = published(attribute_checkouts(*edge_case_tables(spark), scope="checkout"))
    assert {r.source: r["count"] for r in checkouts_by_source_of(df, AS_OF).collect()} == {
        "Facebook": 1, "Google": 1, "Tiktok": 1, "Youtube": 1, None: 0}
    assert {r.category: r["count"] for r in checkouts_by_category_of(df, AS_OF).collect()} == {
        "Books": 3, "Toys": 2, "Laptops": 1}
    assert {r.gender: r["count"] for r in checkouts_by_gender_of(df, AS_OF).collect()} == {"M": 3, "F": 2, None: 0}
    share = {r.gender: r.percent for r in gender_share_of(df, AS_OF).collect()}
    assert share == {"M": 60.0, "F": 40.0, None: 0.0}
    assert {r.payment_description: r["count"] for r in failures_by_reason_of(df, AS_OF).collect()} == {
        "Card Expired": 2, "Insufficient Fund": 1}
    assert revenue_profit_series_of(df, AS_OF).count() == 6
