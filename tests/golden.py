"""Small hand-made event tables for edge cases (made up for the tests; all on 2024-01-01 UTC)."""

import datetime as dt
from decimal import Decimal

from touchpoint.schemas import AD_CLICKS, CHECKOUTS, PRODUCTS, USERS


def ts(hms: str) -> dt.datetime:
    h, m, s = hms.split(":")
    sec, _, ms = s.partition(".")
    return dt.datetime(2024, 1, 1, int(h), int(m), int(sec), int((ms or "0").ljust(3, "0")) * 1000)


def users(spark, genders):
    return spark.createDataFrame([(u, f"name {u}", None, g, None, None, None, None) for u, g in genders], USERS)


def products(spark, rows):
    return spark.createDataFrame([(p, f"product {p}", c, "brand", Decimal(pr), Decimal(cr))
                                  for p, c, pr, cr in rows], PRODUCTS)


def clicks(spark, rows, ingest_delay_s=1):
    return spark.createDataFrame(
        [(cid, u, src, "agent", "192.0.2.1", ts(t), (ingest or ts(t)) + dt.timedelta(seconds=ingest_delay_s))
         for cid, u, src, t, ingest in rows], AD_CLICKS)


def checkouts(spark, rows, ingest_delay_s=1):
    out = []
    for cid, u, p, q, ship, disc, desc, t, ingest in rows:
        status = "Success" if desc == "None" else "Failed"
        out.append((cid, u, p, q, Decimal(ship), Decimal(disc), "Visa", status, desc, "1 Test Street",
                    ts(t), (ingest or ts(t)) + dt.timedelta(seconds=ingest_delay_s)))
    return spark.createDataFrame(out, CHECKOUTS)


def edge_case_tables(spark):
    u = users(spark, [("u1", "M"), ("u2", "F"), ("u3", "F"), ("u4", None), ("u5", "M")])
    p = products(spark, [("p1", "Books", "100.00", "0.10"), ("p2", "Toys", "10.05", "0.20"),
                         ("p3", "Laptops", "5000.00", "0.05")])
    c = clicks(spark, [("c1", "u1", "Google", "10:00:00.000", None), ("c2", "u1", "Facebook", "10:20:00.000", None),
                       ("c3", "u2", "Tiktok", "10:30:00.000", None), ("c4", "u3", "Gmail", "10:50:00.001", None),
                       ("c5", "u4", "Youtube", "10:39:50.000", None), ("c6", "u4", "Unknown", "10:39:50.000", None),
                       ("c7", "u9", "Twitter", "10:00:00.000", None)])
    k = checkouts(spark, [
        ("o1", "u1", "p1", 2, "5.00", "0.25", "None", "10:25:00.000", None),
        ("o2", "u1", "p1", 1, "5.00", "0.10", "Card Expired", "11:00:00.000", None),
        ("o3", "u1", "p2", 1, "9.00", "0.50", "None", "11:00:00.001", None),
        ("o4", "u2", "p3", 5, "10.00", "0.50", "None", "10:30:00.000", None),
        ("o5", "u3", "p1", 1, "1.00", "0.05", "Insufficient Fund", "10:50:00.000", None),
        ("o6", "u5", "p2", 2, "1.00", "0.20", "Card Expired", "10:55:00.000", None),
        ("o7", "u4", "p1", 3, "2.00", "0.30", "None", "10:40:00.000", None),
        ("o8", "u9", "p1", 1, "1.00", "0.10", "None", "10:10:00.000", None),
        ("o9", "u1", "p9", 1, "1.00", "0.10", "None", "10:10:00.000", None),
    ])
    return k, c, u, p
