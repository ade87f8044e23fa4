"""All clicks that touch a checkout, counted and credited without building pairs.

A click touches its user's checkouts for one lookback.  Clicks become two events, where that time
starts and where it ends, and take their place among the checkouts of (user, time bucket).  Running
totals over this order then know how many touches are open at a checkout, and the difference of a
running total between an event's end and start is what all checkouts in between add to a click.
The cost is linear in the input, however many clicks and checkouts a user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchpoint.functions.timefmt import interval_micros

OPENS, CHECKOUT, CLOSES = 0, 1, 2


def so_far(latest_first: bool = False) -> WindowSpec:
    """All events up to one, of one user and time bucket; those of one instant as they count: openings, checkouts, closings."""
    order = [F.desc(c) if latest_first else F.asc(c) for c in ("_time", "_kind")]
    return Window.partitionBy("_user", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def open_times(clicks: DataFrame, lookback: str) -> DataFrame:
    """When each click is a touch: (user_id, click_id, source, at, start, end), in microseconds.

    A click that was delivered with several times counts once at any instant, by the earliest copy that
    reaches it: a later copy takes over when the one before has ended.
    """
    span = interval_micros(lookback)
    copies = (clicks.filter(F.col("user_id").isNotNull() & F.col("click_timestamp").isNotNull())
              .groupBy("user_id", "click_id", F.unix_micros("click_timestamp").alias("at"))
              .agg(F.min(F.struct("ingested_at", "source")).alias("of")))
    before = F.lag("at").over(Window.partitionBy("user_id", "click_id").orderBy("at"))
    return copies.select("user_id", "click_id", F.col("of.source").alias("source"), "at",
                         F.greatest("at", before + span + 1).alias("start"), (F.col("at") + span).alias("end"))


def touch_events(checkouts: DataFrame, clicks: DataFrame, lookback: str, ties: bool = False) -> DataFrame:
    """Checkouts and the openings and closings of clicks around them, with running facts about touches.

    ``checkouts`` (user_id, checkout_timestamp and more) come back with ``touches``, their number, and ``first_touch``
    and ``last_touch`` (structs at, click_id, source; null without touches), by time and then click_id.  Rows of
    clicks have ``_kind`` OPENS or CLOSES and their own ``source``.  Without user or time there are no touches.
    With ``ties``, touches also know how many there are of their instant.
    """
    span = interval_micros(lookback)
    start, end = F.greatest("start", F.col("_bucket") * span), F.least("end", (F.col("_bucket") + 1) * span - 1)
    events = F.array(F.struct(F.lit(OPENS).alias("_kind"), start.alias("_time")), F.struct(F.lit(CLOSES).alias("_kind"), end.alias("_time")))
    touches = (open_times(clicks, lookback)
               .withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("start") / span), F.floor(F.col("end") / span))))
               .select(F.col("user_id").alias("_user"), "_bucket", "source", F.struct("at", "click_id", "source").alias("_touch"),
                       F.inline(events)))
    time = F.unix_micros("checkout_timestamp")
    known = F.col("user_id").isNotNull() & time.isNotNull()
    probes = checkouts.select("*", F.when(known, F.col("user_id")).alias("_user"), F.lit(CHECKOUT).alias("_kind"), time.alias("_time"),
                              # rows that nothing can touch are spread over tasks
                              F.when(known, F.floor(time / span)).otherwise(F.xxhash64(*checkouts.columns)).alias("_bucket"))
    both = probes.unionByName(touches, allowMissingColumns=True)
    kind = F.col("_kind")
    change = F.when(kind == OPENS, 1).when(kind == CLOSES, -1).otherwise(0)
    last = F.max(F.when(kind == OPENS, F.col("_touch"))).over(so_far())
    counted = both.withColumns({"touches": F.sum(change).over(so_far()), "_last": last})
    if ties:
        # within the partitions that are there already
        same = Window.partitionBy("_user", "_bucket", "_kind", "_touch.at")
        counted = counted.withColumn("_touch", F.col("_touch").withField("ties", F.count("*").over(same)))
    counted = counted.withColumn("_first", F.min(F.when(kind == CLOSES, F.col("_touch"))).over(so_far(latest_first=True)))
    touched = (kind == CHECKOUT) & (F.col("touches") > 0)
    return counted.withColumns({"first_touch": F.when(touched, F.col("_first")), "last_touch": F.when(touched, F.col("_last"))})
