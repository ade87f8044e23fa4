"""Time-interval matching between two keyed event tables.

Two operators, both bucketed by time so that a very active key (a crawler
account, say) is split across many tasks instead of landing in one:

* ``earliest_within`` finds, for each probe row, the smallest target of the
  same key whose time lies in ``[probe_time, probe_time + span]``.  It is a
  forward as-of lookup done with one running-minimum window per
  (key, time bucket); it never materialises the candidate pairs, so its cost
  is linear in the input whatever the number of candidates per probe.
* ``pairs_within`` is the full left interval join (every candidate pair), for
  the reports that want the pairs themselves.

Buckets are ``span`` wide by default.  A target at time t sits in bucket
floor(t/width) and is copied into the ``ceil(span/width)`` buckets before it
(``earliest_within``) or after it (``pairs_within``), so every probe finds
all of its candidates inside one bucket and each pair is produced exactly
once.  A narrower ``bucket`` trades more target copies for smaller groups,
for keys so hot that even one lookback-wide slice of them is too big for a
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoint.functions.timefmt import interval_micros

_KEY, _TIME, _BUCKET, _KIND, _MATCH, _BEST = "_ip_key", "_ip_time", "_ip_bucket", "_ip_kind", "_ip_match", "_ip_best"


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def _copies(span_us: int, width_us: int) -> int:
    return -(-span_us // width_us)


def earliest_within(probes: DataFrame, targets: DataFrame, *, probe_key: str, probe_time: Column,
                    target_key: str, target_time: str, span: str, target_fields: list[str],
                    match_col: str = "match", bucket: str | None = None) -> DataFrame:
    """Add ``match_col``: the earliest qualifying target of each probe, or null.

    Targets qualify when they share the key and ``probe_time <= target_time
    <= probe_time + span`` (both ends inclusive).  "Earliest" is the smallest
    ``struct(target_time, *target_fields)``, so later fields break ties.
    Probe rows with a null key or time get a null match; every probe row
    comes back exactly once.  Null keys or times on the target side never
    match.
    """
    span_us = interval_micros(span)
    width = interval_micros(bucket) if bucket else span_us
    if span_us <= 0 or width <= 0:
        raise ValueError("span and bucket must be positive")
    copies = _copies(span_us, width)
    probe_cols = probes.columns
    p = probes.withColumn(_TIME, probe_time).withColumn(_KEY, F.col(probe_key))
    # Probes that cannot match (null key or time) take a hash as their bucket:
    # they pass through the same single window pass, spread over tasks, and
    # find no target because no target has a null key.
    unmatchable = F.col(_KEY).isNull() | F.col(_TIME).isNull()
    spread = F.xxhash64(*[F.col(c) for c in probe_cols])
    pb = (p.withColumn(_BUCKET, F.when(unmatchable, spread).otherwise(_bucket(F.col(_TIME), width)))
          .withColumn(_KEY, F.when(~unmatchable, F.col(_KEY)))
          .withColumn(_KIND, F.lit(1)))

    t = (targets
         .filter(F.col(target_key).isNotNull() & F.col(target_time).isNotNull())
         .select(F.col(target_key).alias(_KEY), F.col(target_time).alias(_TIME),
                 F.struct(F.col(target_time), *[F.col(c) for c in target_fields]).alias(_MATCH)))
    # Each target serves probes of its own bucket and of the ``copies`` buckets before.
    own = _bucket(F.col(_TIME), width)
    t = t.withColumn(_BUCKET, F.explode(F.sequence(own - copies, own))).withColumn(_KIND, F.lit(0))

    both = pb.unionByName(t, allowMissingColumns=True)
    # Descending time, targets before probes at equal time: the running minimum
    # at a probe row is the smallest target at or after the probe time.
    w = (Window.partitionBy(_KEY, _BUCKET)
         .orderBy(F.col(_TIME).desc(), F.col(_KIND).asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumn(_BEST, F.min(_MATCH).over(w))
             .filter(F.col(_KIND) == 1))
    in_span = F.col(f"{_BEST}.{target_time}") <= F.col(_TIME) + F.expr(f"INTERVAL {span}")
    return found.withColumn(match_col, F.when(in_span, F.col(_BEST))).select(*probe_cols, match_col)


def pairs_within(left: DataFrame, right: DataFrame, *, left_key: str, left_time: str,
                 right_key: str, right_time: str, span: str, how: str = "left",
                 bucket: str | None = None) -> DataFrame:
    """Interval join: right rows of the same key with ``right_time <= left_time <= right_time + span``.

    ``how="left"`` keeps left rows without a partner once, padded with nulls.
    Output has the left columns followed by the right columns; key and time
    column names must differ between the sides.
    """
    span_us = interval_micros(span)
    width = interval_micros(bucket) if bucket else span_us
    copies = _copies(span_us, width)
    lb, rb = "_ip_lbucket", "_ip_rbucket"
    l = left.withColumn(lb, _bucket(F.col(left_time), width))
    # A right row at bucket c can pair with left rows of buckets c to c + copies.
    own = _bucket(F.col(right_time), width)
    r = (right.filter(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
         .withColumn(rb, F.explode(F.sequence(own, own + copies))))
    cond = ((l[left_key] == r[right_key]) & (l[lb] == r[rb])
            & (r[right_time] <= l[left_time])
            & (l[left_time] <= r[right_time] + F.expr(f"INTERVAL {span}")))
    return l.join(r, cond, how).select(*left.columns, *right.columns)
