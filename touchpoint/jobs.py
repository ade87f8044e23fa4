"""Catalogue of the batch jobs by name, for the command line."""

from __future__ import annotations

from touchpoint.plans import (analytics, attribution, behaviour, change_log, delivery, dimensions, intake, live, messages,
                              reports, store, stream_replay)

_MODULES = (attribution, reports, analytics, behaviour, messages, dimensions, intake, delivery, store, stream_replay,
            change_log, live)
_NOT_JOBS = {"write_backfill", "write_day", "refresh_dimension_tables", "write_merged_attribution", "write_price_restatement",
             "attribution_table", "live_product_enrichment", "attribution_for_day", "replay_attribution",
             "batch_watermarks", "mark_late", "flag_replay", "replayed_streams", "merge_attribution",
             "merge_outcomes", "repeat_report", "daily_by", "timed", "published", "trailing_window",
             "failed_payments", "count_by", "order_by_count", "is_failed_payment"}


def catalogue() -> dict:
    """Every public function of the plan modules taking (spark, tables_dir)."""
    import inspect
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _NOT_JOBS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs
