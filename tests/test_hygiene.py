import pytest

from compare import assert_same
from touchpoint.plans import delivery as D
from touchpoint.plans.sqlref import reference_sql
from touchpoint.sources.tables import Tables

QUERIES = [(D, "checkout_dedup"), (D, "click_dedup"), (D, "duplicate_delivery_report"),
           (D, "checkout_validation_quarantine"), (D, "attribution_quarantine_summary"),
           (D, "click_validation_quarantine"),
           
           ]


@pytest.mark.parametrize("mod,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_matches_reference(spark, sf_dir, duck, mod, name):
    assert_same(getattr(mod, name)(spark, sf_dir), duck, reference_sql(name))


@pytest.mark.parametrize("mod,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, mod, name):
    assert_same(getattr(mod, name)(spark, odd_dir), duck_odd, reference_sql(name))


def test_dedup_is_idempotent(spark, sf_dir):
    from touchpoint.operators.dedup import first_arrival
    once = D.checkout_dedup(spark, sf_dir)
    twice = first_arrival(once, "checkout_id")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_enrichment_losses_account_for_every_row(spark, odd_dir):
    summary = D.attribution_quarantine_summary(spark, odd_dir).collect()
    for r in summary:
        assert r.arrivals == r.dropped + r.enriched
        assert max(r.unknown_user, r.unknown_product) <= r.dropped <= r.unknown_user + r.unknown_product
    assert sum(r.arrivals for r in summary) == Tables(spark, odd_dir).checkouts.count()
