import pytest

from compare import assert_same
from touchpoint.plans import messages as M
from touchpoint.plans.sqlref import reference_sql

QUERIES = ["click_message_decode", "checkout_message_decode", "topic_decode_summary", "attribution_from_messages"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference(spark, sf_dir, duck, name):
    assert_same(getattr(M, name)(spark, sf_dir), duck, reference_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(M, name)(spark, odd_dir), duck_odd, reference_sql(name))


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_quarantine_matches_reference(spark, request, tables):
    from conftest import duck_for
    d = request.getfixturevalue(tables)
    assert_same(M.message_quarantine(spark, d), duck_for(d), reference_sql("message_quarantine"))
