"""The pair-free attribution agrees with ranking the full candidate pairs."""

import pytest
from pyspark.sql import functions as F

from touchpoint.operators.interval import pairs_within
from touchpoint.operators.ranking import first_pairs
from touchpoint.plans.attribution import attribute_checkouts, enriched_checkouts, project_attribution
from touchpoint.sources.tables import Tables


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("scope", ["checkout", "user"])
def test_ranking_pairs_gives_the_same_attribution(spark, request, tables, scope):
    t = Tables(spark, request.getfixturevalue(tables))
    enriched = enriched_checkouts(t.checkouts, t.users, t.products)
    clicks = t.ad_clicks.select(F.col("user_id").alias("click_user_id"), "click_id", "source", "click_timestamp")
    pairs = pairs_within(enriched, clicks, left_key="user_id", left_time="checkout_timestamp",
                         right_key="click_user_id", right_time="click_timestamp", span="1 hour")
    via_pairs = project_attribution(first_pairs(pairs, scope))
    direct = attribute_checkouts(t.checkouts, t.ad_clicks, t.users, t.products, scope)
    assert via_pairs.exceptAll(direct).count() == 0 and direct.exceptAll(via_pairs).count() == 0
