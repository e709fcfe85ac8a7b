"""How often rows move between tasks when no table is small enough to broadcast."""

import pytest

from delayscope.operators.rollups import item_rollup
from delayscope.plans.analytical import analytical_table
from delayscope.sources.tables import read_all_raw


@pytest.fixture
def steps(spark):
    """The names of a plan's steps on the way of its first table, the last step first."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)

    def found(df):
        node, names = df._jdf.queryExecution().executedPlan(), []
        while node.children().nonEmpty():
            names.append(node.nodeName())
            node = node.children().head()
        return names

    yield found
    for k, v in before.items():
        spark.conf.set(k, v)


def test_orders_move_by_customer_order_and_seller_only(spark, sf0001, steps):
    assert steps(analytical_table(spark, sf0001)).count("Exchange") == 3


def test_items_are_not_aggregated_before_they_move(spark, sf0001, steps):
    t = read_all_raw(spark, sf0001)
    names = steps(item_rollup(t["order_items"], t["products"], t["category_translation"]))
    assert not [n for n in names[names.index("Exchange") :] if "Aggregate" in n]
