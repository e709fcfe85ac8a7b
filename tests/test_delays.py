"""Causes and effects of late deliveries."""

from datetime import datetime, timedelta

from delayscope.operators.delays import buyer_return_rates, disruption_alerts, late_order_causes, seller_lateness

START = datetime(2018, 1, 1)  # a Monday
ORDERS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz,"
    " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)


def day(n):
    return None if n is None else START + timedelta(days=n)


def shop_orders(spark, rows):
    """(order, customer, status, bought, delivered, promised), in days from START."""
    return spark.createDataFrame([(o, c, s, day(a), day(b), day(e)) for o, c, s, a, b, e in rows], ORDERS)


def test_cause_of_a_late_order(spark):
    # Handed over and due to be, delivered and promised.
    cases = {"seller": (12, 10, 22, 20), "both": (12, 10, 23, 20), "carrier": (10, 10, 23, 20), "unknown": (None, 10, 23, 20)}
    orders = spark.createDataFrame(
        [(name, "s", 1, float(d - p), day(h), day(d), day(p)) for name, (h, _, d, p) in cases.items()] + [("in time", "s", 0, -1.0, day(1), day(2), day(3))],
        "order_id string, primary_seller_id string, is_late int, days_late double, order_delivered_carrier_date timestamp_ntz,"
        " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    items = [(name, day(limit - k)) for name, (_, limit, _, _) in cases.items() for k in (0, 3)]
    found = late_order_causes(orders, spark.createDataFrame(items, "order_id string, shipping_limit_date timestamp_ntz")).collect()
    assert {r.order_id: r.cause for r in found} == {name: name for name in cases}
    assert {r.order_id: r.handover_delay_days for r in found} == {"seller": 2, "both": 2, "carrier": 0, "unknown": None}


def test_alert_needs_far_more_overdue_orders_than_usual(spark):
    def week(state, number, due, overdue):
        at = 7 * number + 1
        return [(f"{state}{number} {i}", state, "delivered", at - 5, at + 1 if i < overdue else at - 1, at) for i in range(due)]

    rows = [r for state in "AB" for n in range(8) for r in week(state, n, 6, int(n < 2))]
    rows += week("A", 8, 20, 5) + week("B", 8, 20, 4) + [("last", "A", "shipped", 63, None, 80), ("gone", "A", "canceled", 50, None, 57)]
    customers = spark.createDataFrame([("A", "A"), ("B", "B"), ("B", "B")], "customer_id string, customer_state string")
    found = disruption_alerts(shop_orders(spark, rows), customers).where("week = '2018-02-26'").collect()
    assert {(r.customer_state, r.due_orders, r.overdue_orders, r.usual_rate, r.alert) for r in found} == {("A", 20, 5, 0.06, True), ("B", 20, 4, 0.06, False)}
    assert disruption_alerts(shop_orders(spark, []), customers).count() == 0


def test_buyers_return_within_the_time_given(spark):
    done = lambda order, customer, bought, delivered: (order, customer, "delivered", bought, delivered, 10)
    rows = [done("a1", "a", 0, 5), done("a2", "a'", 185, 190), done("b1", "b", 0, 5), done("b2", "b", 185.5, 190), done("c1", "c", 0, 12), done("c2", "c", 11, 20)]
    rows += [("d1", "d", "canceled", 0, None, 10), done("d2", "d", 1, 5), done("e1", "e", 350, 355), done("last", "nobody", 400, 405)]
    pairs = [(c, c[0]) for c in ("a", "a'", "b", "c", "d", "e")]
    customers = spark.createDataFrame(pairs, "customer_id string, customer_unique_id string")
    found = buyer_return_rates(shop_orders(spark, rows), customers).collect()
    assert {(r.month.isoformat(), r.is_late, r.buyers, r.returned_buyers, r.return_rate) for r in found} == {("2018-01-01", 0, 2, 1, 50.0), ("2018-01-01", 1, 1, 0, 0.0)}


def test_sellers_are_ranked_across_slices(spark):
    rates = {f"{i * 7919 % 97:02d}s": (i % 5, 4 + i % 3) for i in range(60)}
    rows = [(seller, int(k < late), float(k)) for seller, (late, n) in rates.items() for k in range(n)]
    found = seller_lateness(spark.createDataFrame(rows, "primary_seller_id string, is_late int, distance_km double"), 4).orderBy("rank").collect()
    want = sorted(rates, key=lambda s: (-min(rates[s]) / rates[s][1], s))
    assert [r.seller_id for r in found] == want and [r.rank for r in found] == list(range(1, 61))
