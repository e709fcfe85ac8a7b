"""Seller records at the time of purchase."""

from datetime import datetime, timedelta

from delayscope.operators.track_record import seller_track_record

START = datetime(2018, 3, 1, 12)


def orders(spark, rows):
    """(order, seller, day bought, day delivered, late), days counted from START."""
    moment = lambda day: None if day is None else START + timedelta(days=day)
    rows = [(o, s, moment(b), moment(d), late) for o, s, b, d, late in rows]
    return spark.createDataFrame(
        rows,
        "order_id string, primary_seller_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, is_late int",
    )


def records(df):
    return {r.order_id: (r.prior_orders, r.prior_late, r.prior_late_rate) for r in seller_track_record(df).collect()}


def test_only_earlier_deliveries_count(spark):
    rows = [("a", "s", 0, 1, 0), ("b", "s", 0.5, 3, 1), ("c", "s", 2, 9, 0), ("d", "s", 5, 20, 1), ("e", "other", 5, 6, 1)]
    rows += [("same moment", "s", 3, 30, 0), ("own", "s", 6, 4, 1), ("later", "s", 6.5, 40, 0), ("nobody", None, 7, 8, 1), ("nobody 2", None, 9, 10, 1)]
    found = records(orders(spark, rows))
    assert found["d"] == (3, 2, 2 / 3)  # a, b and the order delivered before it was bought
    assert found["a"] == found["e"] == found["nobody 2"] == (0, 0, None)
    assert found["same moment"] == (1, 0, 0.0)
    assert found["own"] == (2, 1, 0.5) and found["later"] == (3, 2, 2 / 3)


def test_later_orders_change_nothing(spark):
    rows = [(f"o{i}", "big", i / 7, i / 7 + i % 5 + 0.5, int(i % 5 > 3)) for i in range(200)]
    whole, cut = records(orders(spark, rows)), records(orders(spark, [r for r in rows if r[3] < 15]))
    assert all(whole[r[0]] == cut[r[0]] for r in rows if r[2] <= 15 and r[0] in cut)
