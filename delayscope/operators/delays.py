"""Who and what makes orders late, where deliveries are breaking down, and whether
buyers come back afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.columns import flag, fractional_days, join_one_row, month_start, pct
from delayscope.functions.quantiles import exact_quantiles


def late_counts(df: DataFrame, keys: list[str], min_orders: int) -> DataFrame:
    """Orders, late orders and late rate of every group with enough orders."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("is_late").cast("long")).alias("late_orders"))
    return counts.where(F.col("orders") >= min_orders).withColumn("late_rate", pct(F.col("late_orders"), F.col("orders")))


def monthly_state_trend(df: DataFrame, min_orders: int = 10) -> DataFrame:
    """Late rate per purchase month and customer state, where there are enough orders."""
    known = df.where(F.col("customer_state").isNotNull())
    return late_counts(known.withColumn("month", month_start("order_purchase_timestamp")), ["month", "customer_state"], min_orders)


def seller_lateness(df: DataFrame, min_orders: int = 30) -> DataFrame:
    """Sellers with enough orders, ranked by late rate (ties by seller), with the median
    distance to their buyers.

    Sellers are ranked in slices: one per tenth of a percent, and for those exactly on it,
    as many share rates such as 0, one per start of the seller id. The number of slices is
    bounded, so only their sizes are added up in one task."""
    orders = df.where(F.col("primary_seller_id").isNotNull()).withColumnRenamed("primary_seller_id", "seller_id")
    medians = exact_quantiles(orders, "distance_km", [0.5], keys=["seller_id"], names=["median_distance_km"])
    sellers = late_counts(orders, ["seller_id"], min_orders).join(medians, "seller_id", "left")
    tenth = F.floor(F.col("late_rate") * 10)
    tied = F.col("late_rate") * 10 == tenth
    piece = F.struct((-tenth).alias("tenth"), tied.alias("tied"), F.when(tied, F.substring("seller_id", 1, 2)).alias("start"))
    sellers = sellers.withColumn("slice", piece)
    sizes = sellers.groupBy("slice").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("slice", (F.sum("size").over(Window.orderBy("slice")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("slice").orderBy(F.desc("late_rate"), "seller_id"))
    return sellers.join(before, "slice").select(
        (F.col("before") + place).cast("int").alias("rank"), "seller_id", "orders", "late_orders", "late_rate", "median_distance_km"
    )


def late_order_causes(df: DataFrame, items: DataFrame) -> DataFrame:
    """For every late order, whether the seller handed it over too late, the carrier took
    too long, or both. The seller alone is the cause if the parcel would have been in time
    without the delay of its hand-over; without a hand-over or its deadline, it is unknown."""
    deadlines = items.groupBy("order_id").agg(F.max("shipping_limit_date").alias("deadline"))
    late = df.where("is_late = 1").join(deadlines, "order_id", "left")
    handover, deadline = F.col("order_delivered_carrier_date"), F.col("deadline")
    overrun = F.col("order_delivered_customer_date") - F.col("order_estimated_delivery_date")
    cause = (
        F.when(handover.isNull() | deadline.isNull(), "unknown")
        .when(handover <= deadline, "carrier")
        .when(overrun <= handover - deadline, "seller")
        .otherwise("both")
    )
    return late.select(
        "order_id",
        F.col("primary_seller_id").alias("seller_id"),
        "days_late",
        fractional_days(handover, deadline).alias("handover_delay_days"),
        cause.alias("cause"),
    )


def disruption_alerts(orders: DataFrame, customers: DataFrame, min_due: int = 10, min_before: int = 30, weeks: int = 8) -> DataFrame:
    """Weeks in which far more of a state's due parcels were overdue than in the weeks before.

    An order is due at its promised time, and overdue if it arrives later or never. The
    usual rate comes from the `weeks` calendar weeks before; an alert is a rate more than
    three standard errors above it. Only weeks that have ended by the last purchase count."""
    delivered, due = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    status = F.coalesce("order_status", F.lit(""))
    kept = orders.where(~status.isin("canceled", "unavailable") & ((status != "delivered") | delivered.isNotNull()) & due.isNotNull())
    states = customers.where(F.col("customer_state").isNotNull()).select("customer_id", "customer_state").distinct()
    rows = kept.distinct().join(states, "customer_id")
    rows = rows.select(F.trunc(F.to_date(due), "week").alias("week"), "customer_state", F.coalesce(delivered > due, F.lit(True)).alias("overdue"))
    counts = rows.groupBy("week", "customer_state").agg(F.count(F.lit(1)).alias("due_orders"), F.count_if("overdue").alias("overdue_orders"))
    # A row per week and state is left, so a state's history is short.
    history = Window.partitionBy("customer_state").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -7)
    counts = counts.withColumns({"n": F.sum("due_orders").over(history), "k": F.sum("overdue_orders").over(history)})
    latest = orders.agg(F.max("order_purchase_timestamp").alias("latest"))
    ended = join_one_row(counts, latest).where(F.date_add("week", 7).cast("timestamp_ntz") <= F.col("latest"))
    enough = ended.where((F.col("due_orders") >= min_due) & (F.col("n") >= min_before))
    rate, usual = F.col("overdue_orders") / F.col("due_orders"), (F.col("k") + 1) / (F.col("n") + 2)
    found = enough.withColumns({"overdue_rate": rate, "usual_rate": usual})
    limit = F.col("usual_rate") + 3 * F.sqrt(F.col("usual_rate") * (1 - F.col("usual_rate")) / F.col("due_orders"))
    return found.select(
        "week", "customer_state", "due_orders", "overdue_orders", "overdue_rate", "usual_rate", (F.col("overdue_rate") > limit).alias("alert")
    )


def buyer_return_rates(orders: DataFrame, customers: DataFrame, days: int = 180) -> DataFrame:
    """How many buyers order again within `days` of their first delivery, by month of the
    first purchase and whether that delivery was late.

    Only buyers whose first order was delivered at least `days` before the last purchase
    of all count, as the others still have time to return."""
    span = F.make_dt_interval(F.lit(days))
    buyers = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", F.col("customer_unique_id").alias("buyer")).distinct()
    columns = ["order_id", "order_status", "order_delivered_customer_date", "order_estimated_delivery_date"]
    bought = F.col("order_purchase_timestamp").alias("bought")
    theirs = orders.where(bought.isNotNull()).select("customer_id", bought, *columns).join(buyers, "customer_id")
    first = theirs.groupBy("buyer").agg(F.min(F.struct("bought", *columns)).alias("first"))
    delivered, promised = F.col("first.order_delivered_customer_date"), F.col("first.order_estimated_delivery_date")
    latest = orders.agg(F.max("order_purchase_timestamp").alias("latest"))
    judged = join_one_row(first, latest).where((F.col("first.order_status") == "delivered") & promised.isNotNull() & (delivered <= F.col("latest") - span))
    judged = judged.select(
        "buyer", F.col("first.order_id").alias("first_id"), month_start("first.bought").alias("month"), flag(delivered > promised).alias("is_late"),
        delivered.alias("delivered"),
    )
    again = judged.join(theirs.select("buyer", "order_id", "bought"), "buyer").where(
        (F.col("order_id") != F.col("first_id")) & (F.col("bought") > F.col("delivered")) & (F.col("bought") <= F.col("delivered") + span)
    )
    found = judged.join(again.select("buyer").distinct().withColumn("back", F.lit(1)), "buyer", "left")
    counts = found.groupBy("month", "is_late").agg(F.count(F.lit(1)).alias("buyers"), F.count("back").alias("returned_buyers"))
    return counts.withColumn("return_rate", pct(F.col("returned_buyers"), F.col("buyers")))
