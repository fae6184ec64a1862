"""What held when: customer states, price periods, sales by the city of the day, and orders after corrections.

Sales of a customer with very many of them are summed to days before they meet that customer's states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.text import normalize_status, strip_unicode
from kirana.plans import etl

MICROS_PER_DAY = 86_400_000_000
MONEY = "decimal(38,2)"


def periods(versions: DataFrame, key: str, at: str, state: str) -> DataFrame:
    """``key, state, previous, valid_from, valid_to``: one row for each unbroken run of equal ``state`` values.

    ``versions`` has at most one row for each ``key`` and ``at``. The last period of a key has no ``valid_to``,
    the first no ``previous``. A state that comes back later starts a new period.
    """
    in_time = Window.partitionBy(key).orderBy(at)
    changes = (versions.withColumn("previous", F.lag(state).over(in_time))
               .where(~F.col(state).eqNullSafe(F.col("previous"))))
    return changes.select(key, state, "previous", F.col(at).alias("valid_from"),
                          F.lead(at).over(in_time).alias("valid_to"))


def customer_history(versions: DataFrame) -> DataFrame:
    """Every state that a customer had, and when it held.

    Versions are cleaned like the customer feed. Of differing versions with one update time the smallest counts,
    compared field by field with NULLs first.
    """
    fields = [c for c in etl.CUSTOMER_COLUMNS if c != "source_customer_id"]
    settled = (etl.clean_customers(versions, also=["updated_at"])
               .groupBy("source_customer_id", "updated_at").agg(F.min(F.struct(*fields)).alias("state")))
    return periods(settled, "source_customer_id", "updated_at", "state").select(
        "source_customer_id", "state.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def customers_at(versions: DataFrame, day: str) -> DataFrame:
    """The customers as they were when ``day`` began (UTC): the latest version before it of each ID, if that has an email.

    Of differing versions with one update time the smallest counts, as in ``customer_history``.
    """
    fields = etl.CUSTOMER_COLUMNS[1:]
    before = etl.nulled_feed(versions.where(F.col("updated_at") < F.lit(f"{day}T00:00:00Z").cast("timestamp")))
    latest = F.min(F.struct((-F.unix_micros("updated_at")).alias("age"), *fields)).alias("state")
    return (etl.customer_fields(before, ["updated_at"]).groupBy("source_customer_id").agg(latest)
            .select("source_customer_id", *[F.col("state")[c].alias(c) for c in fields]).where(F.col("email").isNotNull()))


def city_revenue_at_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly sales per city, each counted where its customer lived at the end of the day of sale.

    Sales before a customer's first state take that state's city. Sales of customers without a state are left out.
    """
    days = (sales.groupBy("source_customer_id", "transaction_date")
            .agg(F.count("*").alias("sales"), F.sum("subtotal").alias("revenue"))
            .withColumn("day_end", (F.unix_date("transaction_date") + 1).cast("long") * MICROS_PER_DAY))
    first = F.lag("valid_from").over(Window.partitionBy("source_customer_id").orderBy("valid_from")).isNull()
    lived = history.select(
        "source_customer_id", F.lower(strip_unicode("city")).alias("city"),
        F.when(~first, F.unix_micros("valid_from")).alias("since"), F.unix_micros("valid_to").alias("until"))
    held = ((F.col("since").isNull() | (F.col("since") < F.col("day_end")))
            & (F.col("until").isNull() | (F.col("until") >= F.col("day_end"))))
    per_customer = (days.join(lived, "source_customer_id").where(held)
                    .groupBy("city", F.trunc("transaction_date", "month").alias("month"), "source_customer_id")
                    .agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue")))
    return per_customer.groupBy("city", "month").agg(
        F.sum("sales").alias("sales"), F.count("*").alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))


def price_history(revisions: DataFrame) -> DataFrame:
    """Every price that a product had, when it held, and its change from the price before.

    Revisions without a price are ignored; of several saved at one time, the lowest price counts.
    """
    priced = (revisions.where(F.col("price").isNotNull())
              .groupBy("product_id", "saved_at").agg(F.min("price").alias("price")))
    change = F.try_divide((F.col("price") - F.col("previous")).cast("double"), F.col("previous").cast("double"))
    return periods(priced, "product_id", "saved_at", "price").select(
        "product_id", "price", "valid_from", "valid_to", F.col("previous").alias("previous_price"),
        change.alias("change"))


def corrected_orders(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders in which a re-sent transaction counts once, in its latest status, beside the total as loaded.

    Rows of a transaction that arrived before its latest ones are superseded. An order of superseded rows alone stays,
    with zero amounts.
    """
    latest = F.max("received_at").over(Window.partitionBy("transaction_id"))
    marked = sales.withColumn("valid", F.col("received_at").eqNullSafe(latest)).withColumn("status", normalize_status("status"))
    named = ["Completed", "Pending", "Cancelled", "Returned"]

    def amount(condition, name):
        return F.coalesce(F.sum(F.when(condition, F.col("subtotal"))), F.lit(0)).cast(MONEY).alias(name)

    orders = marked.groupBy("source_customer_id", F.col("transaction_date").alias("order_date")).agg(
        amount(F.lit(True), "loaded_amount"),
        F.count_distinct(F.when(F.col("valid"), F.col("transaction_id"))).alias("transactions"),
        *[amount(F.col("valid") & (F.col("status") == s), f"{s.lower()}_amount") for s in named],
        amount(F.col("valid") & ~F.col("status").isin(named), "other_amount"))
    return orders.join(customers.select("source_customer_id").distinct(), "source_customer_id", "left_semi")
