"""Who a customer is: several accounts made one, and sales exported without telling whose they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.text import email_key, strip_unicode
from kirana.plans import etl

MONEY = "decimal(38,2)"


def merge_accounts(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """One row for each customer, who may have several accounts with one email, with all their purchases.

    Accounts belong together if their current emails are equal but for case and outer white space; an email without ``@`` joins
    nobody. Names, phone and city are the newest known of any account, on a tie the smallest; the registration date is the earliest.
    Sales are summed to days before they meet the accounts, so an account with very many of them is a few hundred rows.
    """
    rows = etl.clean_customers(versions, also=["updated_at"])
    fields = etl.CUSTOMER_COLUMNS[1:]
    current = rows.groupBy("source_customer_id").agg(F.min(F.struct((-F.unix_micros("updated_at")).alias("age"), *fields)).alias("state"))
    key = email_key("state.email")
    accounts = current.select("source_customer_id", key.alias("email_key"),
                              F.when(key.contains("@"), key).otherwise(F.concat(F.lit("\n"), "source_customer_id")).alias("who"))
    newest = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct((-F.unix_micros("updated_at")).alias("age"), c))).getField(c).alias(c)
    known = ["first_name", "last_name", "phone", "city"]
    merged = rows.join(accounts, "source_customer_id").groupBy("who").agg(
        F.array_sort(F.collect_set("source_customer_id")).alias("source_ids"), F.min("email_key").alias("email_key"),
        *map(newest, known), F.min("registration_date").alias("registration_date"))
    days = sales.groupBy("source_customer_id", "transaction_date").agg(F.sum("subtotal").alias("spend"))
    bought = (days.join(accounts.select("source_customer_id", "who"), "source_customer_id")
              .groupBy("who").agg(F.count_distinct("transaction_date").alias("orders"), F.sum("spend").alias("spend")))
    return merged.join(bought, "who", "left").select(
        F.col("source_ids")[0].alias("customer_id"), "source_ids", "email_key", *known, "registration_date",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend"))


def keyed_hash(column: str, secret: str) -> Column:
    """HMAC-SHA-256 of a text: without the secret, nobody can compute it or find the text by trying."""
    block = secret.encode()
    if not block or len(block) > 64:
        raise ValueError("the secret must have 1 to 64 bytes")
    inner, outer = [F.lit(bytes(b ^ pad for b in block.ljust(64, b"\0"))) for pad in (0x36, 0x5C)]
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(column).cast("binary")), 256))), 256)


def _where_shared(customers: DataFrame, traits: list[str], k: int) -> DataFrame:
    """``customers`` with ``shared``: whether at least ``k`` of them have the same ``traits``; NULL is a value too."""
    groups = customers.groupBy(*[F.col(t).alias(f"_{t}") for t in traits]).agg((F.count("*") >= k).alias("shared"))
    same = F.lit(True)
    for t in traits:
        same = same & F.col(t).eqNullSafe(F.col(f"_{t}"))
    return customers.join(groups, same).drop(*[f"_{t}" for t in traits])


def anonymous_sales(sales: DataFrame, history: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Sales with a key for each customer instead of the ID, and only traits that at least ``k`` customers share.

    Traits are the city and the year of registration. A rare pair loses the city; a year that is rare among customers without city
    is taken too; if fewer than ``k`` then have neither, these and their sales are left out.
    """
    current = history.where("is_current").select(
        "source_customer_id", F.lower(strip_unicode("city")).alias("city"), F.year("registration_date").alias("registration_year"))
    customers = current.join(sales.select("source_customer_id").distinct(), "source_customer_id", "left_semi")
    customers = _where_shared(customers, ["city", "registration_year"], k).withColumn("city", F.when(F.col("shared"), F.col("city"))).drop("shared")
    nowhere = _where_shared(customers.where(F.col("city").isNull()), ["registration_year"], k) \
        .withColumn("registration_year", F.when(F.col("shared"), F.col("registration_year"))).drop("shared")
    plain = _where_shared(nowhere.where(F.col("registration_year").isNull()), ["registration_year"], k).where("shared").drop("shared")
    kept = customers.where(F.col("city").isNotNull()).unionByName(nowhere.where(F.col("registration_year").isNotNull())).unionByName(plain)
    return sales.join(kept, "source_customer_id").select(
        keyed_hash("source_customer_id", secret).alias("customer_key"), "city", "registration_year",
        F.trunc("transaction_date", "month").alias("month"), "source_product_id", "quantity", "subtotal")
