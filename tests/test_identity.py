"""Exports without identities, and sales beside reviews, against plain computations of the same."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kirana import jobs
from kirana.plans import etl, identity
from kirana.sources.feeds import load_catalog_docs, load_feeds, load_new_reviews
from tests.oracle import assert_same_rows


def test_exported_sales_hide_rare_traits_and_ids(spark, small_dir):
    got = jobs.anonymous_sales_export(spark, small_dir, secret="made up for the test", k=5).collect()
    sales = jobs.clean_sales(spark, small_dir).collect()
    states = {r.source_customer_id: ((r.city or "").strip().lower() if r.city is not None else None, r.registration_date and r.registration_date.year)
              for r in jobs.customer_history(spark, small_dir).where("is_current").collect()}
    traits = {c: states[c] for c in {s.source_customer_id for s in sales} if c in states}
    held = Counter(traits.values())
    traits = {c: t if held[t] >= 5 else (None, t[1]) for c, t in traits.items()}
    held = Counter(t for t in traits.values() if t[0] is None)
    traits = {c: t if t[0] is not None or held[t] >= 5 else (None, None) for c, t in traits.items()}
    if Counter(traits.values())[None, None] < 5:
        traits = {c: t for c, t in traits.items() if t != (None, None)}
    key = lambda c: hmac.new(b"made up for the test", c.encode(), hashlib.sha256).hexdigest()
    assert_same_rows(got, [(key(s.source_customer_id), *traits[s.source_customer_id], s.transaction_date.replace(day=1), s.source_product_id, s.quantity, s.subtotal)
                           for s in sales if s.source_customer_id in traits])
    assert len(got) > 1000 and any(r.city is None for r in got)


def test_few_customers_without_traits_are_left_out(spark):
    states = spark.createDataFrame([(f"C{i}", "Rome" if i < 6 else f"Town {i}", True) for i in range(9)], "source_customer_id string, city string, is_current boolean") \
        .withColumn("registration_date", F.when(F.col("source_customer_id") < "C6", F.lit("2020-01-01")).otherwise(F.concat(F.lit("201"), F.substring("source_customer_id", 2, 1), F.lit("-01-01"))).cast("date"))
    sales = states.select("source_customer_id", F.lit("2024-05-06").cast("date").alias("transaction_date"), F.lit("P").alias("source_product_id"), F.lit(1).alias("quantity"), F.lit(2).alias("subtotal"))
    assert {(r.city, r.registration_year) for r in identity.anonymous_sales(sales, states, "x", 5).collect()} == {("rome", 2020)}
    assert identity.anonymous_sales(sales, states, "x", 3).count() == 9
    with pytest.raises(ValueError):
        identity.keyed_hash("c", "")


def test_sales_stand_beside_reviews(spark, data_root):
    folder = f"{data_root}/sf0.01"
    feeds = load_feeds(spark, folder)
    match = {r.source_product_id: r.catalog_product_id for r in jobs.product_catalog_match(spark, folder).collect()}
    reviews, sold, named = defaultdict(set), defaultdict(list), {}
    for r in load_catalog_docs(spark, folder).select("product_id", F.explode("reviews").alias("r")).select("product_id", "r.*").collect():
        reviews[r.product_id].add((r.user_id, r.rating, r.comment, r.date))
    for r in load_new_reviews(spark, folder).collect():
        reviews[r.product_id].add((r.user_id, r.rating, r.comment, r.review_time.date().isoformat()))
    for s in etl.clean_sales(feeds.sales).collect():
        sold[s.source_product_id].append(s)
    for p in etl.clean_products(feeds.products).collect():
        old = named.get(p.source_product_id)
        new = (p.product_name or "", p.category or "")
        named[p.source_product_id] = min(old, new) if old else new
    want = []
    for p, (name, category) in named.items():
        own, found = sold[p], reviews[match.get(p)]
        ratings = [r[1] for r in found if r[1] is not None]
        back = sum((s.status or "").strip().lower() == "returned" for s in own)
        want.append((p, name, category, len(own), sum(s.quantity or 0 for s in own), sum(s.subtotal or 0 for s in own), back / len(own) if own else None,
                     match.get(p), len(found), sum(ratings) / len(ratings) if ratings else None))
    got = jobs.product_sales_and_reviews(spark, folder).fillna({"product_name": ""}).collect()
    assert_same_rows(got, [(*w[:5], float(w[5]), *w[6:]) for w in want])
    assert any(r.reviews for r in got)
