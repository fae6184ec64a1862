"""Appending a batch of reviews once, on rows made up for this test."""

from __future__ import annotations

import datetime as dt

from kirana.plans import catalog
from kirana.schemas import CATALOG_DOC, NEW_REVIEWS


def test_a_replayed_batch_adds_nothing(spark):
    def doc(product, reviews):
        return {f.name: {"product_id": product, "reviews": reviews}.get(f.name) for f in CATALOG_DOC.fields}

    at = dt.datetime(2024, 6, 1, 12)
    old = [("U1", "ann", 5, "good", "2024-06-01"), ("U2", "bob", None, None, "2024-06-01")]
    docs = spark.createDataFrame([doc("A", old), doc("A", None), doc("B", []), doc("C", old)], CATALOG_DOC)
    new = spark.createDataFrame(
        [("A", "U1", 5, "good", at), ("A", "U2", None, None, at), ("A", "U3", 1, None, at), ("A", "U3", 1, None, at),
         ("B", "U1", None, "fine", at), ("b", "U1", 4, "lost", at)], NEW_REVIEWS)
    once = catalog.append_reviews(docs, new, idempotent=True)

    def users(df):
        return sorted((r.product_id, [x.user_id for x in r.reviews]) for r in df.collect())

    assert users(once) == [("A", ["U1", "U2", "U3"]), ("A", ["U1", "U2", "U3"]), ("B", ["U1"]), ("C", ["U1", "U2"])]
    assert users(catalog.append_reviews(once, new, idempotent=True)) == users(once)
