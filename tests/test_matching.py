"""Cities, product names and baskets on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from kirana.plans import  matching


def cities(spark, rows):
    df = spark.createDataFrame([(f"C{i}", c) for i, c in enumerate(rows)], "source_customer_id string, city string")
    got = {r[0]: r[1] for r in matching.standard_cities(df).collect()}
    return [got[f"C{i}"] for i in range(len(rows))]


def test_cities_take_the_most_frequent_spelling(spark):
    assert cities(spark, ["Pune", "pune\t", " Pune", "PUNE", None, " \n", "Málaga", "malaga"]) == [
        "Pune", "Pune", "Pune", "Pune", None, None, "Málaga", "malaga"]


def test_words_repeated_three_times_are_kept_once(spark):
    long = "Fort " + "Hill " * 5000
    assert cities(spark, ["Old Town Town TOWN ", "Baden Baden", "a b a b a b", long]) == [
        "Old Town", "Baden Baden", "a b a b a b", "Fort Hill"]


def test_best_match_is_the_same_as_over_all_pairs(spark):
    words = [f"w{i:02d}" for i in range(24)]
    shop = [(f"P{i:02d}", " ".join(words[i % 5:i % 5 + n])) for i, n in enumerate([1, 2, 3, 5, 7, 8, 9, 10, 12, 16, 18])]
    held = [(f"D{i:03d}", "-".join(words[a:a + n]).upper()) for i, (a, n) in enumerate((a, n) for a in range(6) for n in range(1, 19))]
    shop += [("P90", None), ("P91", "!?"), ("P92", "unheard of"), ("P02", "w04 w05")]
    held += [("D900", "..."), ("D901", None)]
    got = matching.match_products(spark.createDataFrame(shop, "source_product_id string, product_name string"),
                                  spark.createDataFrame(held, "product_id string, name string")).collect()
    want = {}
    for p, a in shop:
        for d, b in held:
            x, y = set((a or "").split()), set((b or "").lower().split("-"))
            if a and b and len(x & y) / len(x | y) >= 0.5:
                want[p] = min(want.get(p, (0, "")), (-len(x & y) / len(x | y), d))
    assert {r[0]: (-r[2], r[1]) for r in got} == want
