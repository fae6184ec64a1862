"""Feeds kept as CSV and JSON give the jobs the same rows. The field values are made up for these tests."""

from __future__ import annotations

import json

from kirana import jobs
from kirana.schemas import FEED_SCHEMAS
from kirana.sources.feeds import scan_json_documents

CUSTOMERS = '''customer_id,first_name,last_name,email,phone,city,registration_date
C1,"Ann ""A.""",Rao,ann@example.com,0123456789," Pune, old
town ",2023-01-05
C2,José,,jose@example.com,,,
'''
PRODUCTS = '''product_name,product_id,category,price,stock_quantity
"Lamp, red",P1,home,100.50,007
'''
SALES = '''transaction_id,customer_id,product_id,quantity,unit_price,transaction_date,status,received_at
T1,C1,P1,2,99.99,2024-02-03,Completed,2024-02-03T10:00:00.123456Z
T2,C1,P9,1,5,02/03/2024,Pending,2024-02-04T10:00:00Z
'''


def test_csv_feeds_load_into_the_four_tables(spark, tmp_path):
    for name, text in (("customers_raw", CUSTOMERS), ("products_raw", PRODUCTS), ("sales_raw", SALES)):
        (tmp_path / f"{name}.csv").write_text(text, newline="")
    got = jobs.clean_customers(spark, str(tmp_path)).orderBy("source_customer_id").collect()
    assert [(r.first_name, r.phone, r.city) for r in got] == [('Ann "A."', "+91-0123456789", " Pune, old\ntown "), ("José", None, None)]
    assert jobs.clean_products(spark, str(tmp_path)).first().product_name == "Lamp, red"
    lines = jobs.load_order_lines(spark, str(tmp_path), str(tmp_path / "warehouse")).collect()
    assert sorted((r.email, str(r.order_date), str(r.total_amount), r.product_name, r.quantity, str(r.subtotal)) for r in lines
                  if r.product_name) == [("ann@example.com", "2024-02-03", "204.98", "Lamp, red", 2, "199.98")]
    assert [(r.category, str(r.subtotal)) for r in lines if not r.product_name] == [(None, "5.00")]


def test_json_array_loads_once(spark, tmp_path):
    docs = [{"reviews": [], "product_id": "A1", "name": 'Tea "नीम"\nleaf', "price": 1234567890.12, "tags": ["b", "a", "b"],
             "specifications": {"z": None, "a": "1"}, "created_at": "2024-01-02T03:04:05.678901Z"},
            {"product_id": "A2", "name": "Mug", "specifications": None}]
    (tmp_path / "catalog_docs.json").write_text(json.dumps(docs, ensure_ascii=False))
    for _ in range(2):
        rows = jobs.load_catalog_documents(spark, str(tmp_path), str(tmp_path / "target")).orderBy("product_id").collect()
        assert [r.name for r in rows] == ['Tea "नीम"\nleaf', "Mug"]
        assert str(rows[0].price) == "1234567890.12" and rows[0].reviews == [] and rows[0].tags == ["b", "a", "b"]
        assert [tuple(e) for e in rows[0].specifications] == [("a", "1"), ("z", None)] and rows[1].specifications is None
        assert rows[0].created_at.microsecond == 678901


def test_json_array_of_one_document_a_line_is_read_by_several_tasks(spark, tmp_path):
    docs = [{"product_id": f"P{i}", "name": f"Tea, [{i}],", "tags": ["a", "]"], "price": 1.5} for i in range(2000)]
    (tmp_path / "lines.json").write_text("[" + ",\n".join(map(json.dumps, docs)) + "\n]\n")
    (tmp_path / "indented.json").write_text(json.dumps(docs, indent=1))
    lines, indented = (scan_json_documents(spark, str(tmp_path / f"{name}.json"), FEED_SCHEMAS["catalog_docs"]) for name in ("lines", "indented"))
    assert sorted((r.product_id, r.name, r.tags) for r in lines.collect()) == sorted((d["product_id"], d["name"], d["tags"]) for d in docs)
    assert sorted(indented.select("product_id", "name", "price").collect()) == sorted(lines.select("product_id", "name", "price").collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert scan_json_documents(spark, str(tmp_path / "lines.json"), FEED_SCHEMAS["catalog_docs"]).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
