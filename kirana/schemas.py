"""Fixed schemas of the raw feeds, the catalog and the loaded tables.

Feeds are read as text with these schemas (never inferred), so leading zeros and
odd tokens survive until the cleaning jobs decide what they mean.
"""

from pyspark.sql import types as T

S = T.StringType()

CUSTOMERS_RAW = T.StructType([
    T.StructField("customer_id", S), T.StructField("first_name", S), T.StructField("last_name", S),
    T.StructField("email", S), T.StructField("phone", S), T.StructField("city", S),
    T.StructField("registration_date", S),
])

PRODUCTS_RAW = T.StructType([
    T.StructField("product_id", S), T.StructField("product_name", S), T.StructField("category", S),
    T.StructField("price", S), T.StructField("stock_quantity", S),
])

SALES_RAW = T.StructType([
    T.StructField("transaction_id", S), T.StructField("customer_id", S), T.StructField("product_id", S),
    T.StructField("quantity", S), T.StructField("unit_price", S), T.StructField("transaction_date", S),
    T.StructField("status", S), T.StructField("received_at", T.TimestampType()),
])

REVIEW = T.StructType([
    T.StructField("user_id", S), T.StructField("username", S), T.StructField("rating", T.IntegerType()),
    T.StructField("comment", S), T.StructField("date", S),
])

CATALOG_DOC = T.StructType([
    T.StructField("product_id", S), T.StructField("name", S), T.StructField("category", S),
    T.StructField("subcategory", S), T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("stock", T.IntegerType()), T.StructField("specifications", T.MapType(S, S)),
    T.StructField("reviews", T.ArrayType(REVIEW)), T.StructField("tags", T.ArrayType(S)),
    T.StructField("warranty_months", T.IntegerType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

NEW_REVIEWS = T.StructType([
    T.StructField("product_id", S), T.StructField("user_id", S), T.StructField("rating", T.IntegerType()),
    T.StructField("comment", S), T.StructField("review_time", T.TimestampType()),
])

CUSTOMER_VERSIONS = T.StructType([*CUSTOMERS_RAW.fields, T.StructField("updated_at", T.TimestampType())])

CATALOG_REVISIONS = T.StructType([
    T.StructField("product_id", S), T.StructField("name", S), T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("stock", T.IntegerType()), T.StructField("saved_at", T.TimestampType()),
])

FEED_SCHEMAS = {
    "customers_raw": CUSTOMERS_RAW,
    "products_raw": PRODUCTS_RAW,
    "sales_raw": SALES_RAW,
    "catalog_docs": CATALOG_DOC,
    "new_reviews": NEW_REVIEWS,
    "customer_versions": CUSTOMER_VERSIONS,
    "catalog_revisions": CATALOG_REVISIONS,
}

# Loaded tables (surrogate keys are longs, money is decimal).
CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("source_customer_id", S),
    T.StructField("first_name", S), T.StructField("last_name", S), T.StructField("email", S),
    T.StructField("phone", S), T.StructField("city", S), T.StructField("registration_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("source_product_id", S),
    T.StructField("product_name", S), T.StructField("category", S),
    T.StructField("price", T.DecimalType(12, 2)), T.StructField("stock_quantity", T.IntegerType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("source_customer_id", S), T.StructField("order_date", T.DateType()),
    T.StructField("total_amount", T.DecimalType(18, 2)), T.StructField("status", S),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("transaction_id", S), T.StructField("source_customer_id", S),
    T.StructField("order_date", T.DateType()), T.StructField("source_product_id", S),
    T.StructField("product_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)), T.StructField("subtotal", T.DecimalType(18, 2)),
])

TABLE_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# Primary key of each loaded table.
TABLE_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
}
