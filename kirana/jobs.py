"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw tables (``customers_raw``, ``products_raw``,
``sales_raw``, ``catalog_docs``, ``new_reviews``, ``customer_versions``,
``catalog_revisions``) as Parquet, CSV or JSON (see ``sources.feeds``). Jobs that write (loads, snapshots, exports, streams)
write below a fresh folder inside the session's ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.plans import (
    baskets, catalog, customers, etl, exports, history, identity, learning, load, matching, prices, profiling, reports, search, spans, trends)
from kirana.operators import differences, layout
from kirana.operators.keys import require_unique
from kirana.operators.ranking import materialize
from kirana.session import new_work_dir
from kirana.sources import tables
from kirana.schemas import FEED_SCHEMAS
from kirana.sources.feeds import Feeds, feed_path, load_catalog_docs, load_feeds, load_new_reviews, read_feed
from kirana.streaming import outcomes
from kirana.streaming import reviews as review_streams
from kirana.streaming import sales as sales_streams
from kirana.streaming.common import read_feed_stream


def model(spark: SparkSession, source_dir: str, validate: bool = True) -> etl.Model:
    """The cleaned, keyed tables of one batch built from ``source_dir``."""
    return etl.build_model(load_feeds(spark, source_dir), validate=validate)


# --- cleaning and loading ---------------------------------------------------------

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customer feed (see ``plans.etl.clean_customers``)."""
    return etl.clean_customers(load_feeds(spark, source_dir).customers)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product feed with imputed prices (see ``plans.etl.clean_products``)."""
    return etl.clean_products(load_feeds(spark, source_dir).products)


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales feed with parsed dates and subtotals (see ``plans.etl.clean_sales``)."""
    return etl.clean_sales(load_feeds(spark, source_dir).sales)


def _known_customers(feeds: Feeds) -> DataFrame:
    """Cleaned customers, each source ID on one row."""
    cust = etl.clean_customers(feeds.customers)
    require_unique(cust, "source_customer_id", "customers")
    return cust


def build_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders table: one Pending order per known customer per sale day."""
    feeds = load_feeds(spark, source_dir)
    return etl.build_orders(etl.clean_sales(feeds.sales), etl.keyed_customers(_known_customers(feeds)))


def build_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order items table: one item per cleaned sale that has an order."""
    return model(spark, source_dir).items


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten load counts of one batch, without assigning keys."""
    unique, counts = etl.unique_feeds(load_feeds(spark, source_dir), new_work_dir(spark, "unique-feeds"))
    cust = etl.customers_of(unique.customers)
    products = unique.products.withColumnRenamed("product_id", "source_product_id")
    etl.validate_sources(cust, products)
    days = etl.customer_days(etl.loadable_sales(unique.sales), cust).agg(F.count("*").alias("orders"), F.sum("lines").alias("items")).first()
    loaded = (cust.count(), products.count(), days["orders"], days["items"] or 0)
    return etl.quality_report(spark, counts | dict(zip(etl.QUALITY_METRICS[6:], loaded)))


# --- sales reports ------------------------------------------------------------------

def customer_purchase_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat customers above a spend threshold, highest spend first."""
    feeds = load_feeds(spark, source_dir)
    cust = _known_customers(feeds)
    return reports.customer_purchase_history(cust, etl.customer_days(etl.clean_sales(feeds.sales), cust))


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category revenue above a threshold, highest first."""
    feeds = load_feeds(spark, source_dir)
    cust, prods = etl.clean_customers(feeds.customers), etl.clean_products(feeds.products)
    etl.validate_sources(cust, prods)
    return reports.category_sales(prods, etl.clean_sales(feeds.sales), cust)


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and revenue of 2024 with the running total."""
    return reports.monthly_sales_trend(_orders(spark, source_dir), year=2024)


# --- product catalog ----------------------------------------------------------------

def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_catalog_docs(spark, source_dir)


def load_catalog(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the documents into ``target`` only if it is absent or empty; describe the target.

    Loading twice gives the same target as loading once.
    """
    target = target or new_work_dir(spark, "catalog")
    docs = _catalog(spark, source_dir)
    tables.load_if_empty(docs, target)
    return catalog.catalog_summary(spark.read.parquet(target))


def find_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Electronics priced below 50,000: name, price, stock."""
    return catalog.find_products(_catalog(spark, source_dir), "Electronics", 50000)


def find_by_specification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with much memory, few pages, a size of 8 or a certain brand, whatever text surrounds the numbers."""
    return catalog.find_by_specification(_catalog(spark, source_dir), ["ram >= 32", "pages < 20", "sizes_available = 8", "brand = velora"])


def top_rated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with a mean review rating of at least 4.0."""
    return catalog.top_rated_products(_catalog(spark, source_dir), 4.0)


def category_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price and document count per category, highest mean first."""
    return catalog.category_price_summary(_catalog(spark, source_dir))


def flatten_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per embedded review."""
    return catalog.flatten_reviews(_catalog(spark, source_dir))


def review_rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embedded reviews per category and star rating."""
    return catalog.review_rating_histogram(_catalog(spark, source_dir))


def top_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 reviewers with the most embedded reviews (ties kept)."""
    return catalog.top_reviewers(_catalog(spark, source_dir), 100)


def spec_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many documents of each category carry each specification key."""
    return catalog.spec_key_coverage(_catalog(spark, source_dir))


def tag_counts_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents carrying each tag, per category."""
    return catalog.tag_counts_by_category(_catalog(spark, source_dir))


def products_without_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with no embedded and no submitted review."""
    return catalog.products_without_reviews(_catalog(spark, source_dir), load_new_reviews(spark, source_dir))


def price_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and stock per category and price band."""
    return catalog.price_band_distribution(_catalog(spark, source_dir))


def fashion_size_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents offering each size, per category."""
    return catalog.fashion_size_availability(_catalog(spark, source_dir))


def reviews_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly review count and mean rating per category, with submitted reviews."""
    return catalog.reviews_per_month(_catalog(spark, source_dir), load_new_reviews(spark, source_dir))


def catalog_current_versions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Keep the current document per product ID; written as a new snapshot and read back."""
    target = target or new_work_dir(spark, "catalog-current")
    tables.write_snapshot(catalog.current_versions(_catalog(spark, source_dir)), target)
    return catalog.current_versions_summary(spark.read.parquet(target))


def append_reviews(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append all submitted reviews; the new snapshot is written to a new folder and read back."""
    target = target or new_work_dir(spark, "catalog-appended")
    nxt = catalog.append_reviews(_catalog(spark, source_dir), load_new_reviews(spark, source_dir))
    tables.write_snapshot(nxt, target)
    return catalog.review_positions(spark.read.parquet(target))


def append_reviews_idempotent(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append submitted reviews so that replaying the batch adds nothing; new snapshot read back."""
    target = target or new_work_dir(spark, "catalog-appended-once")
    nxt = catalog.append_reviews(_catalog(spark, source_dir), load_new_reviews(spark, source_dir), idempotent=True)
    tables.write_snapshot(nxt, target)
    return catalog.review_positions(spark.read.parquet(target))


# --- customer and sales analytics ----------------------------------------------------

def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders as customer-days (no surrogate keys needed), after the source-ID check."""
    feeds = load_feeds(spark, source_dir)
    cust = etl.clean_customers(feeds.customers)
    require_unique(cust, "source_customer_id", "customers")
    return etl.customer_days(etl.clean_sales(feeds.sales), cust)


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order, order count, spend and mean order value per customer."""
    return customers.customer_lifetime_summary(_orders(spark, source_dir))


def churn_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with three or more orders and none in the last ninety days of the data."""
    return customers.churn_candidates(_orders(spark, source_dir), 3, 90)


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between consecutive orders per customer: mean, shortest, longest."""
    return customers.customer_order_gaps(_orders(spark, source_dir))


def purchase_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying sessions separated by more than thirty days without an order."""
    return customers.purchase_sessions(_orders(spark, source_dir), 30)


def spend_percentile_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ordering customer's spend with its percent rank and cumulative distribution."""
    return customers.spend_percentile_rank(_orders(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per ordering customer."""
    return customers.rfm_scores(_orders(spark, source_dir))


def top_customers_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-spending customers of each city."""
    cust = etl.clean_customers(load_feeds(spark, source_dir).customers)
    return customers.top_customers_per_city(_orders(spark, source_dir), cust, 5)


def registration_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers ordering in each month since their registration month."""
    feeds = load_feeds(spark, source_dir)
    cust = etl.clean_customers(feeds.customers)
    orders = etl.customer_days(etl.clean_sales(feeds.sales), cust)
    return customers.registration_cohort_retention(orders, cust)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the ordering customers who had ordered in an earlier month."""
    return customers.repeat_purchase_rate(_orders(spark, source_dir))


def cancelled_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the share of item revenue from cancelled or returned sales."""
    feeds = load_feeds(spark, source_dir)
    cust = etl.clean_customers(feeds.customers)
    require_unique(cust, "source_customer_id", "customers")
    return customers.cancelled_revenue_share(etl.clean_sales(feeds.sales), cust)


def daily_revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order revenue with its trailing seven-day total and mean."""
    return trends.daily_revenue_moving_average(_orders(spark, source_dir), 7)


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with the previous month's revenue and the relative change."""
    return trends.month_over_month_growth(_orders(spark, source_dir))


def median_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median, minimum and maximum order total per month."""
    return trends.median_order_value_by_month(_orders(spark, source_dir))


def revenue_rollup_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue by category and month with subtotals and a grand total."""
    m = model(spark, source_dir)
    return trends.revenue_rollup_category_month(m.items, m.products)


def category_month_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue of 2024, one row per category and one column per month."""
    m = model(spark, source_dir)
    return trends.category_month_pivot(m.items, m.products, 2024)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each category."""
    m = model(spark, source_dir)
    return trends.top_products_per_category(m.items, m.products, 10)


def status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales per month by normalized status."""
    return trends.status_mix_by_month(etl.clean_sales(load_feeds(spark, source_dir).sales))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, rows arriving more than two days late and how late."""
    return trends.late_arrival_report(etl.clean_sales(load_feeds(spark, source_dir).sales), 2)


def late_sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, revenue known at close (five days of grace) versus final revenue."""
    return trends.late_sales_restatement(etl.clean_sales(load_feeds(spark, source_dir).sales), 5)


def price_deviation_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """How charged unit prices depart from the cleaned list price, per product."""
    feeds = load_feeds(spark, source_dir)
    return trends.price_deviation_by_product(etl.clean_sales(feeds.sales), etl.clean_products(feeds.products))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return trends.approx_distinct_customers_by_month(etl.clean_sales(load_feeds(spark, source_dir).sales))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile order totals per month."""
    return trends.approx_order_value_quantiles(_orders(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty products with the most units sold."""
    return trends.top_products_by_units(etl.clean_sales(load_feeds(spark, source_dir).sales), 20)


def stratified_sample_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable 1% sample of cleaned sales from every product category."""
    feeds = load_feeds(spark, source_dir)
    return trends.stratified_sample(etl.clean_sales(feeds.sales), etl.clean_products(feeds.products), 0.01, 7)


# --- loading into a target -------------------------------------------------------------

def run_etl(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The whole batch: clean, key and write the four tables; returns the quality report."""
    target = target or new_work_dir(spark, "warehouse")
    return load.run_etl(spark, load_feeds(spark, source_dir), target)


def resume_etl_after_stop(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Finish the load of ``target`` that stopped part-way, or start one if there is none; count the tables.

    The final tables equal those of one uninterrupted run.
    """
    target = target or new_work_dir(spark, "warehouse-resumed")
    load.resume_etl(spark, load_feeds(spark, source_dir), target)
    return load.table_counts(spark, target)


def audit_keys(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the batch, then count primary and foreign key violations of the four tables."""
    target = target or new_work_dir(spark, "warehouse-audited")
    load.run_etl(spark, load_feeds(spark, source_dir), target)
    return load.audit_keys(spark, target)


# --- data-quality profiling -------------------------------------------------------------

def _raw_with_row_ids(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw feed with a stable ID per row (file and position)."""
    df = profiling.with_row_ids(spark.read.parquet(feed_path(source_dir, name)))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMAS[name].fields],
                     "_file", "_row")


def quarantine_rejected_rows(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every feed row the load drops, with its first reason; written to a quarantine table."""
    target = target or new_work_dir(spark, "quarantine")
    rejected = profiling.quarantine_rejected_rows(
        _raw_with_row_ids(spark, source_dir, "customers_raw"),
        _raw_with_row_ids(spark, source_dir, "products_raw"),
        _raw_with_row_ids(spark, source_dir, "sales_raw"))
    rejected.write.partitionBy("feed").parquet(target)
    return spark.read.parquet(target).select("feed", "source_id", "raw_date", "reason")


def feed_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank, distinct and longest values of every column of the three raw feeds."""
    feeds = load_feeds(spark, source_dir)
    return profiling.feed_column_profile(
        {"customers_raw": feeds.customers, "products_raw": feeds.products, "sales_raw": feeds.sales})


def date_layout_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date values per layout, with the ambiguous ones counted."""
    feeds = load_feeds(spark, source_dir)
    return profiling.date_layout_profile(feeds.customers, feeds.sales)


def duplicate_customers_by_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer source IDs sharing an email once case and surrounding space are ignored."""
    return profiling.duplicate_customers_by_email(etl.clean_customers(load_feeds(spark, source_dir).customers))


def duplicate_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names shared by several product IDs once case and white space are ignored."""
    return profiling.duplicate_product_names(etl.clean_products(load_feeds(spark, source_dir).products))


def shared_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails and product names that would map to more than one loaded row."""
    feeds = load_feeds(spark, source_dir)
    return profiling.shared_natural_keys(etl.clean_customers(feeds.customers), etl.clean_products(feeds.products))


def customer_link_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households of customers linked by a shared email or phone, transitively."""
    return profiling.customer_link_components(etl.clean_customers(load_feeds(spark, source_dir).customers))


# --- exports and incremental loads -------------------------------------------------------

def partitioned_sales_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write cleaned sales partitioned by year and month (rewriting replaces only those); summarize."""
    target = target or new_work_dir(spark, "sales-export")
    sales = etl.clean_sales(load_feeds(spark, source_dir).sales)
    exports.export_partitioned_sales(sales, target)
    return exports.partition_summary(spark, target)


def incremental_order_merge(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load sales received before 2024-07-01, then merge later arrivals without renumbering orders."""
    target = target or new_work_dir(spark, "orders-merge")
    return exports.incremental_order_merge(spark, load_feeds(spark, source_dir), target)


# --- streaming ------------------------------------------------------------------------

def _sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed_stream(spark, feed_path(source_dir, "sales_raw"), "sales_raw")


def stream_sales_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Continuously load sales into orders and items; restartable from its checkpoint."""
    target = target or new_work_dir(spark, "sales-ingest")
    feeds = load_feeds(spark, source_dir)
    cust = etl.clean_customers(feeds.customers)
    require_unique(cust, "source_customer_id", "customers")
    prods = etl.clean_products(feeds.products)
    require_unique(prods, "source_product_id", "products")
    prods = etl.keyed_products(prods)
    sales_streams.ingest_sales(_sales_stream(spark, source_dir), cust, prods, target,
                                                  f"{target}/_checkpoint").awaitTermination()
    return sales_streams.ingested_orders(spark, target)


def stream_daily_revenue_watermark(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Daily revenue from the sales stream; days close three days after they end."""
    target = target or new_work_dir(spark, "daily-revenue")
    sales_streams.daily_revenue(_sales_stream(spark, source_dir), target,
                                                   f"{target}/_checkpoint", 3).awaitTermination()
    return sales_streams.daily_revenue_result(spark, target)


def stream_transaction_dedupe(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Transaction rows kept by a seven-day memory of transaction IDs."""
    target = target or new_work_dir(spark, "txn-dedupe")
    sales_streams.dedupe_transactions(_sales_stream(spark, source_dir), target,
                                                         f"{target}/_checkpoint").awaitTermination()
    return sales_streams.deduped_transactions(spark, target)


def transaction_status_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Latest known status per transaction, merged batch by batch."""
    target = target or new_work_dir(spark, "txn-status")
    sales_streams.status_upsert(_sales_stream(spark, source_dir), target,
                                                   f"{target}/_checkpoint").awaitTermination()
    return sales_streams.status_table(spark, target)


def stream_customer_running_spend(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Running sales count and spend per customer over the sales stream."""
    target = target or new_work_dir(spark, "running-spend")
    sales_streams.running_spend(_sales_stream(spark, source_dir), target,
                                                   f"{target}/_checkpoint").awaitTermination()
    return sales_streams.running_spend_result(spark, target)


def stream_review_appends(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Apply submitted reviews to the catalog as they arrive; one snapshot per batch."""
    target = target or new_work_dir(spark, "review-stream")
    base = _catalog(spark, source_dir)
    review_streams.append_review_stream(
        read_feed_stream(spark, feed_path(source_dir, "new_reviews"), "new_reviews"), base, target,
        f"{target}/_checkpoint").awaitTermination()
    final = review_streams.latest_snapshot(spark, base, f"{target}/snapshots")
    return catalog.review_positions(final)


def stream_pending_outcomes(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """When each pending sale was completed, or that seven days passed without it."""
    target = target or new_work_dir(spark, "pending-outcomes")
    outcomes.pending_outcomes(_sales_stream(spark, source_dir), target, f"{target}/_checkpoint").awaitTermination()
    return outcomes.pending_outcomes_result(spark, target)


def stream_silent_customers(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """A notice for each time that a regular customer bought nothing for ninety days."""
    target = target or new_work_dir(spark, "silent-customers")
    outcomes.silent_customers(_sales_stream(spark, source_dir), target, f"{target}/_checkpoint").awaitTermination()
    return outcomes.silent_customers_result(spark, target)


def review_counts_sliding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submitted reviews per product in 24-hour windows sliding every hour."""
    return review_streams.review_counts_sliding(load_new_reviews(spark, source_dir))


# --- baskets and learned jobs ------------------------------------------------------------

def basket_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return baskets.basket_pair_counts(model(spark, source_dir).items, 3)


def similar_products_by_copurchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's five most similar products by Jaccard similarity of their orders."""
    return baskets.similar_products(model(spark, source_dir).items, 2, 5)


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets bought together in at least 1% of orders (FP-Growth)."""
    return baskets.frequent_itemsets(model(spark, source_dir).items, 0.01)


def review_rating_from_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star ratings predicted from comment text for the submitted reviews."""
    return learning.review_rating_from_text(_catalog(spark, source_dir), load_new_reviews(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordering customers grouped into four spending-behaviour segments (k-means)."""
    return learning.customer_segments(_orders(spark, source_dir), 4)


def monthly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per category forecast for the three months after the sales history, from all cleaned sales."""
    feeds = load_feeds(spark, source_dir)
    return learning.monthly_demand_forecast(etl.clean_sales(feeds.sales), etl.clean_products(feeds.products), 3)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five recommended products per customer from all customers' purchases (ALS)."""
    m = model(spark, source_dir)
    return learning.product_recommendations(m.items, m.products, m.customers, 5)


def review_term_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that at least twenty reviews use, with the mean rating of those reviews."""
    return catalog.review_term_ratings(_catalog(spark, source_dir), load_new_reviews(spark, source_dir))


def stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days that each product's stock lasts at the pace of the last ninety days."""
    feeds = load_feeds(spark, source_dir)
    return trends.stock_cover(etl.clean_products(feeds.products), etl.clean_sales(feeds.sales))


def basket_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which product is bought with which others, with confidence and lift, from sets in 0.1% of orders."""
    return baskets.association_rules(model(spark, source_dir).items, 0.001)


def repurchase_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer is to order again within ninety days."""
    feeds = load_feeds(spark, source_dir)
    return learning.repurchase_scores(etl.customer_days(etl.clean_sales(feeds.sales), etl.clean_customers(feeds.customers)), 90)


# --- history, corrections and matching --------------------------------------------------------

def customer_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every state a customer had and when it held; written as a table and read back."""
    target = target or new_work_dir(spark, "customer-history")
    tables.write_snapshot(history.customer_history(read_feed(spark, source_dir, "customer_versions")), target)
    return spark.read.parquet(target)


def city_revenue_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per city, each sale counted where its customer lived that day."""
    states = history.customer_history(read_feed(spark, source_dir, "customer_versions"))
    return history.city_revenue_at_sale(etl.clean_sales(load_feeds(spark, source_dir).sales), states)


def product_catalog_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price a catalog product had, when it held, and the change from the one before."""
    return history.price_history(read_feed(spark, source_dir, "catalog_revisions"))


def review_price_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each submitted review with the price that its product had when it was written."""
    return prices.review_prices(load_new_reviews(spark, source_dir), product_catalog_price_history(spark, source_dir))


def peak_reduced_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each day, the most catalog products that stood at a reduced price at the same moment."""
    return prices.peak_reduced_products(product_catalog_price_history(spark, source_dir))


def customers_shared_between_periods(spark: SparkSession, source_dir: str, pairs: list[tuple[spans.Span, spans.Span]] | None = None,
                                     target: str | None = None) -> DataFrame:
    """Estimated customers of two spans of months and of both, by default for every two quarters.

    One summary for each month is written to ``target``; the spans are answered from these alone.
    """
    target = target or new_work_dir(spark, "monthly-customers")
    # Repeated rows don't change who bought, so they needn't be removed.
    sales = etl.parse_sales(etl.nulled_feed(load_feeds(spark, source_dir).sales))
    tables.write_snapshot(spans.monthly_customers(sales), target)
    summaries = spark.read.parquet(target)
    return spans.customers_shared(summaries, spans.quarter_pairs(summaries) if pairs is None else pairs)


def sales_lookup_layout(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the cleaned sales clustered by customer and date; tell how much a look-up of each value reads."""
    target = target or new_work_dir(spark, "sales-by-customer-and-date")
    columns = ("source_customer_id", "transaction_date")
    layout.write_clustered(materialize(clean_sales(spark, source_dir)), target, columns)
    return layout.read_shares(spark.read.parquet(target), list(columns)).withColumnRenamed("rows", "sales")


def customer_changes_between_dates(spark: SparkSession, source_dir: str, start: str = "2023-04-01", end: str = "2023-07-01",
                                   target: str | None = None) -> DataFrame:
    """Customers added, removed or changed between two dates (midnight UTC).

    The customers of both dates are stored in ``target``, as ``start`` and ``end``, the changes as ``changes``, and the copy of
    the start brought up to date by the changes alone as ``updated``.
    """
    target = target or new_work_dir(spark, "customer-changes")
    versions = read_feed(spark, source_dir, "customer_versions")
    for name, day in (("start", start), ("end", end)):
        tables.write_snapshot(history.customers_at(versions, day), f"{target}/{name}")
    copy, key = spark.read.parquet(f"{target}/start"), "source_customer_id"
    tables.write_snapshot(differences.changed_rows(copy, spark.read.parquet(f"{target}/end"), key), f"{target}/changes")
    changes = spark.read.parquet(f"{target}/changes")
    tables.write_snapshot(differences.apply_changes(copy, changes, key), f"{target}/updated")
    return changes


def corrected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders in which a re-sent transaction counts once, beside the total as loaded."""
    feeds = load_feeds(spark, source_dir)
    return history.corrected_orders(etl.clean_sales(feeds.sales), etl.clean_customers(feeds.customers))


def customer_address_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's city in one standard spelling."""
    return matching.standard_cities(etl.clean_customers(load_feeds(spark, source_dir).customers))


def product_catalog_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog document with the most similar name for each shop product."""
    products = etl.nulled_feed(load_feeds(spark, source_dir).products).withColumnRenamed("product_id", "source_product_id")
    return matching.match_products(products, _catalog(spark, source_dir), 0.5)


def product_sales_and_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shop product's sales and returns beside what catalog reviewers say about it."""
    feeds = load_feeds(spark, source_dir)
    return matching.product_sales_and_reviews(
        etl.clean_products(feeds.products), etl.clean_sales(feeds.sales), product_catalog_match(spark, source_dir), _catalog(spark, source_dir), load_new_reviews(spark, source_dir))


def merge_duplicate_customers(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Accounts that share an email as one customer with all purchases; written as a table and read back."""
    target = target or new_work_dir(spark, "merged-customers")
    tables.write_snapshot(identity.merge_accounts(read_feed(spark, source_dir, "customer_versions"), clean_sales(spark, source_dir)), target)
    return spark.read.parquet(target)


def anonymous_sales_export(spark: SparkSession, source_dir: str, secret: str | None = None, k: int = 5, target: str | None = None) -> DataFrame:
    """Sales without personal data or rare traits, written to a folder and read back.

    Exports with one ``secret`` have the same customer keys. Without one, a random secret is used and forgotten.
    """
    target = target or new_work_dir(spark, "anonymous-sales")
    states = history.customer_history(read_feed(spark, source_dir, "customer_versions"))
    tables.write_snapshot(identity.anonymous_sales(clean_sales(spark, source_dir), states, secret or token_hex(32), k), target)
    return spark.read.parquet(target)


def search_catalog(spark: SparkSession, source_dir: str, searches: tuple[str, ...] = ("Wireless earbuds", "organic green tea", "running shoes for a gift"),
                   k: int = 10, target: str | None = None) -> DataFrame:
    """The products that match each search best, from a word index that is written first."""
    target = target or new_work_dir(spark, "word-index")
    index = search.word_index(_catalog(spark, source_dir))
    tables.write_snapshot(index.repartitionByRange("word", "product_id").sortWithinPartitions("word", "product_id"), target)
    return search.search_index(spark.read.parquet(target), list(searches), k)


def unusual_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a category sold far more or less than usual for that weekday."""
    feeds = load_feeds(spark, source_dir)
    return trends.unusual_sales_days(etl.clean_sales(feeds.sales), etl.clean_products(feeds.products))


def export_order_documents(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """One JSON document per order with its customer and items embedded, written to compressed files and read back."""
    target = target or new_work_dir(spark, "order-documents")
    feeds = load_feeds(spark, source_dir)
    cust, prods = etl.clean_customers(feeds.customers), etl.clean_products(feeds.products)
    etl.validate_sources(cust, prods)
    docs = exports.order_documents(etl.clean_sales(feeds.sales), cust, prods)
    docs.write.json(target, compression="gzip")
    return spark.read.schema(docs.schema).json(target)


def load_order_lines(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the batch into ``target``, then read its order items back with their customer, order and product."""
    target = target or new_work_dir(spark, "warehouse-lines")
    load.run_etl(spark, load_feeds(spark, source_dir), target)
    return load.loaded_lines(spark, target)


def load_catalog_documents(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the documents into ``target`` only if it holds none, then read all of them back."""
    target = target or new_work_dir(spark, "catalog-documents")
    tables.load_if_empty(_catalog(spark, source_dir), target)
    return catalog.documents(spark.read.parquet(target))
