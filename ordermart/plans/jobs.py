"""Report jobs over a folder of source tables.

Each function takes a session and the folder holding ``order_lines.parquet``
and the other source tables, and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import (
    approx,
    cleaning,
    cohorts,
    customer_value,
    distributions,
    forecast,
    growth,
    labels,
    nowcast,
    quality,
    reports,
    star_schema,
    topn,
)
from ordermart.plans import dashboard, pipeline
from ordermart.operators.customer_reach import CustomerReach
from ordermart.plans.incremental import IncrementalReports, load_cutoffs
from ordermart.schema import REPORT_TABLES
from ordermart.session import intermediates, scratch_path, staged
from ordermart.sources import csv_files, feed, generator
from ordermart.sources.store import TableStore, VersionedStore
from ordermart.sources.tables import SOURCE_TABLES, read_order_lines, read_source, table_path


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.orders_clean(read_order_lines(spark, root))


def _dated(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with their months, for reports that use nothing that cleaning fills."""
    return cleaning.dated_lines(read_order_lines(spark, root))


# --- cleaning steps ---------------------------------------------------------

def orders_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines: fills, rounding, month keys, rows without id or date dropped."""
    return _clean(spark, root)


def impute_category_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Fill a missing unit price with the exact median price of its category (unrounded)."""
    return cleaning.impute_category_median_price(read_order_lines(spark, root))


def impute_global_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Category fill, then the whole column's median (after that fill) for prices still missing."""
    return cleaning.impute_global_median_price(read_order_lines(spark, root))


def impute_category_mode_name(spark: SparkSession, root: str) -> DataFrame:
    """Fill a missing product name with its category's most frequent name."""
    return cleaning.impute_category_mode_name(read_order_lines(spark, root))


def derive_missing_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing revenue with quantity times unit price; stored revenue is never changed."""
    return cleaning.derive_missing_revenue(read_order_lines(spark, root))


def drop_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keep the rows that have both an order id and an order date."""
    return cleaning.drop_missing_keys(read_order_lines(spark, root))


def zero_fill_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Null becomes 0 in every numeric column; text, dates and timestamps keep nulls."""
    return cleaning.zero_fill_numeric(_clean(spark, root))


# --- load checks ------------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per column: its name and how many rows hold null there."""
    return quality.null_profile(read_order_lines(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per named table with its row count (each count is its own aggregate)."""
    return quality.table_row_counts({name: read_source(spark, root, name)
                                     for name in SOURCE_TABLES})


def late_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: lines, lines loaded after the month closed, and the longest delay."""
    return quality.late_arrivals_by_month(read_order_lines(spark, root))


# --- reports ----------------------------------------------------------------

def clv(spark: SparkSession, root: str) -> DataFrame:
    """Historical lifetime value per customer."""
    return reports.clv(_clean(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, distinct orders and mean unit price per (product, category)."""
    return reports.product_performance(_clean(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, distinct orders and distinct product names per category."""
    return reports.category_performance(_clean(spark, root))


def regional_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, mean line revenue, customers and units per region."""
    return reports.regional_breakdown(_clean(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, orders and customers with month-over-month growth, in month order."""
    return reports.monthly_revenue(_clean(spark, root))


def salesperson_perf(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard by display name, ranked 1..n by revenue (ties by name)."""
    return reports.salesperson_perf(_clean(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals over cleaned rows as stored (numeric nulls already 0)."""
    return reports.kpi_summary(cleaning.zero_fill_numeric(_clean(spark, root)))


def regional_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (region, month); absent pairs are not filled."""
    return reports.regional_monthly_revenue(_clean(spark, root))


def regional_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month growth within each region."""
    return reports.regional_monthly_growth(_clean(spark, root))


def region_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each region's share of the total revenue of all regions."""
    return reports.region_revenue_share(reports.regional_breakdown(_clean(spark, root)))


def product_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and distinct orders per (product, category, month)."""
    return reports.product_monthly_revenue(_clean(spark, root))


def category_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its month's revenue (over non-null categories)."""
    return reports.category_monthly_share(_clean(spark, root))


def salesperson_rank_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard within each region; a seller in two regions appears in both."""
    return reports.salesperson_rank_by_region(_clean(spark, root))


# --- top-N ------------------------------------------------------------------

def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` categories with the most revenue (ties by name)."""
    return topn.top_categories(reports.category_performance(_clean(spark, root)))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` products with the most revenue (ties by name, then category)."""
    return topn.top_products(reports.product_performance(_clean(spark, root)))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` customers with the highest lifetime value (ties by id)."""
    return topn.top_customers(reports.clv(_clean(spark, root)))


def top_products_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` best-selling products within each region."""
    return topn.top_products_by_region(_clean(spark, root))


# --- cohorts ----------------------------------------------------------------

def first_purchase_month(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: the smallest ``year_month`` of their rows."""
    return cohorts.first_purchase_month(_dated(spark, root))


def df_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned line with its customer's cohort month and its own activity month."""
    first = staged(cohorts.first_purchase_month(_dated(spark, root)), "first-purchases")
    return cohorts.df_cohort(_clean(spark, root), first)


def _customer_months(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored (customer, month) pairs, and the customers per cohort."""
    months = staged(cohorts.customer_months(lines), "customer-months")
    return months, cohorts.cohort_sizes(cohorts.first_months(months))


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per cohort month."""
    return cohorts.cohort_sizes(cohorts.first_purchase_month(_dated(spark, root)))


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active customers per (cohort, activity month), from ``customer_months``."""
    return cohorts.cohort_activity(cohorts.customer_months(_dated(spark, root)))


def retention_rates_long(spark: SparkSession, root: str) -> DataFrame:
    """Active customers over cohort size, to four places, per (cohort, month)."""
    months, sizes = _customer_months(_dated(spark, root))
    return cohorts.retention_rates_long(cohorts.cohort_activity(months), sizes)


def retention(spark: SparkSession, root: str) -> DataFrame:
    """Wide matrix: per cohort, active customers in each observed month, then the size."""
    months, sizes = _customer_months(_dated(spark, root))
    return cohorts.retention(cohorts.cohort_activity(months), sizes,
                             cohorts.observed_months(months))


def _rates_wide(spark: SparkSession, root: str):
    months, sizes = _customer_months(_dated(spark, root))
    month_list = cohorts.observed_months(months)
    rates = cohorts.retention_rates_long(cohorts.cohort_activity(months), sizes)
    return cohorts.retention_rate(rates, month_list), sizes, month_list


def retention_rate(spark: SparkSession, root: str) -> DataFrame:
    """Wide retention-rate matrix: one column per observed month, zero-filled."""
    wide, _, _ = _rates_wide(spark, root)
    return wide


def retention_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Every cohort against every observed month, long form, zero cells included."""
    return cohorts.retention_unpivot(*_rates_wide(spark, root))


def cohort_age(spark: SparkSession, root: str) -> DataFrame:
    """Calendar months since the cohort began, and the position-count variant."""
    return cohorts.cohort_age(retention_unpivot(spark, root))


def retention_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """One rate per cohort and calendar age of 0 or more."""
    return cohorts.retention_heatmap(cohort_age(spark, root))


def month_index(spark: SparkSession, root: str) -> DataFrame:
    """0-based position of each month that has rows, in calendar order."""
    return cohorts.month_index(_dated(spark, root))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and active customers per (cohort, month), and revenue per cohort member."""
    return cohorts.cohort_revenue(*_customer_months(_clean(spark, root)))


def clv_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value summarised per acquisition cohort."""
    return cohorts.clv_by_cohort(reports.clv(_clean(spark, root)))


def new_vs_returning_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue, customers and orders split into new and returning customers."""
    first = staged(cohorts.first_purchase_month(_dated(spark, root)), "first-purchases")
    return cohorts.new_vs_returning_revenue(_clean(spark, root), first)


# --- distributions and labels -----------------------------------------------

def clv_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Customers per equal-width bin of lifetime value; empty bins are absent."""
    return distributions.clv_histogram(staged(reports.clv(_clean(spark, root)), "clv"))


def clv_tenure_grid(spark: SparkSession, root: str) -> DataFrame:
    """Customers per (tenure bin, value bin), per bin of each axis, and in total."""
    return distributions.clv_tenure_grid(staged(reports.clv(_clean(spark, root)), "clv"))


def kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    """The four headline figures as text."""
    return labels.kpi_labels(kpi_summary(spark, root))


def leaderboard_labels(spark: SparkSession, root: str) -> DataFrame:
    """The salesperson leaderboard as shown: rank first, money as text."""
    stored = cleaning.zero_fill_numeric(reports.salesperson_perf(_clean(spark, root)))
    return labels.leaderboard_labels(stored)


# --- forecasts --------------------------------------------------------------

def forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    """Linear-trend forecast for the next ``n_periods`` months of each group."""
    return forecast.forecast_linear(reports.monthly_revenue(_clean(spark, root)))


def forecast_smoothed(spark: SparkSession, root: str) -> DataFrame:
    """Exponential-smoothing forecast for the next ``n_periods`` months of each group."""
    return forecast.forecast_smoothed(reports.monthly_revenue(_clean(spark, root)))


def forecast_labels(spark: SparkSession, root: str, method: str = "linear",
                    alpha: float = 0.3) -> DataFrame:
    """The next months' forecast as shown: month and whole dollars."""
    if method not in ("linear", "smoothed"):
        raise ValueError("method must be 'linear' or 'smoothed'")
    monthly = reports.monthly_revenue(_clean(spark, root))
    return labels.forecast_labels(forecast.forecast_linear(monthly) if method == "linear"
                                  else forecast.forecast_smoothed(monthly, alpha=alpha))


def history_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly history (kind ``history``) followed by a forecast (kind ``forecast``)."""
    return forecast.history_with_forecast(reports.monthly_revenue(_clean(spark, root)))


def forecast_linear_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Linear-trend forecast for the next ``n_periods`` months of each group."""
    series = reports.regional_monthly_revenue(_clean(spark, root))
    return forecast.forecast_linear(series, by=["region"])


def forecast_smoothed_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Exponential-smoothing forecast for the next ``n_periods`` months of each group."""
    series = reports.regional_monthly_revenue(_clean(spark, root))
    return forecast.forecast_smoothed(series, by=["region"])


def forecast_linear_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Linear-trend forecast for the next ``n_periods`` months of each group."""
    series = forecast.category_monthly_revenue(_clean(spark, root))
    return forecast.forecast_linear(series, by=["product_category"])


# --- approximate aggregates -------------------------------------------------

def approx_median_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    """An approximate median unit price per category, always one of its prices."""
    return approx.approx_median_price_by_category(read_order_lines(spark, root))


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per month."""
    return approx.approx_monthly_customers(_dated(spark, root))


def approx_product_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and orders per (product, category)."""
    return approx.approx_product_customers(_clean(spark, root))


# --- sources, sinks and pipelines -------------------------------------------
# Jobs that write take an output folder; without one they use a new folder
# under the cluster's shared checkpoint folder.

def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


def _read_feed(spark: SparkSession, root: str, out: str | None) -> TableStore:
    """The delivered lines read once: typed rows and the quarantine, stored by name."""
    store = TableStore(spark, _out(spark, out, "feed"))
    parsed = staged(feed.parse_feed(read_source(spark, root, "feed_lines")), "feed-parsed")
    store.write("sales_rows", feed.extract_rows(parsed), zero_fill=False)
    store.write("feed_quarantine", feed.quarantine(parsed), zero_fill=False)
    return store


def csv_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed sales rows from the delivered CSV lines in ``feed_lines``; bad lines are quarantined."""
    return _read_feed(spark, root, out).read("sales_rows")


def feed_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delivered CSV lines that cannot be read as sales rows, with the reason, as stored."""
    store = TableStore(spark, _out(spark, out, "feed"))
    store.write("feed_quarantine", feed.feed_quarantine(read_source(spark, root, "feed_lines")),
                zero_fill=False)
    return store.read("feed_quarantine")


def csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write order lines as headered CSV (under ``out``) and return the rows read back."""

    path = _out(spark, out, "csv-export")
    return csv_files.csv_export(spark, read_order_lines(spark, root), path)


def stored_monthly_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store monthly revenue (numeric nulls as 0) by name and read it back."""

    store = TableStore(spark, _out(spark, out, "store"))
    store.write("monthly_revenue", reports.monthly_revenue(_clean(spark, root)))
    return store.read("monthly_revenue")


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """The stored monthly revenue series, in month order."""
    return reports.revenue_trend(stored_monthly_revenue(spark, root))


def growth_labels(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with growth as signed percent text."""
    return labels.growth_labels(stored_monthly_revenue(spark, root))


def build_report_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean once, publish the ten reporting tables under ``out``; return row counts."""

    store = VersionedStore(spark, _out(spark, out, "reports"))
    return pipeline.publish_report_tables(spark, read_order_lines(spark, root), store)


def versioned_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish a version of the ten tables per year of loading; return all versions' row counts."""

    store = VersionedStore(spark, _out(spark, out, "report-versions"))
    return pipeline.publish_yearly_versions(spark, read_order_lines(spark, root), store)


def run_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse, quarantine and clean delivered CSV lines, then publish the ten tables."""

    store = VersionedStore(spark, _out(spark, out, "etl"))
    inputs = [table_path(root, "feed_lines")]
    pipeline.check_apart(spark, store.root, inputs)
    with intermediates(spark), store.publish() as tables:
        return pipeline.run_etl(spark, read_source(spark, root, "feed_lines"), tables, inputs)


def gated_feed_load(spark: SparkSession, root: str, out: str | None = None,
                    max_share: float = 0.02) -> DataFrame:
    """Check every delivered file, publish the ten tables of those that pass; return the checks."""

    store = VersionedStore(spark, _out(spark, out, "gated-load"))
    pipeline.check_apart(spark, store.root, [table_path(root, "feed_lines")])
    return pipeline.gated_feed_load(spark, read_source(spark, root, "feed_lines"), store, max_share)


def dashboard_datasets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the report tables, then write the fifteen dashboard datasets from them."""

    base = _out(spark, out, "dashboard")
    reports_store = TableStore(spark, f"{base}/reports")
    pipeline.build_report_tables(spark, read_order_lines(spark, root), reports_store)
    return dashboard.write_dashboard_datasets(reports_store, TableStore(spark, f"{base}/dashboard"))


def generate_sales(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                   customers: int = 800, out: str | None = None) -> DataFrame:
    """Generate as many rows as the loaded order lines hold (or ``n``) and write them."""
    rows = n if n is not None else max(read_order_lines(spark, root).count(), 1)
    df = generator.generate_sales(
        spark, rows, seed, read_source(spark, root, "product_catalog"),
        read_source(spark, root, "sales_staff"), read_source(spark, root, "sales_regions"),
        customers)
    path = _out(spark, out, "generated-sales")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def inject_nulls(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A copy of the order lines with revenue, price and name blanked at fixed rates."""

    return generator.inject_nulls(read_order_lines(spark, root), seed)


# --- incremental runs -------------------------------------------------------

def _incremental(spark: SparkSession, root: str, tables: list[str], zero_fill: bool,
                 out: str | None, runs: int):

    lines = read_order_lines(spark, root)
    inc = IncrementalReports(spark, _out(spark, out, "incremental"), tables, zero_fill)
    for cutoff in load_cutoffs(lines, runs):
        inc.run(lines, cutoff)
    return inc


def incremental_refresh(spark: SparkSession, root: str, out: str | None = None,
                        runs: int = 4) -> DataFrame:
    """Build the ten tables in ``runs`` load-time runs; return their final row counts."""

    return _incremental(spark, root, REPORT_TABLES, True, out, runs).row_counts()


def incremental_clv_merge(spark: SparkSession, root: str, out: str | None = None,
                          runs: int = 4) -> DataFrame:
    """Maintain ``clv`` by merging each load-time batch; return the final table."""
    return _incremental(spark, root, ["clv"], False, out, runs).table("clv")


def incremental_monthly_merge(spark: SparkSession, root: str, out: str | None = None,
                              runs: int = 4) -> DataFrame:
    """Maintain ``monthly_revenue`` by merging each load-time batch; return the final table."""
    return _incremental(spark, root, ["monthly_revenue"], False, out, runs).table(
        "monthly_revenue")


# --- further reports ----------------------------------------------------------

def customer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: customers, and the share who bought again within each window of days."""
    return cohorts.customer_repeat_rate(_dated(spark, root))


def region_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (region, category) and its share of the region's revenue."""
    return reports.region_category_mix(_clean(spark, root))


def order_value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per equal-width bin of order value (revenue summed over an order's lines)."""
    return distributions.order_value_distribution(
        staged(reports.order_values(_clean(spark, root)), "order-values"))


def seller_region_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per region and order month: lines, and lines whose seller is not staff of that region."""
    return quality.seller_region_mismatch(read_order_lines(spark, root),
                                          read_source(spark, root, "sales_staff"))


def catalog_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue product and order month: priced lines, and those below or above its range."""
    return quality.catalog_price_outliers(read_order_lines(spark, root),
                                          read_source(spark, root, "product_catalog"))


def category_weight_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and catalogue category: actual revenue share against the planned weight."""
    return reports.category_weight_drift(_clean(spark, root),
                                         read_source(spark, root, "product_catalog"))


def duplicate_lines_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: lines, exact copies beyond the first, and line ids loaded more than once."""
    return quality.duplicate_lines_by_month(read_order_lines(spark, root))


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: its line count and how many files carry exactly the same lines."""
    return feed.resent_files(read_source(spark, root, "feed_lines"))


def current_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each source line, without double loads and re-deliveries."""
    return cleaning.current_order_lines(read_order_lines(spark, root))


def consolidated_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order lines and delivered CSV lines as one stored table, each source line once."""
    return pipeline.consolidated_sales(
        read_order_lines(spark, root), read_source(spark, root, "feed_lines"),
        TableStore(spark, _out(spark, out, "consolidated")))


def forecast_seasonal(spark: SparkSession, root: str) -> DataFrame:
    """The next months' revenue by trend and month of the year, with a 95% interval."""
    monthly = staged(reports.monthly_revenue(_clean(spark, root)), "monthly-revenue")
    return forecast.forecast_seasonal(monthly)


def report_reconciliation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the report tables, then check that each accounts for all cleaned revenue."""
    store = TableStore(spark, _out(spark, out, "reports"))
    pipeline.build_report_tables(spark, read_order_lines(spark, root), store)
    return quality.report_reconciliation(store.read)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far each forecasting method would have been off in past months."""
    monthly = staged(reports.monthly_revenue(_clean(spark, root)), "monthly-revenue")
    return forecast.forecast_backtest(monthly)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and value scores of each customer."""
    return customer_value.customer_rfm(staged(reports.clv(_clean(spark, root)), "clv"))


def predicted_clv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each customer's predicted and actual spending over the last 90 days."""
    clean = staged(_clean(spark, root).select("customer_id", "date", "revenue"), "purchases")
    return customer_value.predicted_clv(clean, f"{_out(spark, out, 'customer-value')}/model")


def _lookups(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_source(spark, root, name)
            for name in ("product_catalog", "sales_regions", "sales_staff")]


def sales_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sales facts and their dimension tables; return the facts."""
    return star_schema.write_star_schema(_clean(spark, root), *_lookups(spark, root),
                                         TableStore(spark, _out(spark, out, "star")))


def sales_cube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sales cube over months, regions, products and sellers; return it as stored."""
    store = TableStore(spark, _out(spark, out, "cube"))
    facts = star_schema.sales_facts(_clean(spark, root), *_lookups(spark, root))
    store.write("sales_cube", star_schema.sales_cube(staged(facts, "sales-facts")), zero_fill=False)
    return store.read("sales_cube")


def customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's place by lifetime value and the share of revenue reached there."""
    return reports.customer_concentration(reports.clv(_clean(spark, root)))


def rolling_customer_reach(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customers active in the last 1, 3 and 12 months, from stored summaries of each load year."""
    reach = CustomerReach(spark, _out(spark, out, "customer-reach"))
    reach.add_by_year(_dated(spark, root))
    return reach.active_customers()


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products bought together in one order, with support, confidence and lift."""
    return star_schema.product_pairs(
        star_schema.sales_facts(_clean(spark, root), *_lookups(spark, root)))


def growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue change by units sold, product mix, prices and range of products."""
    return growth.growth_drivers(
        star_schema.sales_facts(_clean(spark, root), *_lookups(spark, root)))


def revenue_nowcast(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each month's revenue as loaded by ``as_of``, as expected, and as it came to be."""
    return nowcast.revenue_nowcast(_clean(spark, root), as_of)
