import pytest
from pyspark.sql import functions as F

from ordermart.operators import cleaning, cohorts, reports, topn
from tests.fixtures import nine_rows


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.orders_clean(nine_rows(spark)).cache()


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_clv(clean):
    got = rows(reports.clv(clean), "customer_id")
    c1 = got["C1"]
    assert (c1["customer_lifetime_value"], c1["order_count"], c1["customer_tenure_days"]) == (
        pytest.approx(107.19), 3, 56)
    assert c1["avg_order_value"] == pytest.approx(26.7975)
    assert (got["C2"]["customer_lifetime_value"], got["C2"]["customer_tenure_days"]) == (
        pytest.approx(18.04), 73)
    assert got["C3"]["customer_tenure_days"] == 0
    assert "C4" not in got


def test_product_and_category(clean):
    prod = {(r["product_name"], r["product_category"]): r
            for r in reports.product_performance(clean).collect()}
    assert prod[("mug", "B")]["total_quantity"] == 4
    assert prod[("ink", "A")]["avg_unit_price"] == pytest.approx(4.015)
    cat = rows(reports.category_performance(clean), "product_category")
    assert (cat["A"]["total_quantity"], cat["A"]["unique_products"]) == (13, 2)
    assert cat["C"]["unique_products"] == 0


def test_region_kpi_and_growth(clean):
    reg = rows(reports.regional_breakdown(clean), "region")
    assert set(reg) == {"West", "East"}
    assert reg["West"]["total_revenue"] == pytest.approx(73.04)
    kpi = reports.kpi_summary(cleaning.zero_fill_numeric(clean)).first()
    assert (kpi["total_orders"], kpi["total_customers"]) == (6, 3)
    assert kpi["avg_order_value"] == pytest.approx(129.25 / 7)
    monthly = reports.monthly_revenue(clean).collect()
    assert [r["year_month"] for r in monthly] == ["2023-11", "2023-12", "2024-02"]
    assert monthly[0]["mom_growth_pct"] is None
    assert monthly[1]["mom_growth_pct"] == pytest.approx(331.715064)
    assert monthly[2]["mom_growth_pct"] == pytest.approx(-87.325276)


def test_growth_from_zero_is_null(spark):
    monthly = spark.createDataFrame([("2024-01", 0.0), ("2024-02", 5.0)],
                                    "year_month string, total_revenue double")
    got = reports.with_monthly_growth(monthly).orderBy("year_month").collect()
    assert got[1]["mom_growth_pct"] is None


def test_salesperson_rank_ties_by_name(spark, clean):
    perf = reports.salesperson_perf(clean).collect()
    assert [(r["rank"], r["salesperson"]) for r in perf] == [(1, "S2"), (2, "S1"), (3, "S3")]
    tied = spark.createDataFrame(
        [("b", "O1", "C1", 5.0), ("a", "O2", "C2", 5.0)],
        "salesperson string, order_id string, customer_id string, revenue double")
    ranks = [(r["rank"], r["salesperson"]) for r in reports.salesperson_perf(tied).collect()]
    assert ranks == [(1, "a"), (2, "b")]


def test_all_null_group_sums_to_zero(spark):
    df = spark.createDataFrame([("r", None, None, "O1", "C1")],
                               "region string, revenue double, quantity long, "
                               "order_id string, customer_id string")
    r = reports.regional_breakdown(df).first()
    assert (r["total_revenue"], r["total_units"], r["avg_order_value"]) == (0.0, 0, None)


def test_cohorts(clean):
    first = cohorts.first_purchase_month(clean)
    months = cohorts.customer_months(clean)
    sizes = cohorts.cohort_sizes(first)
    assert sorted(cohorts.first_months(months).collect()) == sorted(first.collect())
    activity = cohorts.cohort_activity(months)
    month_list = cohorts.observed_months(months)
    assert month_list == ["2023-11", "2023-12", "2024-02"]
    wide = rows(cohorts.retention(activity, sizes, month_list), "cohort_month")
    assert [wide["2023-11"][m] for m in month_list + ["cohort_size"]] == [2, 1, 1, 2]
    assert [wide["2024-02"][m] for m in month_list + ["cohort_size"]] == [0, 0, 1, 1]
    rates = cohorts.retention_rates_long(activity, sizes)
    rate_wide = rows(cohorts.retention_rate(rates, month_list), "cohort_month")
    assert [rate_wide["2023-11"][m] for m in month_list] == [1.0, 0.5, 0.5]
    unpivoted = cohorts.retention_unpivot(cohorts.retention_rate(rates, month_list), sizes,
                                          month_list)
    aged = {(r["cohort_month"], r["activity_month"]): r
            for r in cohorts.cohort_age(unpivoted).collect()}
    assert (aged[("2023-11", "2024-02")]["cohort_age"],
            aged[("2023-11", "2024-02")]["cohort_age_ordinal"]) == (3, 2)
    assert (aged[("2024-02", "2024-02")]["cohort_age"],
            aged[("2024-02", "2024-02")]["cohort_age_ordinal"]) == (0, 1)
    heat = cohorts.retention_heatmap(cohorts.cohort_age(unpivoted))
    assert heat.where(F.col("cohort_age") == 0).agg(F.min("retention_rate")).first()[0] == 1.0


def test_null_customer_keeps_row_in_df_cohort(spark, clean):
    extra = clean.limit(1).withColumn("customer_id", F.lit(None).cast("string"))
    tagged = cohorts.df_cohort(clean.unionByName(extra))
    assert tagged.where(F.col("customer_id").isNull()).first()["cohort_month"] is None
    assert "month" not in tagged.columns


def test_top_n_positions(clean):
    top = topn.top_categories(reports.category_performance(clean), 2).collect()
    assert [(r["position"], r["product_category"]) for r in top] == [(1, "B"), (2, "A")]


def test_order_value_distribution_counts_every_order(spark, clean):
    from ordermart.operators import distributions

    orders = reports.order_values(clean)
    bins = distributions.order_value_distribution(orders, 4).collect()
    assert sum(b.orders for b in bins) == orders.count() == 6
    assert bins[-1].bin == 3


def test_repeat_rate(spark, clean):
    got = {r.cohort_month: r for r in cohorts.customer_repeat_rate(clean).collect()}
    # C1 first bought 2023-11-05 and again 2023-12-02 (27 days); C2 on 2023-11-20, then 2024-02-01.
    assert (got["2023-11"].customers, got["2023-11"].repeat_30d, got["2023-11"].repeat_90d) == (
        2, 1, 2)
    assert got["2024-02"].repeat_90d == 0
