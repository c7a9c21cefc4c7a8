import pytest
from pyspark.sql import functions as F

from ordermart.functions.money import round_half_even
from ordermart.operators import cleaning
from tests.fixtures import nine_rows


def by_order(df):
    return {r["order_id"]: r for r in df.collect()}


def test_round_half_even_on_binary_value(spark):
    xs = [4.015, 4.025, 4.105, 4.395, 2.675, 0.125]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [4.01, 4.03, 4.11, 4.39, 2.68, 0.12]


def test_orders_clean_nine_rows(spark):
    clean = cleaning.orders_clean(nine_rows(spark))
    rows = by_order(clean)
    assert len(clean.collect()) == 7
    assert None not in rows
    # Tied mode goes to the smallest name; the half-cent median rounds down;
    # revenue uses the unrounded price.
    assert (rows["O3"]["product_name"], rows["O3"]["unit_price"], rows["O3"]["revenue"]) == (
        "ink", 4.01, 40.15)
    # Stored revenue is kept even when it is not quantity times price.
    assert rows["O4"]["revenue"] == 55.00
    # A category with no prices takes the global median after the category fill.
    assert (rows["O5"]["product_name"], rows["O5"]["unit_price"], rows["O5"]["revenue"]) == (
        None, 4.02, 4.02)
    # A null category takes the fallback, never a group value.
    assert (rows["O6"]["unit_price"], rows["O6"]["revenue"]) == (4.02, 8.04)
    assert rows["O1"]["month"] == rows["O1"]["year_month"] == "2023-11"
    assert clean.columns[-2:] == ["month", "year_month"]


def test_steps_keep_row_count_and_other_columns(spark):
    lines = nine_rows(spark)
    for step in (cleaning.impute_category_median_price, cleaning.impute_global_median_price,
                 cleaning.impute_category_mode_name, cleaning.derive_missing_revenue):
        out = step(lines)
        assert out.columns == lines.columns
        assert out.count() == 9


def test_category_median_unrounded(spark):
    out = by_order(cleaning.impute_category_median_price(nine_rows(spark)).where(
        F.col("order_id").isNotNull()))
    assert out["O3"]["unit_price"] == pytest.approx(4.015)
    assert out["O5"]["unit_price"] is None  # category C has no prices
    assert out["O6"]["unit_price"] is None  # null category gets no group median


def test_global_fallback_sees_category_fill(spark):
    out = by_order(cleaning.impute_global_median_price(nine_rows(spark)).where(
        F.col("order_id").isNotNull()))
    # Median of 4.01, 4.02, 10, 4.015, 20, 30, 4.015 (O7's filled price) is 4.02, not 10.
    assert out["O5"]["unit_price"] == pytest.approx(4.02)


def test_derive_revenue_never_rewrites(spark):
    out = by_order(cleaning.derive_missing_revenue(nine_rows(spark)).where(
        F.col("order_id").isNotNull()))
    assert out["O4"]["revenue"] == 55.00
    assert out["O3"]["revenue"] is None  # price is null too


def test_drop_missing_keys_keeps_blank_ids(spark):
    lines = nine_rows(spark).union(
        spark.createDataFrame([(10, "", None, None, None, None, None, None, None, None, None,
                                None)], nine_rows(spark).schema).withColumn(
            "date", F.lit("2024-01-01").cast("date")))
    out = cleaning.drop_missing_keys(lines)
    assert out.where(F.col("order_id") == "").count() == 1
    assert out.count() == 8


def test_zero_fill_numeric_only(spark):
    filled = cleaning.zero_fill_numeric(cleaning.orders_clean(nine_rows(spark)))
    o5 = by_order(filled)["O5"]
    assert o5["product_name"] is None and o5["region"] is None
    assert filled.where(F.col("revenue").isNull() | F.col("quantity").isNull()).count() == 0


def test_empty_input(spark):
    empty = nine_rows(spark).limit(0)
    assert cleaning.orders_clean(empty).count() == 0
