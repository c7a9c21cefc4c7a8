from datetime import date

from ordermart.operators import cleaning, report_state, reports
from ordermart.plans import pipeline
from ordermart.session import staged
from tests.fixtures import nine_rows

SCHEMA = ("order_id string, date date, customer_id string, product_category string, "
          "product_name string, quantity long, unit_price double, revenue double, region string, "
          "salesperson string, year_month string")


def line(order, customer, product="Desk", revenue=10.0, day=1):
    return (order, date(2024, 1, day), customer, "Office", product, 1, revenue, revenue, "North", None,
            "2024-01")


def test_lines_can_be_added_and_taken_back(spark):
    """Sums after two changes equal the report over the lines that are left."""
    first = [line("o1", "a"), line("o1", "a", "Lamp"), line("o2", "b", day=5), line("o3", None, revenue=None)]
    moved, renamed = first[1], line("o1", "a", "Chair")
    second = [line("o2", "b", "Lamp", 2.5), line("o4", "b", day=9), renamed]
    names = list(report_state.REPORTS)

    def signed(added, removed=()):
        rows = [(*r, 1) for r in added] + [(*r, -1) for r in removed]
        return spark.createDataFrame(rows, f"{SCHEMA}, sign int")

    change = signed(first)
    ids = report_state.id_lines(change, names)
    state = report_state.merged_state(
        report_state.line_sums(change, names), report_state.new_ids(ids, None), None)
    change = signed(second, [moved])
    gains = report_state.new_ids(report_state.id_lines(change, names), ids)
    state = report_state.merged_state(report_state.line_sums(change, names), gains, state)
    left = spark.createDataFrame([first[0], *first[2:], *second], SCHEMA)
    full = {"clv": reports.clv, "product_performance": reports.product_performance,
            "category_performance": reports.category_performance,
            "regional_breakdown": reports.regional_breakdown,
            "monthly_revenue": reports.monthly_totals, "salesperson_perf": reports.salesperson_totals}
    for name, build in full.items():
        want = build(left)
        got = report_state.report_rows(state, name).select(*want.columns)
        assert got.schema.simpleString() == want.schema.simpleString(), name
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name


def test_a_line_is_kept_once_for_all_reports(spark):
    """An order that six reports count has one row for each of its different lines."""
    rows = [(*r, 1) for r in (line("o1", "a"), line("o1", "a"), line("o1", "a", "Lamp"))]
    ids = report_state.id_lines(spark.createDataFrame(rows, f"{SCHEMA}, sign int"),
                                list(report_state.REPORTS))
    found = sorted((r.kind, r.id, r["lines"]) for r in ids.collect())
    assert found == [("customer_id", "a", 3), ("order_id", "o1", 1), ("order_id", "o1", 2),
                     ("product_name", "Desk", 2), ("product_name", "Lamp", 1)]


def test_a_build_tells_orders_apart_once(spark):
    """No keyed table reads the lines again, and each equals the report made by itself."""
    clean = staged(cleaning.orders_clean(nine_rows(spark)), "clean")
    tables = pipeline.report_tables(clean)
    names = list(report_state.REPORTS)
    for name in names:
        assert not set(tables[name].inputFiles()) & set(clean.inputFiles()), name
        want = getattr(reports, name)(clean)
        assert tables[name].schema.simpleString() == want.schema.simpleString(), name
        assert sorted(map(str, tables[name].collect())) == sorted(map(str, want.collect())), name
