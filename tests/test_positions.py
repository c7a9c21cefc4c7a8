from ordermart.operators.customer_reach import CustomerReach
from ordermart.plans import jobs
from tests.conftest import data_dir


def exact_reach(lines):
    """Window counts from sets of customers."""
    seen = {}
    for month, region, customer in lines:
        number = int(month[:4]) * 12 + int(month[5:]) - 1
        for area in {region, None}:
            seen.setdefault((number, area), set()).add(customer)
    last, areas = max(n for n, _ in seen), {a for _, a in seen}
    out = {}
    for end in range(min(n for n, _ in seen), last + 1):
        for window in (1, 3, 12):
            for area in areas:
                own = set().union(*(seen.get((n, area), set()) for n in range(end - window + 1, end + 1)))
                if own:
                    out[f"{end // 12}-{end % 12 + 1:02}", window, area] = len(own)
    return out


def test_reach_from_merged_summaries(spark, scratch_dir):
    lines = jobs._dated(spark, data_dir("sf0.01"))
    want = exact_reach(lines.where("customer_id IS NOT NULL").select(
        "year_month", "region", "customer_id").distinct().collect())

    def close(found):
        got = {(r.year_month, r.window_months, r.region): r.approx_customers for r in found.collect()}
        assert got.keys() == want.keys()
        errors = [abs(got[k] - want[k]) / want[k] for k in want]
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
        assert all(abs(got[k] - want[k]) <= max(1, 0.1 * want[k]) for k in want)

    close(jobs.rolling_customer_reach(spark, data_dir("sf0.01"), f"{scratch_dir}/reach"))
    # The same lines once more, as another load, add no customer.
    reach = CustomerReach(spark, f"{scratch_dir}/reach")
    reach.add("again", lines)
    close(reach.active_customers())
