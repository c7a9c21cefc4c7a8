import numpy as np
from pyspark.sql import functions as F

from ordermart.operators import cleaning, medians
from ordermart.sources.tables import read_order_lines
from tests.conftest import data_dir


def test_narrowed_groups_keep_their_medians(spark):
    """Even and odd counts, two far apart middles, heavy values and a skewed group."""
    rng = np.random.default_rng(2)
    groups = {"normal": rng.normal(size=3000), "even": rng.normal(size=2998),
              "apart": np.concatenate([rng.random(900), 1e6 + rng.random(900)]),
              "skewed": np.exp(40 * rng.random(2501)), "few": np.array([3.0, 1.0]),
              "huge": np.concatenate([-1e308 * rng.random(700), 1e308 * rng.random(701)])}
    rows = [(g, float(v), int(n)) for g, own in groups.items()
            for v, n in zip(own, rng.integers(1, 4, len(own)))]
    rows += [("heavy", float(v), 1 if v else 5000) for v in range(1000)] + [(None, 1.0, 1)]
    values = spark.createDataFrame(rows, "g string, value double, n long")
    middle = F.percentile("value", 0.5, F.col("n"))
    want = {r[0]: r[1] for r in values.where("g is not null").groupBy("g").agg(middle).collect()}
    left = medians.narrowed(values, "g", most=50)
    assert {r[0]: r[1] for r in left.groupBy("g").agg(middle).collect()} == want
    assert left.groupBy("g").count().agg(F.max("count")).first()[0] <= 52


def test_cleaning_uses_narrowed_prices(spark, monkeypatch):
    lines = read_order_lines(spark, data_dir("odd"))

    def fills():
        stats = cleaning.cleaning_statistics(lines)
        return stats.price_fallback, sorted(map(str, stats.by_category.collect()))

    want = fills()
    monkeypatch.setattr(medians.narrowed, "__defaults__", (20,))
    assert fills() == want
