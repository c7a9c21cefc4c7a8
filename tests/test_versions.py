import os
from collections import Counter

import pytest

from ordermart.operators import cleaning
from ordermart.plans import jobs, pipeline
from ordermart.schema import REPORT_TABLES
from ordermart.session import shared_root
from ordermart.sources.store import MissingTableError, TableStore, VersionedStore
from ordermart.sources.tables import read_order_lines
from tests.conftest import data_dir


def stages(spark):
    """The folders of stages there are."""
    os.makedirs(f"{shared_root(spark).removeprefix('file:')}/ordermart", exist_ok=True)
    return set(os.listdir(f"{shared_root(spark).removeprefix('file:')}/ordermart"))


def rows(store):
    return {name: Counter(map(str, store.read(name).collect())) for name in REPORT_TABLES}


def test_a_stopped_build_leaves_the_last_version(spark, scratch_dir, monkeypatch):
    lines = read_order_lines(spark, data_dir("sf0.001"))
    store = VersionedStore(spark, f"{scratch_dir}/reports")
    with pytest.raises(MissingTableError):
        store.version()
    before = stages(spark)
    pipeline.publish_report_tables(spark, lines.limit(500), store)
    first = rows(store.version())
    write, written = TableStore.write, []

    def stops(self, name, *rest):
        if len(written) == 5:
            raise OSError("made up for the test")
        written.append(name)
        write(self, name, *rest)

    with monkeypatch.context() as broken:
        broken.setattr(TableStore, "write", stops)
        with pytest.raises(OSError):
            pipeline.publish_report_tables(spark, lines, store)
    assert len(written) == 5 and list(store.manifests()) == [1]
    assert rows(store.version()) == first
    pipeline.publish_report_tables(spark, lines, store)
    assert list(store.manifests()) == [1, 2] and rows(store.version(1)) == first
    assert stages(spark) == before  # neither the builds nor the stopped one left a stage
    clean = cleaning.zero_fill_numeric(cleaning.orders_clean(lines))
    assert rows(store.version())["orders_clean"] == Counter(map(str, clean.collect()))


def test_of_two_builds_at_once_one_is_published(spark, scratch_dir):
    store = VersionedStore(spark, scratch_dir)
    with pytest.raises(FileExistsError):
        with store.publish():
            with store.publish(by="the other"):
                pass
    assert [facts["by"] for facts in store.manifests().values()] == ["the other"]


def test_yearly_versions(spark, scratch_dir):
    folder = data_dir("sf0.001")
    found = [tuple(r) for r in jobs.versioned_reports(spark, folder, f"{scratch_dir}/v").collect()]
    versions = sorted({r[:2] for r in found})
    assert [v for v, _ in versions] == list(range(1, len(versions) + 1)) and len(versions) >= 3
    assert len(found) == 10 * len(versions)
    full = {r.table_name: r.row_count for r in jobs.build_report_tables(spark, folder).collect()}
    assert {name: n for v, _, name, n in found if v == len(versions)} == full
    again = jobs.versioned_reports(spark, folder, f"{scratch_dir}/v").collect()
    assert sorted(map(tuple, again)) == sorted(found)
