"""Load a folder of CSV sales exports from the command line.

    python -m ordermart.load_csv INPUT_FOLDER OUTPUT_FOLDER

publishes the ten reporting tables and the table of quarantined lines under the
output folder and prints how many lines of each file were loaded. Read them with
``VersionedStore(spark, OUTPUT_FOLDER).version().read("monthly_revenue")``; a rerun
publishes a new version, and one that stops leaves the last one in place. On a
cluster, give this file to spark-submit and the package in --py-files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.pipeline import check_apart, load_csv_folder
from ordermart.session import intermediates
from ordermart.sources.store import VersionedStore


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load a folder of CSV sales exports.")
    parser.add_argument("input", help="folder of delivered CSV files, subfolders included")
    parser.add_argument("output", help="folder for the versions of the reporting tables")
    given = parser.parse_args(args)
    spark = SparkSession.builder.appName("load-csv").getOrCreate()
    check_apart(spark, given.output, [given.input])
    with intermediates(spark):
        with VersionedStore(spark, given.output).publish() as tables:
            files = load_csv_folder(spark, given.input, tables)
        _report(files)


def _report(files: DataFrame) -> None:
    for row in files.orderBy("file_name").toLocalIterator():
        print(f"{row.file_name}: {row.loaded_rows} of {row.data_lines} lines loaded, "
              f"{row.quarantined_rows} quarantined")


if __name__ == "__main__":
    main()
