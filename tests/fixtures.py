"""Small hand-built order lines with the odd cases cleaning must handle."""

import datetime as dt

from ordermart.schema import ORDER_LINE_SCHEMA

D = dt.date
TS = dt.datetime(2024, 3, 1, 12, 0, 0)

# Nine lines: a tied name mode in category A, a category (C) with no price or
# name, a line with no category, one with no order id and one with no date.
NINE_ROWS = [
    (1, "O1", D(2023, 11, 5), "C1", "A", "pen", 2, 4.01, 8.02, "East", "S1", TS),
    (2, "O1", D(2023, 11, 5), "C1", "A", "ink", 1, 4.02, 4.02, "East", "S1", TS),
    (3, "O2", D(2023, 11, 20), "C2", "B", "mug", 1, 10.00, 10.00, "West", "S2", TS),
    (4, "O3", D(2023, 12, 2), "C1", "A", None, 10, None, None, "East", "S1", TS),
    (5, "O4", D(2023, 12, 31), "C1", "B", "mug", 3, 20.00, 55.00, "West", "S2", TS),
    (6, "O5", D(2024, 2, 29), "C3", "C", None, 1, None, None, None, "S3", TS),
    (7, "O6", D(2024, 2, 1), "C2", None, "cap", 2, None, None, "West", "S2", TS),
    (8, None, D(2024, 2, 10), "C4", "B", "mug", 1, 30.00, 30.00, "West", "S2", TS),
    (9, "O7", None, "C4", "A", None, 1, None, None, "West", "S2", TS),
]


def nine_rows(spark):
    return spark.createDataFrame(NINE_ROWS, ORDER_LINE_SCHEMA)
