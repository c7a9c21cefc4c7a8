"""ordermart: sales reporting tables built as Spark DataFrame jobs.

Raw order lines go in; cleaned rows, customer lifetime value, cohort
retention, product / category / region / salesperson reports, monthly growth,
distributions, labels and revenue forecasts come out. Every operator is a
lazy ``DataFrame -> DataFrame`` function built from Spark's own expressions,
so Catalyst plans the scans, shuffles and joins.
"""

__version__ = "0.1.0"
