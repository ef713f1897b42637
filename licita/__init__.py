"""licita: public-procurement analytics on Spark.

Landed feeds from five European contract publishers are normalised into one
``contracts`` table on shared code lists, kept current by keyed merges
(batch and Structured Streaming), tagged by sector, linked to company groups,
and reported on.  A second line of work reports water-sector notices of the
EU tender journal, and a third maintains a registry of water assets and their
operators.

Every job is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans partial aggregation; Python runs on executors only
to open ZIP archives.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send the package's executor-side Python (ZIP reading, row numbering) with the
    tasks themselves, so executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
