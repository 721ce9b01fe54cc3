"""ledgerline: keyed event-stream and changelog-table analytics on Apache Spark.

The library turns message-log topics landed as Parquet (columns ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``) into typed records, tables and
aggregates.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the work and the
same code runs in batch and, where Spark allows, in Structured Streaming.

Sub-packages:

* ``sources``   – reading topic tables, record identity, bounded replays.
* ``functions`` – column expressions (text, dates, binary codecs, invoice fields).
* ``operators`` – routing, tables, windows, ordered scans, JSON codecs, lookups, UDF hooks.
* ``streaming`` – incremental, checkpointed versions of the table and aggregate jobs.
* ``plans``     – the invoice, text and changelog jobs, each a function of
  ``(spark, data_dir)`` that returns a DataFrame.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Serialise this package's Python functions by value when Spark ships them to executors.

    Pandas UDFs and stateful functions defined here then run on executors that do
    not have the package installed (``--py-files`` or an install still work and
    are preferred for large clusters).
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_pickle_by_value()
