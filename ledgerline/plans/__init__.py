"""The jobs: each is a function ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the landed tables (``invoice_log.parquet``,
``invoice_json.parquet``, ``text_topic.parquet``, ``kv_changelog.parquet``,
``numeric_topic.parquet``, ``product_catalog.parquet``,
``catalog_updates.parquet``).  Jobs that write (sinks, quarantines, published
topics) write under the session's ``spark.checkpoint.dir`` and return what they
read back.
"""
