"""Run one job from the command line and write its result as Parquet.

    python -m ledgerline invoice_aggregates.tumbling_revenue /data/landed /data/out/tumbling

The job is ``<module>.<function>`` inside ``ledgerline.plans``; the session comes
from ``spark-submit`` or the environment's defaults.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in ledgerline.plans, e.g. invoice_tables.latest_invoice_table")
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"ledgerline.plans.{module_name}"), func_name)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerline {args.job}").getOrCreate()
    job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
