"""Publishing streams over several runs: nothing is lost or has its effect twice."""

import os
import tempfile

import pytest
from pyspark.sql import Row

from ledgerline.plans.publish_jobs import LARGE_INVOICES_SQL, PUBLISHED_SETTINGS_SQL
from ledgerline.streaming import publishing as P


def test_finished_partitions_are_passed_over():
    taken, marks = [], tempfile.mkdtemp(prefix="ledgerline-marks-")
    writer = P.OncePerEpoch(lambda name, rows: taken.append((name, len(rows))), marks, most=2)
    for attempt in range(2):
        if writer.open(3, 7):
            for i in range(5):
                writer.process(Row(i=i))
            writer.close(None)
    assert taken == [("7-3-0", 2), ("7-3-1", 2), ("7-3-2", 1)]
