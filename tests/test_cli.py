import os

import pytest

from ledgerline.__main__ import main


def test_cli_runs_one_job(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    if not os.path.isdir(data):
        pytest.skip("no sf0.001 tables")
    out = str(tmp_path / "out")
    main(["invoice_aggregates.revenue_per_unit", data, out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].key == "1"
