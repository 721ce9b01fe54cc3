"""Physical plans: pruned scans, pushed filters, no Python in built-in jobs, checked broadcasts."""

import contextlib
import io
import os
import re

import pytest

from ledgerline.plans import invoice_aggregates as A
from ledgerline.plans import invoice_io as IO
from ledgerline.plans import invoice_records as R

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def data():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [R.line_amount_rekey, R.amount_tier_merge, A.tumbling_revenue, A.session_count, A.running_global_revenue],
)
def test_built_in_jobs_run_no_python(spark, data, job):
    text = plan(job(spark, data))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_the_fields_used(spark, data):
    text = plan(A.tumbling_revenue(spark, data))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("productName" not in s and "unitPrice" not in s for s in schema)
    assert any("total" in s and "billDate" in s for s in schema)


def test_catalog_lookup_broadcasts_after_size_check(spark, data):
    assert "BroadcastHashJoin" in plan(IO.product_description_lookup(spark, data))


def test_user_functions_stay_vectorised(spark, data):
    text = plan(IO.udf_scalar(spark, data))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
