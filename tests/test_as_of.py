"""As-of joins against a search through the whole history, and the catalog's history against SQL."""

import datetime
import os
import random

import pytest

from pyspark.sql import functions as F

from ledgerline.operators.as_of import entry_at, with_end
from ledgerline.plans.catalog_history import DESCRIPTION_AS_OF_SQL, description_as_of
from tests.frames import assert_same_rows, duck, duck_rows, scale_dir, spark_rows

START = datetime.datetime(2024, 1, 1)


def test_entries_of_a_hot_key_equal_a_search(spark):
    draw = random.Random(2)
    moment = lambda: START + datetime.timedelta(minutes=draw.randrange(60))
    history = [(draw.choice("aaab"), (moment(), i, draw.choice([None, "x", "y"]))) for i in range(60)]
    asked = [(i, draw.choice(["a", "a", "a", "b", "c", None]), moment()) for i in range(300)]
    entries = spark.createDataFrame(history, "key string, entry struct<start: timestamp, n: int, text: string>")
    records = spark.createDataFrame(asked, "id int, key string, time timestamp")
    got = {r.id: r.entry and tuple(r.entry) for r in entry_at(records, entries, F.col("key"), F.col("time"), bucket_seconds=300).collect()}
    assert got == {i: max((e for k, e in history if k == key and e[0] <= at), default=None, key=lambda e: e[:2]) for i, key, at in asked}
    ends = {(r.key, r.entry.n): r.valid_to for r in with_end(entries, bucket_seconds=300).collect()}
    for key, entry in history:
        later = [e for k, e in history if k == key and e[:2] > entry[:2]]
        assert ends[key, entry[1]] == (min(later, key=lambda e: e[:2])[0] if later else None)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_descriptions_as_they_were(spark, scale):
    data_dir = scale_dir(scale)
    if not os.path.exists(data_dir):
        pytest.skip("no such tables")
    assert_same_rows(spark_rows(description_as_of(spark, data_dir)), duck_rows(duck(data_dir), DESCRIPTION_AS_OF_SQL))
