"""Reports kept over streams, fed in steps with restarts and replayed copies, against the batch jobs."""

import os
from ledgerline.plans.invoice_io import product_description_lookup
from ledgerline.schemas import INVOICE_TOPIC, TEXT_TOPIC
from ledgerline.sources.topics import broker_records
from tests.frames import assert_same_rows, spark_rows


def _same(got, want):
    assert want.count() > 0
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_broker_records_take_the_types_of_their_topic(spark):
    # An order made up for the test.
    row = spark.sql(
        """select binary('a1') key, binary('{"factureId":"a1","total":2.5,"orderLine":{"productId":"7b"}}') value,
                  't' topic, 0 partition, 5L offset, timestamp'2024-01-01' timestamp, 0 timestampType"""
    )
    invoice = broker_records(row, INVOICE_TOPIC)
    assert invoice.columns == INVOICE_TOPIC.names
    got = invoice.select("key", "offset", "value.total", "value.orderLine.productId").first()
    assert tuple(got) == ("a1", 5, 2.5, "7b")
    assert broker_records(row, TEXT_TOPIC).first()["value"].startswith('{"factureId"')
