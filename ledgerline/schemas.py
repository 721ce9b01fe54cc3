"""Record layouts and payload schemas shared by the jobs."""

from pyspark.sql import types as T

ORDER_LINE = T.StructType(
    [
        T.StructField("orderLineId", T.StringType()),
        T.StructField("productId", T.StringType()),
        T.StructField("billDate", T.StringType()),
        T.StructField("shipdate", T.StringType()),
        T.StructField("unitPrice", T.DoubleType()),
        T.StructField("totalPrice", T.DoubleType()),
        T.StructField("numUnits", T.IntegerType()),
    ]
)

INVOICE = T.StructType(
    [
        T.StructField("factureId", T.StringType()),
        T.StructField("productName", T.StringType()),
        T.StructField("quantite", T.IntegerType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("orderLine", ORDER_LINE),
    ]
)

# Top-level invoice fields, then order-line fields, with their Spark types.
INVOICE_FIELDS = [(f.name, f.dataType) for f in INVOICE.fields if f.name != "orderLine"]
ORDER_LINE_FIELDS = [(f.name, f.dataType) for f in ORDER_LINE.fields]


def topic_schema(key_type: T.DataType, value_type: T.DataType) -> T.StructType:
    """The message-log record layout with the given key and value types."""
    return T.StructType(
        [
            T.StructField("key", key_type),
            T.StructField("value", value_type),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
        ]
    )


INVOICE_TOPIC = topic_schema(T.StringType(), INVOICE)
RAW_TOPIC = topic_schema(T.BinaryType(), T.BinaryType())
TEXT_TOPIC = topic_schema(T.StringType(), T.StringType())

# The spread invoice columns used by typed-invoice outputs, in order.
SPREAD_INVOICE_COLUMNS = [
    "factureId",
    "productName",
    "quantite",
    "total",
    "has_order_line",
    "orderLineId",
    "productId",
    "billDate",
    "shipdate",
    "unitPrice",
    "totalPrice",
    "numUnits",
]
