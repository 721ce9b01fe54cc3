"""Invoice field expressions over the typed ``value`` struct."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import INVOICE_FIELDS, ORDER_LINE_FIELDS

# Fallback description for products the catalog cannot describe.
NO_MATCH_DESCRIPTION = "Pas de valeurs correspondantes"

# Amount tiers, highest first; a record goes to the first tier whose lower bound it exceeds.
TIER_LOWER_BOUNDS = (10000.0, 5000.0, 2000.0)


def line_amount(value: Column | None = None) -> Column:
    """numUnits × unitPrice of the order line as a double; null if either or the line is null."""
    value = F.col("value") if value is None else value
    return value["orderLine"]["numUnits"].cast("double") * value["orderLine"]["unitPrice"]


def is_real_number(x: Column) -> Column:
    """True for a non-null, non-NaN double (Spark orders NaN above every number)."""
    return x.isNotNull() & ~F.isnan(x)


def amount_tier(amount: Column) -> Column:
    """Tier index: 0 above 10000, 1 above 5000, 2 above 2000, 3 at most 2000; null for null or NaN."""
    tier = F.when(amount > TIER_LOWER_BOUNDS[0], 0)
    for i, bound in enumerate(TIER_LOWER_BOUNDS[1:], start=1):
        tier = tier.when(amount > bound, i)
    tier = tier.otherwise(len(TIER_LOWER_BOUNDS))
    return F.when(is_real_number(amount), tier).cast("int")


def spread_invoice(value: Column | None = None) -> list[Column]:
    """The invoice as flat columns; order-line fields keep their own names, plus ``has_order_line``."""
    value = F.col("value") if value is None else value
    cols = [value[name].alias(name) for name, _ in INVOICE_FIELDS]
    cols.append(F.when(value.isNotNull(), value["orderLine"].isNotNull()).otherwise(F.lit(False)).alias("has_order_line"))
    cols += [value["orderLine"][name].alias(name) for name, _ in ORDER_LINE_FIELDS]
    return cols


def zero_if_null(x: Column) -> Column:
    """Null numbers count as 0 (NaN stays NaN)."""
    return F.coalesce(x, F.lit(0))
