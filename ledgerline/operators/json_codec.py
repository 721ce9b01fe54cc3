"""JSON payload codecs for invoice topics, as whole-dataset column expressions.

Ingest classifies every raw payload in the JVM with built-in JSON expressions.
Rules:

* a null payload, or exactly the text ``null``, is a tombstone;
* rejected, with the first reason that applies: ``empty`` (zero bytes),
  ``not_utf8``, ``malformed`` (not exactly one JSON object, bare NaN/Infinity
  included), ``wrong_type`` (a known field holds another JSON type);
* unknown fields are ignored; names are case-sensitive;
* a missing or null string gives null, a missing or null number gives 0 inside
  a present object, a missing or null ``orderLine`` gives null.

Strict mode accepts only integers for int fields and numbers for double fields.
Lenient mode also accepts a quoted JSON number and truncates a fraction given for
an int field toward zero.

Export writes JSON with null fields left out and NaN written as ``"NaN"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import INVOICE_FIELDS, ORDER_LINE_FIELDS

# A JSON number literal, as allowed inside a quoted number in lenient mode.
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

REJECT_REASONS = ("empty", "not_utf8", "malformed", "wrong_type")

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "false"}


def _vtype(v: Column, path: str) -> Column:
    """JSON type of the value at ``path``: null when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _absent(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def _typed_schema(lenient: bool) -> T.StructType:
    """The invoice read by the JSON reader: numbers typed (strict) or as their text (lenient)."""

    def field(name: str, dtype: T.DataType) -> T.StructField:
        return T.StructField(name, T.StringType() if lenient or isinstance(dtype, T.StringType) else dtype)

    line = T.StructType([field(n, t) for n, t in ORDER_LINE_FIELDS])
    top = [field(n, t) for n, t in INVOICE_FIELDS]
    return T.StructType([*top, T.StructField("orderLine", line), T.StructField("_corrupt", T.StringType())])


def _lenient_number(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for a number read as text: a JSON number literal, quoted or not."""
    is_number = text.rlike(JSON_NUMBER)
    as_double = text.try_cast("double")
    if isinstance(dtype, T.IntegerType):
        in_range = (as_double > F.lit(INT_MIN - 1)) & (as_double < F.lit(INT_MAX + 1))
        ok = text.isNull() | (is_number & F.coalesce(in_range, F.lit(False)))
        return as_double.try_cast("int"), ok
    return as_double, text.isNull() | is_number


def _is_null_text(raw: Column) -> Column:
    """The payload is exactly the four bytes of ``null`` (checked on length first, so long payloads are not hex-encoded)."""
    return (F.octet_length(raw) == 4) & (F.hex(raw) == F.lit("6E756C6C"))


def _single_object(v: Column, text: Column) -> Column:
    """The text is exactly one JSON object: it parses, starts with '{' and ends with its closing brace, and
    wrapped in brackets or in an object it is the only element there (catching anything after it)."""
    return (
        v.isNotNull()
        & text.rlike(r"\A\s*\{")
        & text.rlike(r"\}\s*\z")
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.size(F.json_object_keys(F.concat(F.lit('{"w":'), text, F.lit("}")))) == 1)
    )


def classify_and_parse(df: DataFrame, value: str = "value", lenient: bool = False) -> DataFrame:
    """Add ``tombstone``, ``reason`` (null when accepted) and the spread typed invoice columns.

    The payload is parsed twice, each time by one expression: into a VARIANT,
    which decides whether the text is exactly one JSON object and whether string
    fields hold strings, and by the JSON reader with the invoice schema, which
    rejects numbers of the wrong JSON type (strict) or reads them as text to be
    coerced (lenient).  Value columns are null for tombstones and rejected
    payloads.  An object that repeats a field name is accepted; the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(value)
    d = (
        df.withColumn("_utf8", F.is_valid_utf8(raw))
        .withColumn("_text", F.when(F.col("_utf8"), raw.cast("string")))
        .withColumn("_v", F.try_parse_json(F.col("_text")))
        .withColumn("_obj", F.coalesce(_single_object(F.col("_v"), F.col("_text")), F.lit(False)))
        .withColumn("_j", F.when(F.col("_obj"), F.from_json(F.col("_text"), _typed_schema(lenient), _JSON_OPTIONS)))
    )
    v, j = F.col("_v"), F.col("_j")
    line_present = j["orderLine"].isNotNull()

    strings_ok = F.lit(True)
    for n, t in INVOICE_FIELDS:
        if isinstance(t, T.StringType):
            ty = _vtype(v, f"$.{n}")
            strings_ok = strings_ok & (_absent(ty) | (ty == "STRING"))
    for n, t in ORDER_LINE_FIELDS:
        if isinstance(t, T.StringType):
            ty = _vtype(v, f"$.orderLine.{n}")
            strings_ok = strings_ok & (~line_present | _absent(ty) | (ty == "STRING"))

    numbers: dict[str, Column] = {}
    numbers_ok = F.lit(True)
    for prefix, fields, parent in (("", INVOICE_FIELDS, j), ("orderLine.", ORDER_LINE_FIELDS, j["orderLine"])):
        for n, t in fields:
            if isinstance(t, T.StringType):
                continue
            if lenient:
                val, ok = _lenient_number(parent[n], t)
                numbers[prefix + n] = val
                numbers_ok = numbers_ok & (ok if not prefix else (~line_present | ok))
            else:
                numbers[prefix + n] = parent[n]

    d = d.withColumn("_fields_ok", j["_corrupt"].isNull() & strings_ok & numbers_ok)
    tomb = raw.isNull() | _is_null_text(raw)
    reason = (
        F.when(tomb, F.lit(None))
        .when(F.octet_length(raw) == 0, F.lit("empty"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(~F.col("_obj"), F.lit("malformed"))
        .when(~F.col("_fields_ok"), F.lit("wrong_type"))
    )
    d = d.withColumn("tombstone", tomb).withColumn("reason", reason)
    ok = (~F.col("tombstone")) & F.col("reason").isNull()
    line_ok = ok & line_present

    def out(name: str, dtype: T.DataType, present: Column, path: str) -> Column:
        col = numbers.get(path)
        if col is None:
            col = j[name] if "." not in path else j["orderLine"][name]
            return F.when(present, col).alias(name)
        return F.when(present, F.coalesce(col, F.lit(0).cast(dtype))).alias(name)

    cols = [out(n, t, ok, n) for n, t in INVOICE_FIELDS]
    cols.append(line_ok.alias("has_order_line"))
    cols += [out(n, t, line_ok, f"orderLine.{n}") for n, t in ORDER_LINE_FIELDS]
    return d.select(*[c for c in df.columns], "tombstone", "reason", *cols)


def field_presence_violations(df: DataFrame, value: str = "value") -> DataFrame:
    """Per required invoice field, payloads where it is absent or JSON null, before any default.

    Only payloads that are valid UTF-8 and one JSON object are checked; order-line
    fields only where ``orderLine`` is an object.  Returns ``field``,
    ``violations``, ``checked``.
    """
    raw = F.col(value)
    d = df.select(raw.alias("_raw")).withColumn("_text", F.when(F.is_valid_utf8("_raw"), F.col("_raw").cast("string")))
    d = d.withColumn("_v", F.try_parse_json("_text"))
    is_obj = F.coalesce(_single_object(F.col("_v"), F.col("_text")), F.lit(False)) & ~F.coalesce(
        _is_null_text(F.col("_raw")), F.lit(False)
    )
    d = d.select(F.when(is_obj, F.col("_v")).alias("_v"))
    vv = F.col("_v")
    line_obj = F.coalesce(_vtype(vv, "$.orderLine").startswith("OBJECT"), F.lit(False))
    checks = []
    for name in REQUIRED_TOP:
        checks.append((name, vv.isNotNull(), _absent(_vtype(vv, f"$.{name}"))))
    for name in REQUIRED_LINE:
        checks.append((f"orderLine.{name}", line_obj, _absent(_vtype(vv, f"$.orderLine.{name}"))))
    return _violation_rows(d, checks)


# Fields the invoice contract declares required, top level then inside orderLine.
REQUIRED_TOP = ("quantite", "total", "orderLine")
REQUIRED_LINE = ("billDate", "unitPrice", "totalPrice", "numUnits")


def typed_null_violations(df: DataFrame, value: str = "value") -> DataFrame:
    """Per required invoice field, typed non-tombstone records holding null there.

    Order-line fields are checked only where ``orderLine`` is present.  Empty
    text is not a violation.
    """
    val = F.col(value)
    present = val.isNotNull()
    line = val["orderLine"]
    checks = [(n, present, val[n].isNull()) for n in REQUIRED_TOP]
    checks += [(f"orderLine.{n}", present & line.isNotNull(), line[n].isNull()) for n in REQUIRED_LINE]
    return _violation_rows(df, checks)


def _violation_rows(df: DataFrame, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    aggs = []
    for i, (_, scope, bad) in enumerate(checks):
        aggs.append(F.count_if(scope & bad).alias(f"v{i}"))
        aggs.append(F.count_if(scope).alias(f"c{i}"))
    one = df.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(n).alias("field"), F.col(f"v{i}").alias("violations"), F.col(f"c{i}").alias("checked"))
          for i, (n, _, _) in enumerate(checks)]
    )
    return one.select(F.inline(entries))


def to_json_payload(value: Column) -> Column:
    """The struct as JSON text with null fields left out and NaN as "NaN"; null stays null."""
    return F.when(value.isNotNull(), F.to_json(value, {"ignoreNullFields": "true"}))


LEAF_FIELDS = sorted([n for n, _ in INVOICE_FIELDS] + [f"orderLine.{n}" for n, _ in ORDER_LINE_FIELDS])


def changed_leaves(value: Column, parsed: dict[str, Column]) -> Column:
    """Sorted dotted names of invoice leaves that differ between ``value`` and the parsed columns.

    NaN equals NaN; null differs from 0.  The names are listed in sorted order
    and the unchanged ones dropped, so no sort or lambda runs per row.
    """
    diffs = []
    for leaf in LEAF_FIELDS:
        parts = leaf.split(".")
        orig = value[parts[0]] if len(parts) == 1 else value[parts[0]][parts[1]]
        back = parsed[parts[-1]]
        diffs.append(F.when(~orig.eqNullSafe(back), F.lit(leaf)))
    return F.array_compact(F.array(*diffs))
