"""Product records from the JSON payload extracted for each product page.

The payload is parsed once into a Variant, which keeps each value's JSON type
so that loosely typed fields can be repaired: price strings lose every
non-digit, booleans count as 1 and 0, and a comma string of colours becomes a
list.  Anything else of the wrong type rejects the whole record.  A falsy
payload (JSON null, false, 0, "", {} or []) is an all-null record.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.functions.columns import digits_price, parse_one_json, strip_ws
from motocat.functions.sequence import hour_bucket, with_next

PRICE_FIELDS = ["base_price", "net_price", "discount_amount"]
RECORD_FIELDS = PRICE_FIELDS + ["model", "colors"]
RECORD_COLUMNS = ["base_price", "net_price", "discount_amount", "model", "colors"]
# JSON number types as Variant reports them.
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# Text whose decimal marks or sign were lost when keeping only digits: a '-',
# or a '.' or ',' followed by exactly one or two digits.
_SUSPECT = r"(?U)-|[.,]\d{1,2}(\D|$)"
# Net price is consistent with base minus discount within this tolerance.
NET_TOLERANCE = 0.005


def _type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_numeric(t: Column) -> Column:
    return t.rlike(_NUMERIC)


def price_value(v: Column, field: str) -> tuple[Column, Column]:
    """(value, ok) of one price field; ok is false for objects and arrays."""
    path = f"$.{field}"
    t = _type(v, path)
    value = (F.when(t == "STRING", digits_price(F.try_variant_get(v, path, "string")))
             .when(t == "BOOLEAN", F.when(F.try_variant_get(v, path, "boolean"), F.lit(1.0))
                   .otherwise(F.lit(0.0)))
             .when(_is_numeric(t), F.try_variant_get(v, path, "double")))
    ok = t.isNull() | (t == "VOID") | t.isin("STRING", "BOOLEAN") | _is_numeric(t)
    return value, ok


def model_value(v: Column) -> tuple[Column, Column]:
    t = _type(v, "$.model")
    return (F.when(t == "STRING", F.try_variant_get(v, "$.model", "string")),
            t.isNull() | (t == "VOID") | (t == "STRING"))


def colors_value(v: Column) -> tuple[Column, Column]:
    t = _type(v, "$.colors")
    text = F.try_variant_get(v, "$.colors", "string")
    from_text = F.filter(F.transform(F.split(text, ","), lambda p: strip_ws(p)), lambda p: p != "")
    elems = F.try_variant_get(v, "$.colors", "array<variant>")
    all_strings = F.forall(elems, lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
    from_list = F.transform(elems, lambda e: F.variant_get(e, "$", "string"))
    value = F.when(t == "STRING", from_text).when(t.startswith("ARRAY") & all_strings, from_list)
    ok = t.isNull() | (t == "VOID") | (t == "STRING") | (t.startswith("ARRAY") & all_strings)
    return value, ok


def parse_payload(payload: Column) -> Column:
    """Parse a payload into struct(accepted, is_object, base_price, net_price,
    discount_amount, model, colors, suspect).

    ``accepted`` is null when the payload itself is null, false when the
    record is rejected.  ``is_object`` tells whether the text is one valid
    JSON object (duplicate keys are invalid).  ``suspect`` is true when a
    price string lost a decimal mark or a sign.
    """
    # As the one element of an array, the parsed payload is named inside the
    # function; a plain expression would be parsed again wherever it is used.
    records = F.transform(F.array(parse_one_json(strip_ws(payload))), lambda v: _record(payload, v))
    return F.get(records, 0)


def _record(payload: Column, v: Column) -> Column:
    """The struct of ``parse_payload``, from the payload and its parsed value."""
    t = F.schema_of_variant(v)
    falsy = ((t == "VOID")
             | ((t == "BOOLEAN") & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(True)))
             | (_is_numeric(t) & (F.try_variant_get(v, "$", "double") == 0))
             | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
             | (t == "OBJECT<>")
             | (t.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0)))
    is_object = F.coalesce(t.startswith("OBJECT<"), F.lit(False))
    prices = {f: price_value(v, f) for f in PRICE_FIELDS}
    model, model_ok = model_value(v)
    colors, colors_ok = colors_value(v)
    fields_ok = model_ok & colors_ok
    for _, ok in prices.values():
        fields_ok = fields_ok & ok
    accepted = (F.when(payload.isNull(), F.lit(None).cast("boolean"))
                .when(v.isNull(), F.lit(False))
                .when(falsy, F.lit(True))
                .when(is_object, fields_ok)
                .otherwise(F.lit(False)))
    keep = is_object & (t != "OBJECT<>")
    suspect = F.lit(False)
    for f in PRICE_FIELDS:
        raw = F.when(_type(v, f"$.{f}") == "STRING", F.try_variant_get(v, f"$.{f}", "string"))
        suspect = suspect | F.coalesce(raw.rlike(_SUSPECT), F.lit(False))
    return F.struct(
        accepted.alias("accepted"),
        is_object.alias("is_object"),
        *[F.when(keep, prices[f][0]).alias(f) for f in PRICE_FIELDS],
        F.when(keep, model).alias("model"),
        F.when(keep, colors).cast("array<string>").alias("colors"),
        (is_object & suspect).alias("suspect"),
    )


def with_record(df: DataFrame, payload: str = "payload") -> DataFrame:
    """``df`` with the payload's record as ``rec``.

    Exploded, so that a filter on the record does not parse the payload a second time.
    """
    return df.withColumn("rec", F.explode(F.array(parse_payload(F.col(payload)))))


def product_records(pages: DataFrame) -> DataFrame:
    """Accepted records: (page_id, prices, model, colors) per product page."""
    recs = with_record(pages.where(F.col("payload").isNotNull()))
    return recs.where(F.col("rec.accepted")).select("page_id", *[f"rec.{c}" for c in RECORD_COLUMNS])


def coerce_payload(pages: DataFrame) -> DataFrame:
    """One row per price field holding a JSON string, with its digits and a
    flag for lost decimal marks or signs; only for JSON-object payloads."""
    v = parse_one_json(strip_ws(F.col("payload")))
    objects = (pages.where(F.col("payload").isNotNull())
               .select("page_id", v.alias("v"))
               .where(F.coalesce(F.schema_of_variant("v").startswith("OBJECT<"), F.lit(False))))
    per_field = F.array(*[F.struct(F.lit(f).alias("field"),
                                   F.when(_type(F.col("v"), f"$.{f}") == "STRING",
                                          F.try_variant_get("v", f"$.{f}", "string")).alias("raw"))
                          for f in PRICE_FIELDS])
    rows = (objects.select("page_id", F.explode(per_field).alias("f"))
            .select("page_id", "f.field", "f.raw").where(F.col("raw").isNotNull()))
    return rows.select("page_id", "field", "raw", digits_price(F.col("raw")).alias("value"),
                       F.col("raw").rlike(_SUSPECT).alias("suspect"))


def net_check_columns(base: Column, net: Column, discount: Column) -> tuple[Column, Column]:
    expected = F.when(base.isNotNull(), base - F.coalesce(discount, F.lit(0.0)))
    consistent = F.when(net.isNotNull() & expected.isNotNull(), F.abs(net - expected) <= NET_TOLERANCE)
    return expected, consistent


def checked_records(pages: DataFrame) -> DataFrame:
    """Accepted records with the net-price check and the suspect-text flag.

    The check never changes a price; it only adds ``expected_net``,
    ``net_consistent`` and ``price_suspect``.
    """
    recs = with_record(pages.where(F.col("payload").isNotNull())).where(F.col("rec.accepted"))
    expected, consistent = net_check_columns(F.col("rec.base_price"), F.col("rec.net_price"),
                                             F.col("rec.discount_amount"))
    return recs.select("page_id", *[f"rec.{c}" for c in RECORD_COLUMNS],
                       F.coalesce(F.col("rec.suspect"), F.lit(False)).alias("price_suspect"),
                       expected.alias("expected_net"), consistent.alias("net_consistent"))


def product_status(pages: DataFrame) -> DataFrame:
    """Status of every product page task: ok, missing_page, no_payload or bad_payload."""
    rec = parse_payload(F.col("payload"))
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.col("payload").isNull(), F.lit("no_payload"))
              .when(~rec.getField("accepted"), F.lit("bad_payload"))
              .otherwise(F.lit("ok")))
    return pages.select("page_id", "task", status.alias("status"))


CHECKED_COLUMNS = ["page_id", *RECORD_COLUMNS, "price_suspect", "expected_net", "net_consistent"]


def checked_pages(pages: DataFrame) -> DataFrame:
    """Every product page task with its final status and, when ``ok``, its
    checked record; the payload is parsed once for both."""
    parsed = with_record(pages)
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.col("payload").isNull(), F.lit("no_payload"))
              .when(~F.col("rec.accepted"), F.lit("bad_payload"))
              .otherwise(F.lit("ok")))
    expected, consistent = net_check_columns(F.col("rec.base_price"), F.col("rec.net_price"),
                                             F.col("rec.discount_amount"))
    return parsed.select("page_id", "task", status.alias("status"),
                         *[F.col(f"rec.{c}").alias(c) for c in RECORD_COLUMNS],
                         F.coalesce(F.col("rec.suspect"), F.lit(False)).alias("price_suspect"),
                         expected.alias("expected_net"), consistent.alias("net_consistent"))


def price_periods(history: DataFrame) -> DataFrame:
    """One row for each unbroken run of captures of a URL with the same net price.

    ``history`` has ``prev``, the URL's capture before.  A period starts at its
    first capture and ends where the next one starts; the last one is still open
    (null).  A capture without a net price is a price of its own.
    """
    starts = (history.where(F.col("prev").isNull() | ~F.col("prev.net_price").eqNullSafe(F.col("net_price")))
              .select("url", "captured_at", "capture_id", "net_price"))
    return (with_next(starts, ["url"], ["captured_at", "capture_id"], [], hour_bucket(F.col("captured_at")))
            .select("url", "capture_id", F.col("captured_at").alias("starts_at"),
                    F.col("following.captured_at").alias("ends_at"), "net_price"))


@F.pandas_udf(T.StringType())
def model_key(models: pd.Series) -> pd.Series:
    """NFKC-normalised, trimmed, space-collapsed, lower-cased model name."""
    def key(m):
        if m is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", m).split()).lower()
    return models.map(key)


def model_price_summary(records: DataFrame) -> DataFrame:
    keyed = (records.where(F.col("model").isNotNull())
             .select("page_id", "net_price", model_key(F.col("model")).alias("model_key"))
             .where(F.col("model_key") != ""))
    return keyed.groupBy("model_key").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.min("net_price").alias("min_net_price"),
        F.max("net_price").alias("max_net_price"),
        F.avg("net_price").alias("mean_net_price"))


def color_catalog(records_with_site: DataFrame) -> DataFrame:
    """Pages offering each colour per site; a colour repeated in a page counts once."""
    keys = F.array_distinct(F.filter(F.transform("colors", lambda c: F.lower(strip_ws(c))),
                                     lambda c: c != ""))
    exploded = records_with_site.select("page_id", "site", F.explode(keys).alias("color_key"))
    return exploded.groupBy("site", "color_key").agg(F.count(F.lit(1)).alias("n_pages"))
