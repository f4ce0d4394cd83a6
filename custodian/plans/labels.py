"""Label jobs: cleaning label requests, fingerprints, payloads and valuations.

A label request is the text a user typed for one item.  Cleaning applies the
label tool's defaults; the catalog fingerprint is the SHA-256 of the record's
compact JSON text, and the web label's fingerprint the Keccak-256 of the id and
creation time.  All text is produced with JVM expressions, byte-compatible with
the JavaScript tools (see ``custodian.functions.jsontext``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.functions.jsnumber import js_number
from custodian.functions.jsontext import indented_json_object, js_number as json_num, js_string, json_object
from custodian.functions.keccak import keccak256
from custodian.functions.money import money_text
from custodian.functions.timetext import iso_text, locale_datetime_text, parse_iso, typed_time

_c = F.col


def _given(text: Column) -> Column:
    """Text that counts as given: not null and not empty (blank text is given)."""
    return text.isNotNull() & (text != "")


def normalize_items(requests: DataFrame) -> DataFrame:
    """Typed item records from request text, with the label tool's defaults.

    Rows without an id (null or empty) are dropped; blank ids are kept as
    typed.  Quantity is 1 when missing, not a number or 0; price is 0 when
    missing or not a number.  ``requested_at`` is kept for the payload jobs.
    """
    q = js_number(_c("quantity"))
    p = js_number(_c("price_per_item"))
    return requests.filter(_given(_c("item_id"))).select(
        "request_id",
        "item_id",
        F.when(_given(_c("item_name")), _c("item_name")).otherwise(F.concat(F.lit("Item "), _c("item_id"))).alias("item_name"),
        F.when(q.isNull() | (q == 0), F.lit(1.0)).otherwise(q).alias("quantity"),
        F.coalesce(p, F.lit(0.0)).alias("price_per_item"),
        F.when(_given(_c("dispatch_time")), _c("dispatch_time")).otherwise(iso_text(_c("requested_at"))).alias("dispatch_time"),
        F.when(_given(_c("dispatch_place")), _c("dispatch_place")).otherwise(F.lit(K.DEFAULT_PLACE)).alias("dispatch_place"),
        "requested_at",
    )


def catalog_preimage(item_id, name, qty, price, when, place) -> Column:
    """The catalog record's compact JSON, keys in fingerprint order; nulls as JSON null."""
    return json_object(
        [
            ("itemId", js_string(item_id)),
            ("itemName", js_string(name)),
            ("quantity", json_num(qty)),
            ("pricePerItem", json_num(price)),
            ("dispatchTime", js_string(when)),
            ("dispatchPlace", js_string(place)),
        ]
    )


def catalog_fingerprint(item_id, name, qty, price, when, place) -> Column:
    """Lower-case hex SHA-256 (no ``0x``) of the catalog record's JSON text."""
    return F.sha2(catalog_preimage(item_id, name, qty, price, when, place), 256)


def fingerprint_catalog(items: DataFrame) -> DataFrame:
    """Cleaned requests with their catalog fingerprint in ``item_hash``."""
    h = catalog_fingerprint(_c("item_id"), _c("item_name"), _c("quantity"), _c("price_per_item"), _c("dispatch_time"), _c("dispatch_place"))
    return items.withColumn("item_hash", h)


def catalog_label_payloads(fingerprinted: DataFrame) -> DataFrame:
    payload = json_object(
        [
            ("itemId", js_string(_c("item_id"))),
            ("itemHash", js_string(_c("item_hash"))),
            ("itemName", js_string(_c("item_name"))),
            ("quantity", json_num(_c("quantity"))),
            ("pricePerItem", json_num(_c("price_per_item"))),
            ("dispatchTime", js_string(_c("dispatch_time"))),
            ("dispatchPlace", js_string(_c("dispatch_place"))),
            ("createdAt", js_string(iso_text(_c("requested_at")))),
        ]
    )
    return fingerprinted.withColumn("payload", payload).withColumn(
        "file_name", F.concat(F.lit("qr_"), _c("item_id"), F.lit(".png"))
    )


def web_label_payloads(requests: DataFrame) -> DataFrame:
    """The web tool's label: Keccak of ``{"itemId","createdAt"}`` and its JSON payload."""
    rows = requests.filter(_given(_c("item_id"))).withColumn("created_at", iso_text(_c("requested_at")))
    preimage = json_object([("itemId", js_string(_c("item_id"))), ("createdAt", js_string(_c("created_at")))])
    rows = rows.withColumn("item_hash", keccak256(preimage))
    payload = json_object(
        [("itemId", js_string(_c("item_id"))), ("itemHash", js_string(_c("item_hash"))), ("createdAt", js_string(_c("created_at")))]
    )
    return rows.select("request_id", "item_id", "created_at", "item_hash", payload.alias("payload"))


def item_valuation(items: DataFrame) -> DataFrame:
    total = _c("quantity") * _c("price_per_item")
    return items.select(
        "request_id", "item_id", "quantity", "price_per_item",
        money_text(_c("price_per_item")).alias("price_text"),
        money_text(total).alias("total_text"),
        locale_datetime_text(typed_time(_c("dispatch_time"))).alias("dispatch_text"),
        "dispatch_place",
    )


def catalog_records(fingerprinted: DataFrame) -> DataFrame:
    """Catalog rows for labelled items: id, hash, nested metadata and creation time."""
    meta = F.struct(
        _c("item_name").alias("item_name"), _c("quantity").alias("quantity"), _c("price_per_item").alias("price_per_item"),
        _c("dispatch_time").alias("dispatch_time"), _c("dispatch_place").alias("dispatch_place"),
    )
    return fingerprinted.select("item_id", "item_hash", meta.alias("metadata"), iso_text(_c("requested_at")).alias("created_at"))


def label_single_items(items: DataFrame) -> DataFrame:
    labelled = catalog_label_payloads(fingerprint_catalog(items))
    return labelled.select(
        "request_id", "item_id", "item_hash", "file_name", "payload",
        money_text(_c("quantity") * _c("price_per_item")).alias("total_text"),
    )


# Text printed under the JSON on a bulk label; {…} fields are filled per line.
BULK_LABEL_PROSE = """

This parcel holds {qty} pieces of {name}, tracked as {id}.
It left {place} on {dispatched}.
Order value: ${total} ({qty} at ${price}).
Label printed {generated}.
"""

LONG_DATE = "MMMM d, yyyy 'at' hh:mm a"


def _fill(template: str, values: dict[str, Column]) -> Column:
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        key, rest = tail.split("}", 1)
        parts.extend([F.lit(head), values[key]])
    parts.append(F.lit(rest))
    return F.concat(*parts)


def batch_generated_at(batch_id: Column) -> Column:
    """The run time encoded in a batch report name (``batch_<prefix>_<ISO time, : and . as ->``)."""
    m = r"(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})-(\d{3})Z$"
    text = F.concat(
        F.regexp_extract(batch_id, m, 1), F.lit("T"), F.regexp_extract(batch_id, m, 2), F.lit(":"),
        F.regexp_extract(batch_id, m, 3), F.lit(":"), F.regexp_extract(batch_id, m, 4), F.lit("."),
        F.regexp_extract(batch_id, m, 5), F.lit("Z"),
    )
    return parse_iso(text)


def bulk_label_payloads(lines: DataFrame) -> DataFrame:
    """Bulk label text per batch line: 2-space-indented JSON of six fields, then prose.

    Money is printed as ``toFixed(2)`` does; dates in the long en-US form, in
    UTC.  "Generated on" is the batch's run time from its report name.
    """
    json_part = indented_json_object(
        [
            ("itemId", js_string(_c("item_id"))),
            ("itemName", js_string(_c("item_name"))),
            ("quantity", json_num(_c("quantity").cast("double"))),
            ("pricePerItem", json_num(_c("price_per_item"))),
            ("dispatchedAt", js_string(_c("dispatched_at"))),
            ("dispatchPlace", js_string(_c("dispatch_place"))),
        ]
    )
    price = money_text(_c("price_per_item"))
    total = money_text(_c("quantity") * _c("price_per_item"))
    prose = _fill(
        BULK_LABEL_PROSE,
        {
            "id": _c("item_id"), "name": _c("item_name"), "qty": _c("quantity").cast("string"), "price": price,
            "total": total, "place": _c("dispatch_place"),
            "dispatched": F.coalesce(F.date_format(parse_iso(_c("dispatched_at")), LONG_DATE), F.lit("Invalid Date")),
            "generated": F.coalesce(F.date_format(batch_generated_at(_c("batch_id")), LONG_DATE), F.lit("Invalid Date")),
        },
    )
    return lines.select(
        "batch_id", "idx", "item_id", F.concat(json_part, prose).alias("payload"),
        F.concat(F.lit("qr_"), _c("item_id"), F.lit(".png")).alias("file_name"),
    )


# Reference SQL (DuckDB) for the single-label jobs.  It states the same rules
# another way: Number() parsing with regular expressions and list folds, number
# text laid out from DuckDB's shortest digits, string escapes as nested replaces.
_JS_SPACE_SQL = r"[\t\n\x{000b}\f\r \x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"


def _fold_sql(t: str, base: int) -> str:
    digits = "0123456789abcdef"[:base]
    return (
        f"list_reduce(list_transform(string_split(lower(substr({t}, 3)), ''), "
        f"lambda c: (strpos('{digits}', c) - 1)::DOUBLE), lambda a, b: a * {base} + b, 0.0)"
    )


def _js_number_sql(t: str) -> str:
    return f"""CASE WHEN {t} IS NULL THEN NULL
      WHEN {t} = '' THEN 0.0::DOUBLE
      WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE)
      WHEN regexp_full_match({t}, '[+-]?Infinity') THEN CASE WHEN starts_with({t}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
      WHEN regexp_full_match({t}, '0[xX][0-9a-fA-F]+') THEN {_fold_sql(t, 16)}
      WHEN regexp_full_match({t}, '0[oO][0-7]+') THEN {_fold_sql(t, 8)}
      WHEN regexp_full_match({t}, '0[bB][01]+') THEN {_fold_sql(t, 2)} END"""


def _json_string_sql(s: str) -> str:
    out = s
    for ch, rep in (("\\\\", "\\\\\\\\"), ('"', '\\\\"')):
        out = f"replace({out}, '{ch}', '{rep}')"
    short = {8: "\\b", 12: "\\f", 10: "\\n", 13: "\\r", 9: "\\t"}
    for code in range(32):
        rep = short.get(code, "\\u%04x" % code)
        out = f"replace({out}, chr({code}), '{rep}')"
    return f"CASE WHEN {s} IS NULL THEN 'null' ELSE '\"' || {out} || '\"' END"


def _json_number_sql(x: str) -> str:
    s = f"CAST(abs({x}) AS VARCHAR)"
    mant = f"split_part({s}, 'e', 1)"
    e = f"coalesce(TRY_CAST(nullif(split_part({s}, 'e', 2), '') AS INTEGER), 0)"
    whole = f"split_part({mant}, '.', 1)"
    alld = f"({whole} || split_part({mant}, '.', 2))"
    nolead = f"ltrim({alld}, '0')"
    digits = f"rtrim({nolead}, '0')"
    k = f"length({digits})"
    n = f"(length({whole}) + {e} - (length({alld}) - length({nolead})))"
    expo = f"('e' || CASE WHEN {n} - 1 >= 0 THEN '+' ELSE '-' END || abs({n} - 1)::VARCHAR)"
    body = f"""CASE WHEN {k} <= {n} AND {n} <= 21 THEN {digits} || repeat('0', {n} - {k})
        WHEN {n} > 0 AND {n} <= 21 THEN substr({digits}, 1, {n}) || '.' || substr({digits}, {n} + 1)
        WHEN {n} > -6 AND {n} <= 0 THEN '0.' || repeat('0', -{n}) || {digits}
        WHEN {k} = 1 THEN {digits} || {expo}
        ELSE substr({digits}, 1, 1) || '.' || substr({digits}, 2) || {expo} END"""
    return f"""CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 'null' WHEN {x} = 0 THEN '0'
        WHEN {x} < 0 THEN '-' || ({body}) ELSE ({body}) END"""


def _money_sql(x: str) -> str:
    tie = f"(({x}) * 8 = floor(({x}) * 8) AND CAST(floor(({x}) * 8) AS HUGEINT) % 2 <> 0)"
    return f"""CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 0 THEN '0.00'
        WHEN {tie} THEN CAST(round(CAST({x} AS DECIMAL(30,3)), 2) AS VARCHAR)
        ELSE printf('%.2f', {x}) END"""


_ISO_SQL = "strftime(timezone('UTC', requested_at), '%Y-%m-%dT%H:%M:%S.%gZ')"
_TRIM = f"'^{_JS_SPACE_SQL}+|{_JS_SPACE_SQL}+$'"

NORMALIZED_ITEMS_SQL = f"""
WITH r AS (
  SELECT *, regexp_replace(quantity, {_TRIM}, '', 'g') AS qt, regexp_replace(price_per_item, {_TRIM}, '', 'g') AS pt
  FROM label_requests WHERE item_id IS NOT NULL AND item_id <> ''
), n AS (
  SELECT *, {_js_number_sql('qt')} AS qn, {_js_number_sql('pt')} AS pn FROM r
)
SELECT request_id, item_id,
       CASE WHEN item_name IS NULL OR item_name = '' THEN 'Item ' || item_id ELSE item_name END AS item_name,
       CASE WHEN qn IS NULL OR qn = 0 THEN 1.0::DOUBLE ELSE qn END AS quantity,
       coalesce(pn, 0.0)::DOUBLE AS price_per_item,
       CASE WHEN dispatch_time IS NULL OR dispatch_time = '' THEN {_ISO_SQL} ELSE dispatch_time END AS dispatch_time,
       CASE WHEN dispatch_place IS NULL OR dispatch_place = '' THEN 'Unknown Location' ELSE dispatch_place END AS dispatch_place,
       {_ISO_SQL} AS created_at
FROM n
"""

_PREIMAGE_SQL = (
    "'{\"itemId\":' || " + _json_string_sql("item_id") + " || ',\"itemName\":' || " + _json_string_sql("item_name")
    + " || ',\"quantity\":' || " + _json_number_sql("quantity") + " || ',\"pricePerItem\":' || "
    + _json_number_sql("price_per_item") + " || ',\"dispatchTime\":' || " + _json_string_sql("dispatch_time")
    + " || ',\"dispatchPlace\":' || " + _json_string_sql("dispatch_place") + " || '}'"
)

FINGERPRINTED_ITEMS_SQL = f"SELECT *, sha256({_PREIMAGE_SQL}) AS item_hash FROM ({NORMALIZED_ITEMS_SQL})"

NORMALIZE_ITEMS_SQL = f"""
SELECT request_id, item_id, item_name, quantity, price_per_item, dispatch_time, dispatch_place FROM ({NORMALIZED_ITEMS_SQL})
"""
FINGERPRINT_CATALOG_SQL = f"SELECT request_id, item_id, item_hash FROM ({FINGERPRINTED_ITEMS_SQL})"
CATALOG_LABEL_PAYLOADS_SQL = f"""
SELECT request_id, item_id,
       '{{"itemId":' || {_json_string_sql('item_id')} || ',"itemHash":"' || item_hash || '","itemName":' || {_json_string_sql('item_name')}
       || ',"quantity":' || {_json_number_sql('quantity')} || ',"pricePerItem":' || {_json_number_sql('price_per_item')}
       || ',"dispatchTime":' || {_json_string_sql('dispatch_time')} || ',"dispatchPlace":' || {_json_string_sql('dispatch_place')}
       || ',"createdAt":"' || created_at || '"}}' AS payload,
       'qr_' || item_id || '.png' AS file_name
FROM ({FINGERPRINTED_ITEMS_SQL})
"""
ITEM_VALUATION_SQL = f"""
SELECT request_id, item_id, quantity, price_per_item, {_money_sql('price_per_item')} AS price_text,
       {_money_sql('quantity * price_per_item')} AS total_text,
       strftime(timezone('UTC', CASE
         WHEN regexp_full_match(dispatch_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(dispatch_time || ' 00:00Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(dispatch_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]([01]\\d|2[0-3]):\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?')
         THEN TRY_CAST(dispatch_time || 'Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(dispatch_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]([01]\\d|2[0-3]):\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}:?\\d{{2}})')
         THEN TRY_CAST(dispatch_time AS TIMESTAMPTZ) END),
                '%-m/%-d/%Y, %-I:%M:%S %p') AS dispatch_text,
       dispatch_place
FROM ({NORMALIZED_ITEMS_SQL})
"""
LABEL_SINGLE_ITEMS_SQL = f"""
SELECT p.request_id, p.item_id, f.item_hash, p.file_name, p.payload, {_money_sql('f.quantity * f.price_per_item')} AS total_text
FROM ({CATALOG_LABEL_PAYLOADS_SQL}) p JOIN ({FINGERPRINTED_ITEMS_SQL}) f ON f.request_id = p.request_id
"""

CATALOG_FINGERPRINT_AUDIT_SQL = f"""
WITH c AS (
  SELECT item_id, created_at, item_hash AS stored_hash, metadata.item_name AS item_name, metadata.quantity AS quantity,
         metadata.price_per_item AS price_per_item, metadata.dispatch_time AS dispatch_time,
         metadata.dispatch_place AS dispatch_place
  FROM catalog_items
), h AS (SELECT *, sha256({_PREIMAGE_SQL}) AS computed_hash FROM c)
SELECT item_id, created_at, stored_hash, computed_hash,
       CASE WHEN stored_hash IS NULL THEN 'missing' WHEN lower(stored_hash) = computed_hash THEN 'ok' ELSE 'stale' END AS verdict
FROM h
"""
