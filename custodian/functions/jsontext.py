"""JSON text exactly as ``JSON.stringify`` writes it, built from Spark expressions.

Fingerprints hash the JSON text of a record, so every byte counts.  Spark's
``to_json`` differs from JavaScript in three ways that change hashes: it writes
``900.0`` for 900 and ``1.23456785E7`` for 12345678.5, drops null fields, and
upper-cases ``\\u`` escapes.  The expressions here reproduce the JavaScript text
instead, and stay inside the JVM (no Python per row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control characters that Spark's JSON writer escapes as \u00XX with upper-case hex digits.
_UPPER_HEX_CONTROLS = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def _quoted(text: Column) -> Column:
    """JSON string literal written by Spark's JSON writer (quotes included)."""
    doc = F.to_json(F.struct(text.alias("s")))
    return F.substr(doc, F.lit(6), F.length(doc) - 6)


def escaped_literal(text: Column) -> Column:
    r"""A JSON string literal exactly as JSON.stringify writes it (quotes included).

    Spark's JSON writer already uses the same short escapes (quote, backslash,
    \b, \f, \n, \r, \t) and writes everything else from U+0020 up literally;
    only the hex digits of its other control-character escapes are upper case.
    Those are lower-cased where they are real escapes, that is, preceded by an
    even number of backslashes.
    """
    return _lower_escapes(_quoted(text))


def _lower_escapes(doc: Column) -> Column:
    """JSON text with the hex digits of its control-character escapes in lower case."""
    for code in _UPPER_HEX_CONTROLS:
        upper, lower = "%04X" % code, "%04x" % code
        doc = F.regexp_replace(doc, r"(?<!\\)((?:\\\\)*)\\u" + upper, "$1\\\\u" + lower)
    return doc


def with_json_text(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``name``, the compact JSON text of a struct of strings, whole numbers and such structs.

    The struct is written in one go, and only texts with an upper-case escape are mended.
    """
    doc = F.col(name)
    written = df.withColumn(name, F.to_json(value, {"ignoreNullFields": "false"}))
    return written.withColumn(name, F.when(doc.rlike(r"\\u00[01][0-9A-F]"), _lower_escapes(doc)).otherwise(doc))


def js_string(text: Column) -> Column:
    """A JSON string literal, or ``null`` for a null value."""
    return F.when(text.isNull(), F.lit("null")).otherwise(escaped_literal(text))


def _decimal_text(x: Column) -> tuple[Column, Column]:
    """Plain text of ``x`` rounded to 6 decimals, and whether it reads back as ``x``.

    When it does, it is the shortest round-trip text: any shorter text would
    also have at most 6 decimals and would round to the same digits.
    """
    plain = x.try_cast("decimal(21,6)").cast("string")
    stripped = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), "\\.$", "")
    return stripped, F.coalesce(stripped.cast("double") == x, F.lit(False))


def _strip_fraction_zeros(text: Column) -> Column:
    """``900.500`` to ``900.5`` and ``900.000`` to ``900``."""
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def _shortest(x: Column) -> Column:
    """The fewest digits that read back as ``x``, such as ``1.5e-07``.

    Java's own text of a double can have more digits than it needs.  Rounding it
    again may go the wrong way at a half, so each text is also tried cut by a digit.
    From 1e17 on, where two texts of this length read back as ``x``, it can be the
    one that lies a little further from it.
    """
    formats = F.array(*(F.lit(f"%.{places}e") for places in range(17)))
    texts = F.transform(formats, lambda pattern: F.call_function("format_string", pattern, x))
    tried = F.flatten(F.transform(texts, lambda text: F.array(F.regexp_replace(text, r"\.?[0-9]e", "e"), text)))
    return F.get(F.filter(tried, lambda text: text.try_cast("double") == x), 0)


def js_number_text(x: Column) -> Column:
    """``String(x)`` for a double: shortest round-trip digits in JavaScript's layout.

    Values with at most 6 decimals below 1e15 (prices, quantities) take an
    exact decimal path.  Others are printed with more and more digits until the
    text reads back as the same double, and laid out as ECMAScript
    Number::toString does: plain digits from 1e-6 up to 1e21, exponent form
    (``1e+21``, ``1.5e-7``) beyond.  NaN and the infinities give ``NaN``,
    ``Infinity`` and ``-Infinity``.
    """
    short, exact = _decimal_text(x)
    size = F.abs(x)
    digits = _shortest(x)
    exponent_form = F.regexp_replace(digits, "e([+-])0+", "e$1")
    plain_big = _strip_fraction_zeros(digits.try_cast("decimal(38,17)").cast("string"))
    plain_small = _strip_fraction_zeros(digits.try_cast("decimal(38,24)").cast("string"))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(x == 0, F.lit("0"))
        .when(exact, short)
        .when((size >= 1e21) | (size < 1e-6), exponent_form)
        .when(size >= 1, plain_big)
        .otherwise(plain_small)
    )


def js_number(x: Column) -> Column:
    """A JSON number as JSON.stringify writes it; NaN, infinities and null give ``null``."""
    finite = ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(x.isNotNull() & finite, js_number_text(x)).otherwise(F.lit("null"))


def json_object(fields: Sequence[tuple[str, Column]]) -> Column:
    """Compact JSON object text from ``(key, json_value_text)`` pairs, keys in order."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, value) in enumerate(fields):
        parts.append(F.lit(("," if i else "") + '"' + key + '":'))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def indented_json_object(fields: Sequence[tuple[str, Column]], indent: int = 2) -> Column:
    """JSON object text as ``JSON.stringify(value, null, indent)`` lays out a flat object."""
    pad = " " * indent
    parts: list[Column] = [F.lit("{\n")]
    for i, (key, value) in enumerate(fields):
        parts.append(F.lit((",\n" if i else "") + pad + '"' + key + '": '))
        parts.append(value)
    parts.append(F.lit("\n}"))
    return F.concat(*parts)
