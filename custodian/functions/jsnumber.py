"""Reading text the way JavaScript's ``Number(text)`` does."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space and line terminators that Number() strips from both ends.
JS_SPACE = "\\t\\n\\u000b\\f\\r \\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^[+-]?Infinity$"
_RADIX = {"x": (16, "[0-9a-fA-F]"), "o": (8, "[0-7]"), "b": (2, "[01]")}


def _radix_value(digits: Column, base: int) -> Column:
    chars = F.split(digits, "")
    return F.aggregate(
        chars,
        F.lit(0.0).cast("double"),
        lambda acc, ch: acc * F.lit(float(base)) + F.conv(ch, base, 10).cast("double"),
    )


def js_number(text: Column) -> Column:
    """The double ``Number(text)`` gives, or null where it gives NaN.

    Accepted, after trimming JavaScript white space: the empty string (0),
    decimal and exponent literals with an optional sign, ``Infinity`` with an
    optional sign, and unsigned ``0x``/``0o``/``0b`` integers.  Anything else
    (``5d``, ``inf``, ``1,50``, ``$3``, ``NaN``) is not a number.
    """
    t = F.regexp_replace(text, f"^[{JS_SPACE}]+|[{JS_SPACE}]+$", "")
    out = (
        F.when(t.isNull(), F.lit(None).cast("double"))
        .when(t == "", F.lit(0.0))
        .when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(t.rlike(_INFINITY), F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    for letter, (base, digit) in _RADIX.items():
        out = out.when(
            t.rlike(f"^0[{letter}{letter.upper()}]{digit}+$"), _radix_value(F.substr(t, F.lit(3)), base)
        )
    return out
