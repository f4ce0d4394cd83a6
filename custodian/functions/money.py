"""Money text as ``Number.prototype.toFixed(2)`` prints it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodian.functions.jsontext import js_number_text

#: From here on a double has at most 13 binary places, and its parts are worked out exactly.
_LARGE = 2**40


def _large_text(x: Column) -> Column:
    """Two-decimal text of values from ``_LARGE`` up to 1e21, in whole cents."""
    size = F.abs(x)
    high = F.floor(size / F.lit(float(_LARGE)))
    low = size - high * F.lit(float(_LARGE))
    whole = F.floor(low)
    cents = whole * 100 + F.floor((low - whole) * F.lit(100.0) + F.lit(0.5))
    total = high.cast("decimal(20,0)") * F.lit(_LARGE * 100).cast("decimal(15,0)") + cents
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), F.regexp_replace(total.cast("string"), "(..)$", ".$1"))


def money_text(x: Column) -> Column:
    """Two-decimal text of the exact binary value, halves away from zero.

    ``format_number`` rounds the exact binary value (so 1.005, stored just
    below 1.005, gives 1.00) but breaks exact ties to even.  Exact ties at the
    third decimal are the doubles with ``8x`` an odd integer (0.125, 0.375, ...);
    for those ``format_string`` rounds half up, away from zero (0.125 gives 0.13).
    Both print at most 17 digits, so large values are put together from their
    parts.  From 1e21 on, JavaScript prints the number as it is.
    """
    tie = F.pmod(x * F.lit(8.0), F.lit(2.0)) == F.lit(1.0)
    text = F.when(tie, F.format_string("%.2f", x)).otherwise(F.call_function("format_number", x, F.lit("0.00")))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x) | (F.abs(x) >= 1e21), js_number_text(x))
        .when(x == 0, F.lit("0.00"))
        .when(F.abs(x) >= _LARGE, _large_text(x))
        .otherwise(text)
    )
