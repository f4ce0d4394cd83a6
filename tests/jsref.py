"""Plain-Python statements of JavaScript number and JSON text rules, for tests."""

from decimal import ROUND_HALF_UP, Decimal


def js_number_text(x: float) -> str:
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "0"
    sign = "-" if x < 0 else ""
    t = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    stripped = len("".join(map(str, t.digits))) - len(digits)
    k = len(digits)
    n = len(t.digits) + t.exponent
    _ = stripped
    if k <= n <= 21:
        body = digits + "0" * (n - k)
    elif 0 < n <= 21:
        body = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        body = "0." + "0" * (-n) + digits
    else:
        e = n - 1
        es = ("+" if e >= 0 else "-") + str(abs(e))
        body = (digits if k == 1 else digits[0] + "." + digits[1:]) + "e" + es
    return sign + body


def to_fixed2(x: float) -> str:
    if x == 0:
        return "0.00"
    d = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    s = format(d, "f")
    if x < 0 and not s.startswith("-"):
        s = "-" + s
    return s
