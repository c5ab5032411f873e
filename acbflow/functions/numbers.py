"""Number parsing and exact decimal arithmetic.

Spark keeps at most 38 digits in a decimal and silently gives up fraction
digits when a product or quotient would need more. The helpers here narrow the
operands first so that the exact product fits, and check per row that the
narrowing kept every digit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from acbflow.functions.text import clean

# A plain decimal: optional sign, digits with an optional fraction, no exponent,
# no thousands separators, no NaN or infinity.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
EPOCH_SECONDS = r"^[+-]?[0-9]+$"


def dec(p: int, s: int) -> DecimalType:
    return DecimalType(p, s)


def parse_decimal(c: Column | str, precision: int = 30, scale: int = 16) -> Column:
    """Text to decimal after trimming; NULL unless it is a plain decimal that fits."""
    t = clean(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(DecimalType(precision, scale)))


def is_plain_decimal(c: Column | str) -> Column:
    return F.coalesce(clean(c).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_grouped_decimal(c: Column | str, precision: int = 38, scale: int = 2) -> Column:
    """Text with thousands separators (``1,009.14``) to decimal."""
    return parse_decimal(F.regexp_replace(clean(c), ",", ""), precision, scale)


def _fits(c: Column, t: DecimalType) -> Column:
    return F.coalesce(c.try_cast(t) == c, F.lit(False))


_UNIT = Decimal("0.00000001")


def _split(c: Column, digits: int) -> tuple[Column, Column]:
    """The first 8 fraction digits as they are, and the next 8 moved 8 places up."""
    low = c.cast(DecimalType(37, 16)) % F.lit(_UNIT)
    return (c.cast(DecimalType(37, 16)) - low).cast(DecimalType(digits, 8)), (low * F.lit(10**8)).cast(DecimalType(8, 8))


def _long_product(a: Column, b: Column, scale: int) -> Column:
    """``round(a * b, scale)`` of factors with up to 16 places, ``b`` with up to 7 digits before the point.

    The factors are cut after 8 places, so that each partial product fits. All have the
    sign of the whole, hence cutting off what lies beyond the 16th place never hides a half.
    """
    (a1, a2), (b1, b2) = _split(a, 22), _split(b, 15)
    middle = a1 * b2 + a2 * b1
    tail = middle % F.lit(_UNIT)
    last = (tail * F.lit(10**8)).cast(DecimalType(8, 8)) + a2 * b2  # in units of the 16th place
    carried = F.round(last, 0) if scale == 16 else last - last % F.lit(Decimal(1))
    high = (middle - tail).cast(DecimalType(24, 8)) * F.lit(_UNIT) + carried.cast(DecimalType(2, 0)) * F.lit(Decimal("1E-16"))
    return F.round(d37(a1 * b1) + d37(high), scale)


def _whole_and_fraction_product(a: Column, b: Column, scale: int) -> Column:
    """``round(a * b, scale)`` to 16 places or more, of ``a`` with up to 20 places and ``b`` with up to 8."""
    fraction = a % F.lit(Decimal(1))
    whole = F.when(a < 0, F.ceil(a)).otherwise(F.floor(a)).cast(DecimalType(18, 0))
    product = F.round(fraction.cast(DecimalType(20, 20)) * b.cast(DecimalType(15, 8)), scale)
    return (whole * b.cast(DecimalType(15, 8))).cast(DecimalType(37, scale)) + product.cast(DecimalType(37, scale))


def _product_in_parts(a: Column, b: Column, scale: int) -> Column:
    parts, large, small = (_long_product, DecimalType(30, 16), DecimalType(23, 16)) if scale <= 16 else (_whole_and_fraction_product, DecimalType(38, 20), DecimalType(15, 8))
    out_t = DecimalType(38, scale)
    return (
        F.when(_fits(a, large) & _fits(b, small), parts(a, b, scale).cast(out_t))
        .when(_fits(b, large) & _fits(a, small), parts(b, a, scale).cast(out_t))
        .otherwise(F.round(a * b, scale).cast(out_t))
    )


def exact_product(
    a: Column,
    b: Column,
    scale: int,
    a_type: DecimalType = DecimalType(24, 12),
    b_type: DecimalType = DecimalType(13, 8),
    more: list[tuple[DecimalType, DecimalType]] | None = None,
) -> Column:
    """``round(a * b, scale)`` half away from zero.

    Each pair of narrow operand types holds at most 37 digits together, so a product
    of operands that fit one pair without losing a digit is exact. The pairs are
    tried in order. Operands that fit none are multiplied in parts, which is exact for
    14 digits before the point and 16 after it in one factor, and 7 and 16 in the other.
    Where more than 16 places are wanted, 18 and 20 digits and 7 and 8 are. Only beyond
    that is Spark's own product used, which keeps six fraction digits at least.
    """
    out_t = DecimalType(38, scale)
    expr = F.when(a.isNull() | b.isNull(), F.lit(None).cast(out_t))
    for ta, tb in [(a_type, b_type), *(more or [])]:
        narrow = F.round(a.try_cast(ta) * b.try_cast(tb), scale).cast(out_t)
        expr = expr.when(_fits(a, ta) & _fits(b, tb), narrow)
    # The factors are bound to names here: products of products would otherwise repeat them a hundred times over.
    rest = F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), lambda pair: _product_in_parts(pair["a"], pair["b"], scale))
    return expr.otherwise(F.get(rest, F.lit(0)))


def d37(c: Column | str, scale: int = 16) -> Column:
    """Narrow a sum to 37 digits so that adding or subtracting two of them stays exact.

    Spark keeps at most 38 digits: ``decimal(38,16) + decimal(38,16)`` gives up a
    fraction digit, while two 37-digit operands fit.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(DecimalType(37, scale))


def exact_quotient(n: Column, d: Column, scale: int) -> Column:
    """``round(n / d, scale)``; NULL when ``d`` is 0 or NULL.

    Spark leaves a quotient the digits that the operands' widths do not claim, so
    the dividend is narrowed to where ``scale`` places remain. A wider one keeps six.
    """
    divisor = d.cast(DecimalType(38, 16))
    narrow = F.try_divide(n.try_cast(DecimalType(38 - scale, 16)), divisor)
    wide = F.try_divide(n.cast(DecimalType(38, 16)), divisor)
    return F.coalesce(F.round(narrow, scale).cast(DecimalType(38, scale)), F.round(wide, scale).cast(DecimalType(38, scale)))
