"""Lenient number parsing and the two rounding rules of the warehouse.

All helpers build JVM-side Column expressions, so they stay inside
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric leaf: optional sign, digits with an optional point and fraction
# (or a point and digits), optional exponent; surrounding white space allowed.
# NaN, inf, 1d, thousands separators and empty text do not match.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Holds every BIGINT; digits beyond the scale only occur in fractional volumes, which are told from their text.
_VOLUME_DECIMAL = "decimal(38,10)"

# Means are exact decimals below this magnitude and plain double means from it on.
EXACT_MEAN_LIMIT = 1e19


def is_numeric(text: Column) -> Column:
    """True when the text is a plain decimal or scientific number, NULL for NULL."""
    return text.rlike(NUMERIC_PATTERN)


def lenient_double(text: Column) -> Column:
    """The value of numeric text as a double; NULL for anything else."""
    return F.when(is_numeric(text), F.trim(text).try_cast("double"))


def is_fractional(text: Column) -> Column:
    """True when numeric text states a value with a non-zero fraction, however small; False otherwise.

    Decided on the digits themselves: the value has as many decimals as its
    fraction is long, less its exponent and its trailing zeros.  So 1200.0 and
    12e3 are whole, 12.00000000001 and 5e-1 are not.
    """
    mantissa = F.regexp_replace(text, r"[eE].*$", "")
    digits = F.regexp_replace(mantissa, "[^0-9]", "")
    significant = F.regexp_replace(digits, "0+$", "")
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("double"), F.lit(0.0))
    decimals = F.length(F.regexp_extract(mantissa, r"\.(\d*)", 1)) - exponent
    fraction = (significant != "") & (decimals > F.length(digits) - F.length(significant))
    plain = text.isNull() | text.rlike(r"^\s*[+-]?\d+\s*$")
    return F.when(plain | ~is_numeric(text), F.lit(False)).otherwise(fraction)


def lenient_volume(text: Column) -> Column:
    """Whole-number value of numeric volume text as BIGINT; NULL when not numeric or beyond BIGINT.

    Fractional volumes are caught separately (they stop a refresh), so here
    they simply yield NULL.
    """
    value = F.when(is_numeric(text), F.trim(text).try_cast(_VOLUME_DECIMAL))
    return F.when(~is_fractional(text), value.try_cast("bigint"))


def round2(x: Column) -> Column:
    """Round a double to 2 places the way the warehouse stores measures.

    x * 100 is computed in binary double arithmetic, rounded to the nearest
    integer with ties to even, then divided by 100.  Adding 0.0 turns -0.0
    into 0.0.
    """
    return F.rint(x * 100.0) / 100.0 + 0.0


def exact_mean(x: Column, places: int, input_scale: int, over=None) -> Column:
    """Aggregate: exact decimal mean of the non-NULL values, rounded half away from zero.

    Inputs carry at most ``input_scale`` decimals (4 for prices, 2 for derived
    measures), so the cast to decimal is lossless and the sum is exact.  With
    ``over`` (a window) it is computed per window partition instead.  The
    rounded mean is computed with integer arithmetic,
    sign(s) * floor((2*|s|*10^p + n) / (2*n)), so a mean that lands exactly
    on a tie is never decided by floating-point noise.  NULL when no value.
    A group with a value of :data:`EXACT_MEAN_LIMIT` or more has its double
    mean instead, as such values carry no decimals to be exact about.
    """
    s, n, huge, plain = _mean_parts(x, input_scale)
    if over is not None:
        s, n, huge, plain = (c.over(over) for c in (s, n, huge, plain))
    return _rounded_mean(s, n, huge, plain, places, input_scale)


def _mean_parts(x: Column, input_scale: int) -> tuple[Column, Column, Column, Column]:
    small = F.abs(x) < EXACT_MEAN_LIMIT
    s = F.sum(F.when(small, x).cast(f"decimal({19 + input_scale},{input_scale})"))
    return s, F.count(x), F.count(F.when(~small, 1)), F.avg(x)


def _rounded_mean(s: Column, n: Column, huge: Column, plain: Column, places: int, input_scale: int) -> Column:
    dec = f"decimal(38,{input_scale})"
    s = s.cast(dec)
    numerator = (F.abs(s) * F.lit(2 * 10 ** places).cast("decimal(10,0)") + n).cast(dec)
    denominator = (n * 2).cast("decimal(20,0)")
    quotient = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    value = (F.signum(s) * quotient.cast("double")) / float(10 ** places) + 0.0
    return F.when(huge > 0, plain).when(n > 0, value)


def mean_parts(x: Column, input_scale: int) -> Column:
    """Aggregate: a small summary of a group's values, from which :func:`merged_mean` gets the mean of many groups."""
    s, n, huge, plain = _mean_parts(x, input_scale)
    return F.struct(s.alias("sum"), n.alias("n"), huge.alias("huge"), (plain * n).alias("plain"))


def merged_mean(parts: Column, places: int, input_scale: int) -> Column:
    """Aggregate: the :func:`exact_mean` of all values behind the summaries ``parts``."""
    n = F.sum(parts["n"])
    return _rounded_mean(F.sum(parts["sum"]), n, F.sum(parts["huge"]), F.try_divide(F.sum(parts["plain"]), n), places, input_scale)
