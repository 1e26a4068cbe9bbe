"""Column-expression helpers shared by every operator.

All helpers return JVM-side ``Column`` expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DOUBLE = 1.7976931348623157e308


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a real number; false for null, NaN and +/-inf.

    One comparison: NaN sorts above infinity in Spark, so ``abs(x) < inf``
    is false for NaN and for both infinities.
    """
    return F.coalesce(F.abs(col(c).cast("double")) < F.lit(float("inf")), F.lit(False))


def finite(c) -> Column:
    """The value as a double when finite, otherwise null (NaN and inf count as missing)."""
    x = col(c).cast("double")
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def round_even(c, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals, the way NumPy and pandas do."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def clamp(c, lo, hi) -> Column:
    """Clamp into [lo, hi], keeping null as null (``least``/``greatest`` skip nulls)."""
    x = col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col(num), col(den))


def zero_if_null(c) -> Column:
    return F.coalesce(col(c), F.lit(0.0))


def pearson(x, y) -> Column:
    """Aggregate: Pearson r over rows where both are non-null; null when undefined.

    Built from Spark's co-moment aggregates (numerically stable, pairwise), since
    ``corr`` raises on a zero variance under ANSI mode.
    """
    sxy = F.regr_sxy(col(y), col(x))
    sxx = F.regr_sxx(col(y), col(x))
    syy = F.regr_syy(col(y), col(x))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), clamp(r, -1.0, 1.0))


def seeded_hash(seed: int, c) -> Column:
    """A 64-bit hash of ``c`` under ``seed``: a fixed function of both, not of partitioning."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), col(c))


def unit_hash(seed: int, c) -> Column:
    """``seeded_hash`` mapped to a double in [0, 1)."""
    bits = seeded_hash(seed, c).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def fixed0(c) -> Column:
    """A number as text with no decimals, rounded half to even (``%.0f`` after ``rint``)."""
    return F.format_string("%.0f", F.rint(col(c)))


def float_text(c) -> Column:
    """A double as Python prints it: shortest round-trip digits, plain notation.

    Integral values print without a fraction (``109600``); others as ``85.5``.
    Spark's own text form switches to ``1.2E7`` notation at 10^7, so exponent
    forms are expanded here. Non-finite values give null.
    """
    x = col(c).cast("double")
    s = x.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    neg = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mant, "-", ""), r"\.", "")
    digits = F.when(digits.endswith("0") & (F.length(digits) == 2), F.substring(digits, 1, 1)).otherwise(digits)
    int_part = F.rpad(digits, exp + 1, "0")
    frac = F.substring(digits, exp + 2, 1000)
    big = F.concat(neg, int_part, F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    small = F.concat(neg, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    rest = F.substring(digits, 2, 1000)
    tiny = F.concat(
        neg,
        F.substring(digits, 1, 1),
        F.when(F.length(rest) > 0, F.concat(F.lit("."), rest)).otherwise(F.lit("")),
        F.lit("e-"),
        F.lpad((-exp).cast("string"), 2, "0"),
    )
    expanded = F.when(exp >= 0, big).when(exp >= -4, small).otherwise(tiny)
    integral = (F.abs(x) < F.lit(9.0e18)) & (x == F.floor(x))
    return (
        F.when(~is_finite(x), F.lit(None).cast("string"))
        .when(integral, F.floor(x).cast("bigint").cast("string"))
        .when(s.contains("E"), expanded)
        .otherwise(s)
    )
