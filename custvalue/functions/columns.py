"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SECONDS_PER_DAY = 86400

# Money is summed as an exact decimal so that totals do not depend on row order.
MONEY = DecimalType(38, 6)

# The characters that Unicode calls white space (tabs, no-break spaces, ...).
_WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Anything that is not a lower-case ASCII letter or digit, one code point at a time.
_NOT_IDENTIFIER = r"[^a-z0-9]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: str | Column) -> Column:
    """Identifier-safe text: trim Unicode white space, lower-case, and turn every code
    point outside ``[a-z0-9]`` into ``_``. Runs are not collapsed; NULL stays NULL."""
    # Trimming a set of characters is slow, and few texts end in white space other than blanks.
    blanks_off = F.trim(col_of(c))
    last = F.substring(blanks_off, -1, 1)
    clean = (blanks_off >= "!") & (blanks_off < "\x7f") & (last >= "!") & (last < "\x7f")
    trimmed = F.when(clean, blanks_off).otherwise(F.trim(col_of(c), F.lit(_WHITE_SPACE)))
    return F.regexp_replace(F.lower(trimmed), _NOT_IDENTIFIER, "_")


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero.

    Spark's ``round`` on a double rounds the shortest decimal form of the value
    half-up, so ``1.005`` becomes ``1.01``; on a decimal it is exact HALF_UP. Both are
    the business rule, so this is a thin, named wrapper that also returns a double.
    """
    return F.round(col_of(c), places).cast("double")


def round_double(c: str | Column, places: int) -> Column:
    """``round_half_away`` for a double, without writing most values as decimal text.

    Only near a half does the decimal form decide; other values go to the nearest step.
    Very large values, infinity and NaN take the long way, too."""
    c = col_of(c)
    steps = c * float(10 ** places)
    near = F.floor(steps + 0.5)
    plain = (F.abs(steps) < 1e9) & (F.abs(steps - near) < 0.499999)
    return F.when(plain, near / float(10 ** places)).otherwise(round_half_away(c, places))


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole elapsed 86,400-second days between two epoch-second values, truncated
    toward zero (23:00 to 01:00 the next day is 0 days)."""
    diff = col_of(later).cast("long") - col_of(earlier).cast("long")
    return F.when(diff.isNull(), F.lit(None).cast("long")).otherwise(
        (diff - (diff % SECONDS_PER_DAY)) / SECONDS_PER_DAY
    ).cast("long")


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """Reproducible uniform number in [0, 1) for a key: the first 8 hex digits of
    ``md5('<seed>:<key>')`` read as an unsigned integer, divided by 2^32.

    It depends only on the key, never on partitioning or row order, so splits are
    stable across cluster sizes and retries.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)




def is_usable_target(c: str | Column) -> Column:
    """True when a target value can label a training row: not NULL, NaN or 0."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (c != 0)


def gaussian_kld(m1: str | Column, s1: str | Column, m0: str | Column, s0: str | Column,
                 spread_as_variance: bool = False) -> Column:
    """KL divergence of N(m1, s1) from N(m0, s0).

    By default the spreads are standard deviations:
    ``ln(s0/s1) + (s1^2 + (m1-m0)^2) / (2 s0^2) - 1/2``. With
    ``spread_as_variance=True`` they are variances:
    ``(ln(s0/s1) + (s1 + (m1-m0)^2) / s0 - 1) / 2``. NULL when a spread is 0 or NULL.
    """
    m1, s1, m0, s0 = (col_of(x).cast("double") for x in (m1, s1, m0, s0))
    usable = s0.isNotNull() & s1.isNotNull() & (s0 != 0) & (s1 != 0)
    d2 = (m1 - m0) * (m1 - m0)
    if spread_as_variance:
        value = (F.log(s0 / s1) + (s1 + d2) / s0 - 1.0) / 2.0
    else:
        value = F.log(s0 / s1) + (s1 * s1 + d2) / (2.0 * s0 * s0) - 0.5
    return F.when(usable, value)


def utc_text(ts: str | Column, fmt: str, session_time_zone: str) -> Column:
    """Format a timestamp as UTC wall-clock text whatever the session time zone."""
    local = col_of(ts).cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), local)
    return F.date_format(utc, fmt)
