"""Lenient parsers for the text cells of landed files.

Every parser returns null instead of failing, so they are safe under ANSI mode
and never need a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorscope.functions.text import strip_ws

# Pay units (trimmed, upper-cased) and the factor that turns a wage into a yearly wage.
PAY_UNIT_FACTORS: tuple[tuple[tuple[str, ...], float], ...] = (
    (("YEAR", "YR", "ANNUAL", "ANN", "Y"), 1.0),
    (("HOUR", "HR", "HOURLY", "H"), 2080.0),
    (("WEEK", "WK", "WEEKLY", "W"), 52.0),
    (("BI-WEEKLY", "BI", "BIWEEKLY", "BW"), 26.0),
    (("MONTH", "MO", "MONTHLY", "M"), 12.0),
)

_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(text: Column | str) -> Column:
    """A number written as sign, digits and optional decimals, nothing else; else null."""
    t = _col(text)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def pay_unit_factor(unit: Column | str) -> Column:
    """Factor to a yearly amount for a pay unit; null for blank or unknown units."""
    # A look-up names the unit once, so its text is cleaned once per row and not once per factor.
    factors = F.create_map(*[F.lit(v) for names, factor in PAY_UNIT_FACTORS for name in names for v in (name, factor)])
    return F.try_element_at(factors, F.upper(strip_ws(_col(unit))))


def annualize_wage(wage: Column | str, unit: Column | str) -> Column:
    """Yearly wage from a wage text and its pay unit.

    A null unit keeps the wage as it is; a blank or unknown unit gives null.
    """
    w = plain_number(wage)
    u = _col(unit)
    return F.when(u.isNull(), w).otherwise(w * pay_unit_factor(u))


def wage_level_digit(level: Column | str) -> Column:
    """Level digit from texts such as 'II', 'Level III' or '4'.

    The first case-sensitive run of 1-4, I and V is taken and Roman numerals are
    replaced longest first. Upper-case 'LEVEL II' gives 'V' (the V of LEVEL).
    """
    run = F.nullif(F.regexp_extract(_col(level), r"[1-4IV]+", 0), F.lit(""))
    for roman, digit in (("IV", "4"), ("III", "3"), ("II", "2"), ("I", "1")):
        run = F.replace(run, F.lit(roman), F.lit(digit))
    return run


def parse_count(text: Column | str) -> Column:
    """Whole count from text with thousands commas; blank or unreadable gives null."""
    t = strip_ws(F.regexp_replace(_col(text), ",", ""))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def parse_suppressed(text: Column | str) -> Column:
    """Number from a statistics cell; suppressed ('*'), top-coded ('#') or blank gives null."""
    t = strip_ws(F.regexp_replace(_col(text), r"[,*]", ""))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), t.try_cast("double"))


def first_year(text: Column | str) -> Column:
    """First four consecutive digits as an int ('FY2023' gives 2023)."""
    return F.nullif(F.regexp_extract(_col(text), r"([0-9]{4})", 1), F.lit("")).try_cast("int")


def first_integer(text: Column | str) -> Column:
    """First run of digits once commas are dropped ('approx. 1,250' gives 1250)."""
    t = F.regexp_replace(_col(text), ",", "")
    return F.nullif(F.regexp_extract(t, r"([0-9]+)", 1), F.lit("")).try_cast("bigint")


def parse_decision_timestamp(text: Column | str) -> Column:
    """Decision date as timestamp_ntz.

    Accepted: YYYY-MM-DD, YYYY-MM-DD HH:MM:SS (optionally with fractional
    seconds) and M/D/YYYY with one- or two-digit month and day. Anything else,
    including two-digit years, gives null.
    """
    t = _col(text)
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?))?\z"
    us = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

    def part(pattern: str, idx: int, kind: str = "int") -> Column:
        return F.regexp_extract(t, pattern, idx).try_cast(kind)

    iso_hit = t.rlike(iso)
    has_time = F.regexp_extract(t, iso, 4) != F.lit("")
    iso_ts = F.try_make_timestamp_ntz(
        part(iso, 1),
        part(iso, 2),
        part(iso, 3),
        F.when(has_time, part(iso, 4)).otherwise(F.lit(0)),
        F.when(has_time, part(iso, 5)).otherwise(F.lit(0)),
        F.when(has_time, part(iso, 6, "decimal(16,6)")).otherwise(F.lit(0).cast("decimal(16,6)")),
    )
    us_ts = F.try_make_timestamp_ntz(
        part(us, 3), part(us, 1), part(us, 2), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")
    )
    return F.when(iso_hit, iso_ts).when(t.rlike(us), us_ts)


def _two_digit_year(yy: Column) -> Column:
    """Century rule of the C library: 69-99 are 19xx, 00-68 are 20xx."""
    return F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)


_MONTHS = ("JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY", "AUGUST",
           "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER")


def _month_number(name: Column, abbreviated: bool) -> Column:
    n = F.upper(name)
    out = F.lit(None).cast("int")
    for i, month in reversed(list(enumerate(_MONTHS, start=1))):
        key = month[:3] if abbreviated else month
        out = F.when(n == F.lit(key), F.lit(i)).otherwise(out)
    return out


def parse_date_any(text: Column | str) -> Column:
    """Date from the first matching layout of a notice page, else null.

    Layouts in order: YYYY-MM-DD, M/D/YYYY, M/D/YY (69-99 are 19xx),
    'March 4, 2025', 'Mar 4, 2025'. Surrounding white space is ignored.
    """
    t = strip_ws(_col(text))
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
    us4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    us2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
    named = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx).try_cast("int")

    def mk(y: Column, m: Column, d: Column) -> Column:
        ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
        return ts.cast("date")

    iso_d = F.when(t.rlike(iso), mk(part(iso, 1), part(iso, 2), part(iso, 3)))
    us4_d = F.when(t.rlike(us4), mk(part(us4, 3), part(us4, 1), part(us4, 2)))
    us2_d = F.when(t.rlike(us2), mk(_two_digit_year(part(us2, 3)), part(us2, 1), part(us2, 2)))
    month_word = F.regexp_extract(t, named, 1)
    full_d = F.when(t.rlike(named), mk(part(named, 3), _month_number(month_word, False), part(named, 2)))
    abbr_d = F.when(t.rlike(named), mk(part(named, 3), _month_number(month_word, True), part(named, 2)))
    return F.coalesce(iso_d, us4_d, us2_d, full_d, abbr_d)


def approval_rate(approved: Column, denied: Column) -> Column:
    """approved / (approved + denied) when that sum is positive, else null."""
    total = approved + denied
    return F.when(total > 0, approved.cast("double") / total.cast("double"))


def zero_if_missing(x: Column) -> Column:
    """Null or NaN as 0.0, the guard on every scoring input."""
    d = x.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def regime_label(fiscal_year: Column, post_regime_fy: int) -> Column:
    """'FY2025+' from the first year of the wage-weighted lottery on, else 'pre-FY2025'."""
    return F.when(fiscal_year >= F.lit(post_regime_fy), F.lit(f"FY{post_regime_fy}+")).otherwise(
        F.lit(f"pre-FY{post_regime_fy}")
    )
