"""Name and place normalisation as native column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal forms and generic words that do not tell employers apart.
LEGAL_FORMS = (
    "CO", "COMPANY", "CORP", "CORPORATION", "DBA", "DOING BUSINESS AS", "GROUP", "HOLDINGS", "INC", "INCORPORATED",
    "L.L.C", "L.L.P", "LLC", "LLP", "LP", "LTD", "NA", "NORTH AMERICA", "P.C", "PC", "PLLC",
)
_UNITED_STATES = r"U\.?S\.?A?"


def legal_form_pattern() -> str:
    """Any legal form, or the United States in any spelling, as a whole word with an optional dot behind it."""
    words = [re.escape(w) for w in sorted(LEGAL_FORMS, key=len, reverse=True)]
    return rf"(?U)(?<!\w)(?:{'|'.join([_UNITED_STATES, *words])})(?!\w)\.?"


# State spellings that the place crosswalk knows under another key.
STATE_ALIASES: tuple[tuple[str, str], ...] = (
    ("DISTRICT OF COLUMBIA", "DC"),
    ("WASH", "WA"),
)

_NOT_ALNUM_OR_SPACE = r"(?U)[^A-Z0-9\s]"
_SPACE_RUN = r"(?U)\s+"


def _squash(c: Column) -> Column:
    """Punctuation and any other character outside A-Z, 0-9 to a space, collapse, trim."""
    c = F.regexp_replace(c, _NOT_ALNUM_OR_SPACE, " ")
    c = F.regexp_replace(c, _SPACE_RUN, " ")
    return F.trim(c)


def normalize_employer(name: Column | str) -> Column:
    """Employer key used for grouping, alias lookup and joins.

    Null or empty gives ''. Upper-cases, spells out '&', removes legal-form
    words, turns every other character outside A-Z/0-9 into a space and
    collapses white space. The result is idempotent.
    """
    c = F.col(name) if isinstance(name, str) else name
    s = F.upper(c)
    s = F.replace(s, F.lit("&"), F.lit(" AND "))
    s = F.regexp_replace(s, legal_form_pattern(), " ")
    return F.coalesce(_squash(s), F.lit(""))


def normalize_city(city: Column | str) -> Column:
    """City key of the metro crosswalk: upper case, punctuation to space, collapsed."""
    c = F.col(city) if isinstance(city, str) else city
    return F.coalesce(_squash(F.upper(c)), F.lit(""))


def normalize_state(state: Column | str) -> Column:
    """State key: normalised like a city, then a few long forms mapped to codes."""
    s = normalize_city(state)
    out = s
    for long_form, code in reversed(STATE_ALIASES):
        out = F.when(s == F.lit(long_form), F.lit(code)).otherwise(out)
    return out


def strip_ws(c: Column) -> Column:
    """Trim every kind of white space (Spark's trim only removes blanks)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
