"""Column functions that standardise customer contact fields for a mailing list.

Postal split, state and country codes, title case, blanks, fill-ins, phone
formatting and the spreadsheet-safe text wrapper. Every function is a native
Spark expression (regular expressions, maps and higher-order array functions),
so none needs a Python worker.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 US states and their two-letter postal codes, alphabetical by name.
US_STATE_CODES: dict[str, str] = {
    "Alabama": "AL",
    "Alaska": "AK",
    "Arizona": "AZ",
    "Arkansas": "AR",
    "California": "CA",
    "Colorado": "CO",
    "Connecticut": "CT",
    "Delaware": "DE",
    "Florida": "FL",
    "Georgia": "GA",
    "Hawaii": "HI",
    "Idaho": "ID",
    "Illinois": "IL",
    "Indiana": "IN",
    "Iowa": "IA",
    "Kansas": "KS",
    "Kentucky": "KY",
    "Louisiana": "LA",
    "Maine": "ME",
    "Maryland": "MD",
    "Massachusetts": "MA",
    "Michigan": "MI",
    "Minnesota": "MN",
    "Mississippi": "MS",
    "Missouri": "MO",
    "Montana": "MT",
    "Nebraska": "NE",
    "Nevada": "NV",
    "New Hampshire": "NH",
    "New Jersey": "NJ",
    "New Mexico": "NM",
    "New York": "NY",
    "North Carolina": "NC",
    "North Dakota": "ND",
    "Ohio": "OH",
    "Oklahoma": "OK",
    "Oregon": "OR",
    "Pennsylvania": "PA",
    "Rhode Island": "RI",
    "South Carolina": "SC",
    "South Dakota": "SD",
    "Tennessee": "TN",
    "Texas": "TX",
    "Utah": "UT",
    "Vermont": "VT",
    "Virginia": "VA",
    "Washington": "WA",
    "West Virginia": "WV",
    "Wisconsin": "WI",
    "Wyoming": "WY",
}

# Country names and their three-letter codes.
COUNTRY_CODES: dict[str, str] = {
    "United States": "USA",
    "Canada": "CAN",
    "Bahamas": "BHS",
}

NOT_AVAILABLE = "Not Available"
PHONE_NOT_AVAILABLE = "NotAvailable"

# White space as Python's str.strip() sees it (ASCII controls, separators, no-break spaces).
_SPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
# Unicode white space, for profiling blank-looking values.
UNICODE_SPACE_CLASS = "[\\p{IsWhite_Space}\\x1C-\\x1F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip_code(c: Column | str) -> Column:
    """Five-digit part of a postal code: the text before the first '-'; null when empty."""
    return F.nullif(F.substring_index(_col(c), "-", 1), F.lit(""))


def zip4(c: Column | str) -> Column:
    """Plus-four part: the text between the first and second '-'; null without a '-'."""
    return F.get(F.split(_col(c), "-", 3), 1)


def map_values(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace values found in ``mapping`` (exact, case-sensitive); others pass through."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    col = _col(c)
    return F.coalesce(F.try_element_at(lookup, col), col)


def state_code(c: Column | str) -> Column:
    """A full US state name becomes its postal code; other values, nulls included, are unchanged."""
    return map_values(c, US_STATE_CODES)


def country_code(c: Column | str) -> Column:
    """United States, Canada and Bahamas become USA, CAN and BHS; other values are unchanged."""
    return map_values(c, COUNTRY_CODES)


def blank_to_null(c: Column | str) -> Column:
    """Exactly '' becomes null; white space stays."""
    return F.nullif(_col(c), F.lit(""))


def infer_country(country: Column | str, state: Column | str) -> Column:
    """A null country becomes USA when the state is one of the 50 state codes."""
    ctry, st = _col(country), _col(state)
    return F.when(ctry.isNull() & st.isin(list(US_STATE_CODES.values())), F.lit("USA")).otherwise(ctry)


def title_case(c: Column | str) -> Column:
    """Title-case each maximal run of letters: O'BRIEN AUTO-CARE gives O'Brien Auto-Care.

    Other characters are kept as they are (JOE'S 3RD ST gives Joe'S 3Rd St); null
    stays null and '' stays ''.
    """
    tokens = F.regexp_extract_all(_col(c), F.lit("(\\p{L}+|\\P{L}+)"), 1)
    cased = F.transform(
        tokens,
        lambda t: F.when(t.rlike("^\\p{L}"), F.initcap(t)).otherwise(t),
    )
    return F.array_join(cased, "")


def fill_missing(c: Column | str, text: str = NOT_AVAILABLE) -> Column:
    """Null becomes ``text``; other values are rendered as text."""
    return F.coalesce(_col(c).cast("string"), F.lit(text))


def scrub_phone(c: Column | str) -> Column:
    """Strip outer white space, then keep only ASCII letters, digits, '.' and newline."""
    stripped = F.regexp_replace(_col(c), f"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")
    return F.regexp_replace(stripped, "[^a-zA-Z0-9\\n.]", "")


def format_phone(c: Column | str) -> Column:
    """Hyphenate a phone number.

    Null or '' gives ``NotAvailable``, as does a value reading NotAvailable once
    scrubbed. Otherwise the ASCII digits are kept; fewer than ten give
    ``Not Available``; else all digits but the last lose their leading zeros, are
    grouped in threes from the right with '-', and the last digit is appended:
    (920) 555-0123 gives 920-555-0123 and 920-555-0123 x45 gives 92-055-501-2345.
    """
    col = _col(c)
    digits = F.regexp_replace(col, "[^0-9]", "")
    head = F.regexp_replace(F.substring(digits, 1, F.length(digits) - 1), "^0+(?=[0-9])", "")
    grouped = F.regexp_replace(head, "([0-9])(?=([0-9]{3})+$)", "$1-")
    last = F.substring(digits, -1, 1)
    return (
        F.when(col.isNull() | (col == ""), F.lit(PHONE_NOT_AVAILABLE))
        .when(scrub_phone(col) == PHONE_NOT_AVAILABLE, F.lit(PHONE_NOT_AVAILABLE))
        .when(F.length(digits) < 10, F.lit(NOT_AVAILABLE))
        .otherwise(F.concat(grouped, last))
    )


def spreadsheet_text(c: Column | str) -> Column:
    """Wrap a value as ="value" so spreadsheets keep leading zeros; inner quotes are doubled."""
    text = _col(c).cast("string")
    return F.concat(F.lit('="'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def is_whitespace_only(c: Column | str) -> Column:
    """Non-empty text made only of Unicode white space, such as spaces and tabs."""
    return _col(c).rlike(f"^{UNICODE_SPACE_CLASS}+$")


def split_postal_code(c: Column | str) -> tuple[Column, Column]:
    """(ZipCode, Zip4) of a postal code; anything after a second '-' is discarded."""
    return zip_code(c).alias("ZipCode"), zip4(c).alias("Zip4")
