"""Text normalisation as Spark column expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that pandas' CSV reader treats as missing, besides the empty field.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A decimal literal: optional sign, digits with an optional fraction or a fraction alone,
# optional exponent. Words such as nan or inf and currency signs do not match.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_WS_EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_LETTER_OR_OTHER_RUNS = r"\p{L}+|\P{L}+"


def normalize_name(name: str) -> str:
    """Lower-case a column name, turn each run outside [a-z0-9] into one underscore, strip
    leading and trailing underscores."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def trim_ws(c: Column | str) -> Column:
    """Trim any Unicode white space (spaces, tabs, line breaks) at both ends; null stays null."""
    return F.regexp_replace(_col(c), "(?U)" + _WS_EDGES, "")


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the value or follows a non-letter, lower-case the
    other letters. Unlike ``initcap``, a letter after an apostrophe, hyphen or digit is a word
    start ("o'neil" -> "O'Neil", "3RD ave" -> "3Rd Ave"). Null stays null."""
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_OR_OTHER_RUNS), 0)

    def capitalise(t: Column) -> Column:
        first = F.upper(F.substring(t, 1, 1))  # two letters for some, such as sharp s
        return F.concat(F.substring(first, 1, 1), F.lower(F.substring(first, 2, 1 << 30)),
                        F.lower(F.substring(t, 2, 1 << 30)))

    capitalised = F.transform(runs, lambda t: F.when(t.rlike(r"^\p{L}"), capitalise(t)).otherwise(t))
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(capitalised, "")
    )


def standardize_text(c: Column | str) -> Column:
    """Trim white space and title-case; null stays null."""
    return title_case(trim_ws(c))


def norm_sku(c: Column | str = "sku") -> Column:
    """Canonical product code: trimmed and upper-cased; empty becomes null."""
    s = F.upper(trim_ws(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def norm_category(c: Column | str = "category", missing: str | None = None) -> Column:
    """Category as a label: trimmed and title-cased. Null or empty becomes ``missing``."""
    s = standardize_text(c)
    return F.when(s.isNull() | (s == ""), F.lit(missing).cast("string")).otherwise(s)


def null_missing_tokens(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null for an empty value or one exactly equal to a missing-value token (case-sensitive,
    no trimming)."""
    col = _col(c)
    return F.when((col == "") | col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def is_decimal_literal(c: Column | str) -> Column:
    """True when the trimmed text is a decimal literal, false otherwise (also for null)."""
    return F.coalesce(trim_ws(c).rlike(DECIMAL_LITERAL), F.lit(False))


def decimal_or_null(c: Column | str) -> Column:
    """The text as a double when it is a decimal literal, else null. Infinite results (an
    exponent too large) become null as well."""
    v = F.when(is_decimal_literal(c), trim_ws(c).cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
