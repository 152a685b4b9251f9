"""Column expressions shared by every job.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that delimited exports use for a missing value.  A value that is empty or
# exactly one of these (case-sensitive) is read as null.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Status codes of the assessment scale, in severity order, with their names.
STATUS_NAMES = (
    ("LC", "Least Concern"),
    ("NT", "Near Threatened"),
    ("VU", "Vulnerable"),
    ("EN", "Endangered"),
    ("CR", "Critically Endangered"),
)
STATUS_CODES = tuple(code for code, _ in STATUS_NAMES)
THREATENED_CODES = ("VU", "EN", "CR")
# Codes kept by the merge; DD (data deficient) is kept there and dropped later.
VALID_CODES = STATUS_CODES + ("DD",)

# Text values of a habitat flag that count as true, after trimming and lower-casing.
TRUE_FLAGS = ("true", "1", "yes", "y")

# Unicode white space as a string strip sees it: the White_Space property plus
# the four ASCII separators U+001C to U+001F.
_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
_OUTER_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# A number as text: decimal or exponent form, or inf/infinity, optional sign.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^(?i)[+-]?(inf|infinity)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too).

    Most text begins and ends with a visible ASCII character and stays as it is; only
    other text is searched, which takes far longer.
    """
    def stripped(text: Column) -> Column:
        plain = F.substring(text, 1, 1).between("!", "~") & F.substring(text, -1, 1).between("!", "~")
        return F.when(plain, text).otherwise(F.regexp_replace(text, _OUTER_SPACE, ""))

    return let(col_of(c), stripped)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def missing_to_null(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null for empty text or an exact missing-value token; other text unchanged."""
    c = col_of(c)
    return F.when((c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def normalize_key(c: Column | str) -> Column:
    """Species key: outer white space removed, then lower-cased; null stays null."""
    return F.lower(strip_space(c))


def parse_number(c: Column | str) -> Column:
    """Text to double, or null when the trimmed text is not a plain number.

    Accepts decimal and exponent forms and inf/infinity with an optional sign.
    NaN, comma decimals and suffixed forms such as ``1d`` give null.
    """
    return let(strip_space(col_of(c).cast("string")), lambda t: (
        F.when(t.rlike(_DECIMAL), t.cast("double"))
        .when(t.rlike(_INFINITY),
              F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(None).cast("double"))
    ))


def parse_flag(c: Column | str) -> Column:
    """1 when the trimmed, lower-cased text is true, 1, yes or y; else 0 (null too)."""
    return F.when(normalize_key(col_of(c).cast("string")).isin(*TRUE_FLAGS), 1).otherwise(0).cast("int")


def zero_if_missing(c: Column | str) -> Column:
    """Null or NaN become 0."""
    c = col_of(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def log_feature(c: Column | str) -> Column:
    """ln(1 + max(x, 0)) with a missing value read as 0."""
    x = zero_if_missing(col_of(c).cast("double"))
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))


def threatened_label(c: Column | str) -> Column:
    """1 for VU, EN or CR; 0 for anything else, null included."""
    return F.when(col_of(c).isin(*THREATENED_CODES), 1).otherwise(0).cast("int")


def status_name(c: Column | str) -> Column:
    """Long name of a status code; an unknown code stands for itself."""
    c = col_of(c)
    expr = None
    for code, name in STATUS_NAMES:
        expr = (F.when(c == code, F.lit(name)) if expr is None
                else expr.when(c == code, F.lit(name)))
    return expr.otherwise(c)


def status_label(c: Column | str) -> Column:
    """``code — name``, e.g. ``VU — Vulnerable``; null code gives null."""
    c = col_of(c)
    return F.concat(c, F.lit(" — "), status_name(c))


def status_ordinal(c: Column | str) -> Column:
    c = col_of(c)
    expr = None
    for i, code in enumerate(STATUS_CODES):
        expr = F.when(c == code, F.lit(i)) if expr is None else expr.when(c == code, F.lit(i))
    return expr.cast("int")


def one_decimal(c: Column | str) -> Column:
    """A double written with one decimal as C's ``%.1f`` does (0.35 gives 0.3).

    ``format_number`` rounds the exact binary value, as ``%.1f`` does;
    ``format_string`` would round the shortest decimal form instead (0.35 to 0.4).
    Grouping commas are removed.
    """
    return F.regexp_replace(F.format_number(col_of(c), 1), ",", "")


def threatened_status(c: Column | str) -> Column:
    """'Threatened' for label 1, else 'Not threatened'."""
    return F.when(col_of(c) == 1, F.lit("Threatened")).otherwise(F.lit("Not threatened"))
