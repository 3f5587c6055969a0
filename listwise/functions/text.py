"""Text cleaning as Column expressions.

Feeds are written by Python-era tools, so "white space" and "strip" follow Python's
``str.isspace`` set rather than Java's ASCII one, and Unicode compatibility forms (full-width
letters, ligatures) are folded with NFKC. Only NFKC needs Python: it runs as an Arrow-batched
function and is handed only the values that contain non-ASCII characters (NFKC leaves
ASCII text unchanged), so ASCII rows cross the JVM/Python boundary as NULLs.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.isspace() accepts: ASCII controls \t \n \v \f \r, the
# information separators U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000 (Java regex syntax).
PY_SPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                  r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

PY_SPACES = " \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Text that CSV/pandas tooling leaves behind for an empty cell, compared lower-cased.
EMPTY_SENTINELS = ("nan", "none", "nat")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Strip Python white space at both ends (NULL stays NULL)."""
    return F.btrim(col_of(c), F.lit(PY_SPACES))


def collapse_space(c: Column | str) -> Column:
    """Turn every run of white space into one space and strip the ends."""
    c = col_of(c)
    uneven = c.contains("  ") | c.rlike("[^!-~ ]")
    return F.btrim(F.when(uneven, F.regexp_replace(c, f"{PY_SPACE_CLASS}+", " ")).otherwise(c))


def is_blank(c: Column | str) -> Column:
    """NULL or empty after stripping white space."""
    c = col_of(c)
    return c.isNull() | (py_strip(c) == "")


def is_null_or_empty(c: Column | str) -> Column:
    """NULL or exactly '' (no stripping)."""
    c = col_of(c)
    return c.isNull() | (c == "")


@F.arrow_udf(T.StringType())
def _nfkc_batch(values: pa.Array) -> pa.Array:
    if values.null_count == len(values):
        return values
    folded = [unicodedata.normalize("NFKC", v) for v in values.drop_null().to_pylist()]
    return pc.replace_with_mask(values, values.is_valid(), pa.array(folded, values.type))


def _beyond_ascii(c: Column) -> Column:
    """Whether a text holds characters of more than one byte."""
    return F.octet_length(c) != F.length(c)


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC normalisation; only non-ASCII values are sent to Python."""
    c = col_of(c)
    return F.coalesce(_nfkc_batch(F.when(_beyond_ascii(c), c)), c)


def clean_text(c: Column | str) -> Column:
    """Clean a free-text field: NULL and pandas artefacts become '', NFKC, single spaces.

    Steps, in order: NULL gives ''; strip; 'nan', 'none', 'nat' in any case give '';
    NFKC; collapse white-space runs to one space; strip.
    """
    s = py_strip(F.coalesce(col_of(c), F.lit("")))
    s = F.when(F.lower(s).isin(*EMPTY_SENTINELS), F.lit("")).otherwise(s)
    return collapse_space(nfkc(s))


def clean_text_columns(df: DataFrame, cols: dict[str, Column | str]) -> DataFrame:
    """Add cleaned copies of several text columns, one stage per step.

    Each step is its own projection, so an intermediate value used twice (a stripped text
    feeding both the sentinel test and NFKC) is computed once instead of being inlined
    into every use; all NFKC calls share one Arrow round trip per batch.
    """
    names = list(cols)
    staged = df.select("*", *[py_strip(F.coalesce(col_of(c), F.lit(""))).alias(f"_s_{n}")
                              for n, c in cols.items()])
    staged = staged.select("*", *[F.when(F.lower(F.col(f"_s_{n}")).isin(*EMPTY_SENTINELS), F.lit(""))
                                  .otherwise(F.col(f"_s_{n}")).alias(f"_t_{n}") for n in names]).drop(
        *[f"_s_{n}" for n in names])
    staged = staged.select("*", *[_nfkc_batch(F.when(_beyond_ascii(F.col(f"_t_{n}")), F.col(f"_t_{n}")))
                                  .alias(f"_u_{n}") for n in names])
    staged = staged.select("*", *[F.coalesce(F.col(f"_u_{n}"), F.col(f"_t_{n}")).alias(f"_v_{n}") for n in names]) \
        .drop(*[f"_t_{n}" for n in names], *[f"_u_{n}" for n in names])
    out = staged.select("*", *[collapse_space(F.col(f"_v_{n}")).alias(n + "__clean") for n in names])
    return out.drop(*[f"_v_{n}" for n in names])


def safe_value(c: Column | str) -> Column:
    """NULL and 'nan' / 'none' / 'null' (stripped, any case) give ''; else stripped text."""
    s = py_strip(col_of(c))
    return F.when(s.isNull() | F.lower(s).isin("nan", "none", "null"), F.lit("")).otherwise(s)


def blank_to(c: Column | str, default: str) -> Column:
    """Replace NULL or '' by a default label."""
    c = col_of(c)
    return F.when(is_null_or_empty(c), F.lit(default)).otherwise(c)


def contains_ci(c: Column | str, needle: str) -> Column:
    """Case-insensitive literal substring test; '%' and '_' in the needle are plain text."""
    return F.lower(col_of(c)).contains(F.lower(F.lit(needle)))
