"""Field normalisers for listing rows: phone, website, numbers, state and city.

All are Column expressions, so they stay inside whole-stage code generation. The state
tables come from the fixed ``state_lookup`` dimension (see ``StateNames``) and are turned
into literal maps and CASE chains, so no join is needed per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import spread_for_cpu
from .text import EMPTY_SENTINELS, PY_SPACE_CLASS, clean_text_columns, col_of, py_strip

# The lookup dimension is promised to be fixed-size; this bound is checked before it is
# turned into literals so a wrong input fails loudly instead of bloating every task.
MAX_LOOKUP_ROWS = 10_000


def normalize_phone(c: Column | str) -> Column:
    """ASCII digits only, leading zeros dropped, and a 12-digit number's leading 91 dropped."""
    d = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), "[^0-9]", "")
    d = F.regexp_replace(d, "^0+", "")
    return F.when((F.length(d) == 12) & d.startswith("91"), F.substring(d, 3, 10)).otherwise(d)


def digits_only(c: Column | str) -> Column:
    """The ASCII digits of a value, in order (NULL gives '')."""
    return F.regexp_replace(F.coalesce(col_of(c), F.lit("")), "[^0-9]", "")


def normalize_website(c: Column | str) -> Column:
    """Lower-case, stripped, scheme, 'www.' and trailing slashes removed; sentinels give ''."""
    v = F.lower(py_strip(F.coalesce(col_of(c), F.lit(""))))
    v = F.when(v.isin(*EMPTY_SENTINELS), F.lit("")).otherwise(v)
    return F.regexp_replace(v, r"^https?://(?:www\.)?|^www\.|/+$", "")


def first_int(c: Column | str) -> Column:
    """First run of ASCII digits as an integer, else 0 ('-5' gives 5, '1,234' gives 1)."""
    run = F.regexp_extract(col_of(c), "[0-9]+", 0)
    # A failed cast of '' costs more than all else here.
    return F.coalesce(F.when(run != "", run).try_cast("int"), F.lit(0))


def first_count(c: Column | str) -> Column:
    """The first number in a text such as '1520 reviews', else NULL."""
    return F.regexp_extract(col_of(c), "[0-9]+", 0).try_cast("long")


def first_float(c: Column | str) -> Column:
    """First match of [-+]?[0-9]*[.]?[0-9]+ as a double, else 0.0."""
    run = F.regexp_extract(col_of(c), "[-+]?[0-9]*[.]?[0-9]+", 0)
    return F.coalesce(F.when(run != "", run).try_cast("double"), F.lit(0.0))


def is_numerical_address(c: Column | str) -> Column:
    """Address that is only digits once white space and '-' are removed, and longer than 3."""
    c = F.coalesce(col_of(c), F.lit(""))
    ignored = PY_SPACE_CLASS[:-1] + "-]"
    # Most addresses have a letter soon, and are then not rewritten.
    return ~c.rlike("[A-Za-z]") & F.regexp_replace(c, ignored, "").rlike("^[0-9]{4,}$")


def decimal_text(c: Column | str) -> Column:
    """Clean a number that a spreadsheet wrote as text ('9876543210.0', '0123', 'nan').

    strip; drop one trailing '.0'; strip; '', 'nan', 'None' give NULL; then drop one
    leading '0' when longer than one character.
    """
    s = py_strip(col_of(c))
    s = py_strip(F.when(s.endswith(".0"), F.left(s, F.length(s) - 2)).otherwise(s))
    s = F.when(s.isin("", "nan", "None"), F.lit(None).cast("string")).otherwise(s)
    return F.when((F.length(s) > 1) & s.startswith("0"), s.substr(F.lit(2), F.length(s) - 1)).otherwise(s)


@dataclass(frozen=True)
class StateNames:
    """State spellings from the fixed ``state_lookup`` dimension.

    alias: alias_key (lower-case letters and digits) -> canonical state name.
    full_names: (written name, canonical state) for the rows with a list position, in
    list order; the written name is the spelling the alias key was made from, which is
    the canonical name itself except for old names such as Pondicherry.
    """

    alias: dict[str, str]
    full_names: list[tuple[str, str]]

    @staticmethod
    def from_table(lookup: DataFrame) -> "StateNames":
        rows = lookup.select("alias_key", "state", "list_pos").limit(MAX_LOOKUP_ROWS + 1).collect()
        if len(rows) > MAX_LOOKUP_ROWS:
            raise ValueError("state_lookup is larger than a fixed dimension may be")
        alias = {r["alias_key"]: r["state"] for r in rows}
        named = sorted((r for r in rows if r["list_pos"] is not None), key=lambda r: r["list_pos"])
        full = [(_written_name(r["alias_key"], r["state"]), r["state"]) for r in named]
        return StateNames(alias=alias, full_names=full)

    def first(self, n: int) -> list[tuple[str, str]]:
        return self.full_names[:n]


def _key_of(text: str) -> str:
    return "".join(ch for ch in text.lower() if ("a" <= ch <= "z") or ("0" <= ch <= "9"))


def _written_name(alias_key: str, state: str) -> str:
    """The full name an alias key was made from: the state itself, or the title-cased key."""
    if _key_of(state) == alias_key:
        return state
    return alias_key.title()


def alias_key(c: Column | str) -> Column:
    """Lower-case with everything but a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(col_of(c)), "[^a-z0-9]", "")


def _literal_map(mapping: dict[str, str]) -> Column:
    items = []
    for k in sorted(mapping):
        items += [F.lit(k), F.lit(mapping[k])]
    return F.create_map(*items)


def normalize_state(c: Column | str, states: StateNames) -> Column:
    """Canonical state: '' stays ''; sentinels and 'unknown' give 'unknown'; alias lookup; else stripped text."""
    s = py_strip(F.coalesce(col_of(c), F.lit("")))
    looked = F.try_element_at(_literal_map(states.alias), alias_key(s))
    return (F.when(s == "", F.lit(""))
            .when(F.lower(s).isin(*EMPTY_SENTINELS, "unknown"), F.lit("unknown"))
            .otherwise(F.coalesce(looked, s)))


def trailing_state(c: Column, names: list[tuple[str, str]], case_sensitive: bool = True,
                   longest_first: bool = False) -> Column:
    """Struct(name, state) of the first listed name that ends ``c`` after one space, else NULL.

    With ``longest_first`` the longest matching name wins instead of the first listed.
    """
    order = sorted(names, key=lambda p: -len(p[0])) if longest_first else names
    target = c if case_sensitive else F.lower(c)
    branches = None
    for written, state in order:
        suffix = " " + (written if case_sensitive else written.lower())
        cond = target.endswith(suffix)
        value = F.struct(F.lit(written).alias("name"), F.lit(state).alias("state"))
        branches = F.when(cond, value) if branches is None else branches.when(cond, value)
    return branches


def state_in_text(c: Column | str, states: StateNames) -> Column:
    """The state whose name stands last in a text, as whole words in any case, written with or without spaces; else NULL.

    One pattern holds all names, so a text is read once and not once for each state.
    """
    names = sorted((written.lower() for written, _ in states.full_names), key=lambda name: (-len(name), name))
    pattern = "|".join(r"\s*".join(name.split()) for name in names)
    found = F.regexp_extract(F.lower(col_of(c)), rf"(?s)^.*(?<![\p{{L}}\p{{M}}])({pattern})(?![\p{{L}}\p{{M}}])", 1)
    return F.try_element_at(_literal_map({_key_of(written): state for written, state in states.full_names}), alias_key(found))


def cut_suffix(c: Column, name: Column) -> Column:
    """c without its last len(name) characters, stripped."""
    return py_strip(F.left(c, F.length(c) - F.length(name)))


def extract_state_from_city(city: Column | str, state: Column | str, states: StateNames,
                            keep_old_name: bool = False, only_unknown: bool = False) -> Column:
    """Move a state name that trails the city into the state field.

    Returns struct(city_out, state_out, moved). The city and state are taken with NULL as
    '' and stripped. The move happens when the state is 'unknown' (any case) or '' and the
    city is not ''; the first listed full name that ends the city after one space
    (case-sensitive) wins. ``keep_old_name`` keeps an old written name (Pondicherry) instead
    of its canonical state; ``only_unknown`` restricts the move to a state exactly 'unknown'.
    """
    c = py_strip(F.coalesce(col_of(city), F.lit("")))
    s = py_strip(F.coalesce(col_of(state), F.lit("")))
    eligible = (s == "unknown") if only_unknown else ((F.lower(s) == "unknown") | (s == ""))
    eligible = eligible & (c != "")
    hit = F.when(eligible, trailing_state(c, states.full_names))
    moved = hit.isNotNull()
    new_state = hit["name"] if keep_old_name else hit["state"]
    return F.struct(
        F.when(moved, cut_suffix(c, hit["name"])).otherwise(c).alias("city_out"),
        F.when(moved, new_state).otherwise(s).alias("state_out"),
        moved.alias("moved"),
    )


def normalized_listing_columns(df: DataFrame, states: StateNames) -> DataFrame:
    """The clean-tier field forms of a listing frame, keyed by raw_id.

    name, address, category, subcategory, area: clean_text. website: normalize_website.
    phone_number: normalize_phone. reviews_count: first_int. reviews_average: first_float.
    city and state: state moved out of the city first, then city cleaned and state
    canonicalised.
    """
    moved = spread_for_cpu(df).select("raw_id", "name", "address", "website", "phone_number", "reviews_count",
                      "reviews_average", "category", "subcategory", "area",
                      extract_state_from_city("city", "state", states).alias("_m"))
    moved = moved.select("*", F.col("_m.city_out").alias("_city"), F.col("_m.state_out").alias("_state")).drop("_m")
    text = ("name", "address", "category", "subcategory", "area")
    cleaned = clean_text_columns(moved, {**{c: c for c in text}, "city": "_city"})
    return cleaned.select(
        "raw_id",
        F.col("name__clean").alias("name"),
        F.col("address__clean").alias("address"),
        normalize_website("website").alias("website"),
        normalize_phone("phone_number").alias("phone_number"),
        first_int("reviews_count").alias("reviews_count"),
        first_float("reviews_average").alias("reviews_average"),
        F.col("category__clean").alias("category"),
        F.col("subcategory__clean").alias("subcategory"),
        F.col("city__clean").alias("city"),
        normalize_state(F.col("_state"), states).alias("state"),
        F.col("area__clean").alias("area"),
    )
