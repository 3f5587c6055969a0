"""Explaining reports over the feed, states found in texts, and call sheets written as CSV."""

import csv
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from reference_rules import clean, extract, norm_state, read_rows, state_names

from listwise.functions.normalize import first_count, state_in_text
from listwise.plans import audits, categories, sheets
from listwise.sources.tables import read_states


def named_state(text, full):
    """The state whose name ends last in a text."""
    ends = [(m.end(), len(name), state) for name, state in full
            for m in re.finditer(r"(?<![^\W\d_])" + r"\s*".join(name.lower().split()) + r"(?![^\W\d_])", (text or "").lower())]
    return max(ends)[2] if ends else None


def test_state_in_text(spark, sf001):
    cases = {"Hubballi Karnataka": "Karnataka", "near delhi gate, Kanpur UTTARPRADESH 208001": "Uttar Pradesh", "Goalpara": None, "Margao": None,
             "Pondicherry": "Puducherry", "Uttar  Pradesh,\nMadhya Pradesh": "Madhya Pradesh", "": None, None: None}
    rows = spark.createDataFrame([(c,) for c in cases], "text string").select("text", state_in_text("text", read_states(spark, sf001))).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_first_count(spark):
    cases = {"1520": 1520, " 120 reviews": 120, "12.7": 12, "none": None, "": None, None: None, "9" * 30: None}
    rows = spark.createDataFrame([(c,) for c in cases], "text string").select("text", first_count("text")).collect()
    assert {r[0]: r[1] for r in rows} == cases


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_states_missing_in_a_row_come_from_its_city(spark, request, folder):
    base = request.getfixturevalue(folder)
    alias, full = state_names(base)
    expected = Counter()
    for row in read_rows(base, "feed_listings"):
        state = norm_state((row["state"] or "").strip(), alias)
        if state in ("", "unknown") or state.lower() == "null":
            state = named_state(row["city"], full) or "UNKNOWN"
        expected[state.upper()] += 1
    found = categories.canonical_state_category_rollup(spark, base).groupBy("display_state").agg(F.sum("rows")).collect()
    assert {r[0]: r[1] for r in found} == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_city_spellings(spark, request, folder):
    base = request.getfixturevalue(folder)
    alias, full = state_names(base)
    spellings, addresses = defaultdict(Counter), defaultdict(Counter)
    for row in read_rows(base, "feed_listings"):
        city, state = extract(row["city"], row["state"], full)[:2]
        city, state = " ".join(city.split()), norm_state(state, alias)
        if state in ("", "unknown"):
            state = named_state(city, full) or "unknown"
        key = state, re.sub("[^a-z0-9]", "", city.lower()) or city
        spellings[key][city] += 1
        if (row["address"] or "").strip():
            addresses[key][row["address"]] += 1
    expected = []
    for key, texts in spellings.items():
        busiest = min(((-n, a) for a, n in addresses[key].items()), default=(0, None))
        expected.append((*key, texts.total(), [t for _, t in sorted((-n, t) for t, n in texts.items())], len(addresses[key]), busiest[1], -busiest[0]))
    found = audits.city_spelling_report(spark, base).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_call_sheets_survive_csv(spark, tmp_path):
    # Made-up listings with quotes, commas, line breaks and addresses that are none.
    columns = "id long, name string, category string, city string, address string, reviews string, ratings double, email string, " \
              + ", ".join(f"{c} string" for c in sheets.PHONE_COLUMNS)
    rows = [(1, 'The "Tea" House, Pune', "Tea/Coffee", "Pune City", 'Gate 2,\n"Old" Road', "12 reviews", 4.0, "tea@mail.example", "", "77", None, None, None),
            (2, "apple Stores", "tea coffee", "pune city", None, None, None, "@mail.example", None, None, None, None, "5"),
            (3, None, "tea_coffee", "PUNE CITY", "\\", "", None, "a b@mail.example", None, None, None, None, None),
            (4, "Zoo", "", None, "x", "3", 1.5, None, "1", "2", None, None, None)]
    table = sheets.call_sheets(spark.createDataFrame(rows, columns))
    sheets.write_sheets(table, f"{tmp_path}/sheets")
    files = defaultdict(list)
    for path in sorted(Path(tmp_path, "sheets").glob("sheet=*/*.csv")):
        with open(path, newline="") as file:
            files[path.parent.name] += list(csv.DictReader(file))
    assert set(files) == {"sheet=pune_city-tea_coffee", "sheet=other-other"}
    first = files["sheet=pune_city-tea_coffee"]
    assert [r["id"] for r in first] == ["3", "2", "1"]
    assert [r["email"] for r in first] == ["", "", "tea@mail.example"] and [r["phone"] for r in first] == ["", "5", "77"]
    assert (first[2]["name"], first[2]["address"], first[2]["reviews"]) == (rows[0][1], rows[0][4], "12") and first[0]["address"] == "\\"
