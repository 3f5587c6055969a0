"""Normalisation and tier rules checked row by row against plain-Python statements of them."""

import pytest

import reference_rules as R
from listwise.plans import tiers


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_normalize_listing_full_matches_rules(spark, request, folder):
    base = request.getfixturevalue(folder)
    alias, full = R.state_names(base)
    expected = {r["raw_id"]: R.normalized(r, alias, full) for r in R.read_rows(base, "feed_listings")}
    got = {r["raw_id"]: r.asDict() for r in tiers.normalize_listing_full(spark, base).collect()}
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not bad, bad[:3]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extract_state_from_city_matches_rules(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, full = R.state_names(base)
    expected = {r["raw_id"]: R.extract(r["city"], r["state"], full) for r in R.read_rows(base, "feed_listings")}
    got = {r["raw_id"]: (r["city_out"], r["state_out"], r["moved"])
           for r in tiers.extract_state_from_city_job(spark, base).collect()}
    assert got == expected


def test_pondicherry_and_case_rules(spark):
    from listwise.functions.normalize import StateNames, extract_state_from_city
    names = StateNames(alias={"goa": "Goa", "pondicherry": "Puducherry"},
                       full_names=[("Goa", "Goa"), ("Pondicherry", "Puducherry")])
    rows = [("Panaji Goa", "unknown"), ("x goa", ""), ("X Pondicherry", None), ("Goa", "unknown"),
            (None, "unknown"), ("Margao  Goa", "Kerala")]
    df = spark.createDataFrame(rows, "city string, state string")
    got = [tuple(r[0]) for r in df.select(extract_state_from_city("city", "state", names)).collect()]
    assert got == [("Panaji", "Goa", True), ("x goa", "", False), ("X", "Puducherry", True),
                   ("Goa", "unknown", False), ("", "unknown", False), ("Margao  Goa", "Kerala", False)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_statuses_clean_and_master(spark, request, folder):
    base = request.getfixturevalue(folder)
    alias, full = R.state_names(base)
    expected = R.statuses(R.read_rows(base, "feed_listings"), alias, full)
    st = {r["raw_id"]: r for r in tiers.statuses_job(spark, base).collect()}
    for n in expected:
        got = st[n["raw_id"]]
        assert got["validation_status"] == n["validation_status"], (n, got)
        assert got["signature_hash"] == n["signature_hash"]
        assert got["missing_fields"] == (",".join(n["missing"]) or None)
        assert got["invalid_format_fields"] == (",".join(n["invalid"]) or None)
    clean = {r["raw_id"] for r in tiers.quality_sync_clean_master(spark, base).collect()}
    assert clean == {n["raw_id"] for n in R.first_by_key(expected, R.business_key)}
    master = {r["raw_id"] for r in tiers.master_listing_build(spark, base).collect()}
    valid = [n for n in expected if n["validation_status"] == "VALID"]
    assert master == {n["raw_id"] for n in R.first_by_key(valid, R.business_key)}


def test_raw_tier_signature_and_insert_ignore(spark, sf001):
    import hashlib
    alias, full = R.state_names(sf001)
    rows = R.read_rows(sf001, "feed_listings")
    first = {}
    for r in sorted(rows, key=lambda r: r["raw_id"]):
        c, s, _ = R.extract(r["city"], r["state"], full)
        vals = {"name": R.clean(r["name"]), "address": r["address"], "website": r["website"],
                "phone_number": r["phone_number"], "category": r["category"], "subcategory": r["subcategory"],
                "city": c, "state": s, "area": r["area"]}
        vals = {k: (v[:500] if isinstance(v, str) else v) for k, v in vals.items()}
        parts = [str(vals[f] or "").lower().strip() for f in ("name", "address", "website", "phone_number")]
        parts += [str(R.first_int(r["reviews_count"])), repr(R.first_float(r["reviews_average"]))]
        parts += [str(vals[f] or "").lower().strip() for f in ("category", "subcategory", "city", "state", "area")]
        sig = hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()
        first.setdefault(sig, r["raw_id"])
    got = {r["row_signature"]: r["raw_id"] for r in tiers.raw_tier_job(spark, sf001).collect()}
    assert got == first


def test_counts_cast_no_blank_text(spark):
    from listwise.functions.normalize import first_int
    df = spark.createDataFrame([("",), (None,), ("n/a",), ("-5",), ("1,234",), ("99999999999",)], "x string")
    assert [r[0] for r in df.select(first_int("x")).collect()] == [0, 0, 0, 5, 1, 0]
    assert "WHEN" in str(first_int("x"))


def test_websites_are_cut_in_one_pass(spark):
    import re

    from listwise.functions.normalize import normalize_website
    # Made up for the test: every order of the parts that are cut.
    parts = ["http://", "https://", "www.", "/", "//", "a.in", "http:/"]
    texts = [a + b + c for a in parts for b in ["", *parts] for c in ["", *parts]]
    plain = lambda v: re.sub("/+$", "", re.sub(r"^www\.", "", re.sub("^https?://", "", v)))
    column = normalize_website("x")
    got = spark.createDataFrame([(t,) for t in texts], "x string").select("x", column).collect()
    assert all(r[1] == plain(r[0]) for r in got) and str(column).count("regexp_replace") == 1


def test_lettered_addresses_are_not_rewritten(spark):
    from listwise.functions.normalize import is_numerical_address
    texts = ["12-34 56", "1234", "123", "12\u00a034", "12 34 b", "\u0967\u0968\u0969\u096a", "12,34", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert [r[0] for r in df.select(is_numerical_address("x")).collect()] == [True, True, False, True] + [False] * 5
    assert "[A-Za-z]" in str(is_numerical_address("x"))


def test_python_float_text(spark):
    from pyspark.sql import functions as F
    values = [0.0, 4.6, 5.0, -1.0, 12345678.0, 12345678.5, 1e16, 1.5e-4, 2.5e-7, 123456789012.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(tiers.python_float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]
