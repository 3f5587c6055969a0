"""Row-wise jobs without portable SQL, checked against plain-Python statements of their rules."""

import re

import pytest

import reference_rules as R
from listwise.plans import raw_reports


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_case_insensitive_dedupe(spark, request, folder):
    base = request.getfixturevalue(folder)
    first, want = {}, {}
    for r in sorted(R.read_rows(base, "feed_listings"), key=lambda r: r["raw_id"]):
        k = tuple((r[c] or "").strip().lower() for c in ("name", "phone_number", "city", "address"))
        if k in first:
            want[r["raw_id"]] = first[k]
        else:
            first[k] = r["raw_id"]
    got = {r["raw_id"]: r["keep_id"] for r in raw_reports.dedupe_raw_case_insensitive(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_city_from_address(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = {}
    for r in R.read_rows(base, "feed_listings"):
        parts = (r["address"] or "").split(",")
        want[r["raw_id"]] = parts[-2].strip() if len(parts) > 2 else "-"
    got = {r["raw_id"]: r["derived_city"] for r in raw_reports.city_from_address(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_record_contract(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = {}
    for r in R.read_rows(base, "feed_listings"):
        errors = []
        name = r["name"].strip() if r["name"] is not None else None
        if not name:
            errors.append("name")
        t = (r["reviews_average"] or "").strip()
        rating = float(t) if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", t) else None
        if rating is not None and not 0 <= rating <= 5:
            errors.append("rating")
        c = (r["reviews_count"] or "").strip()
        reviews = max(int(c), 0) if re.fullmatch(r"[+-]?[0-9]+", c) else 0
        p = (r["phone_number"] or "").strip()
        if p and len(p) < 10:
            errors.append("phone_number")
        want[r["raw_id"]] = (name, rating, reviews, not errors, errors)
    got = {r["raw_id"]: (r["name"], r["rating"], r["reviews"], r["accepted"], list(r["errors"]))
           for r in raw_reports.record_contract_split(spark, base).collect()}
    assert got == want
