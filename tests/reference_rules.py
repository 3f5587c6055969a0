"""Plain-Python statements of the listing rules, row by row, used as brute-force expectations."""

import hashlib
import re
import unicodedata

import pyarrow.parquet as pq

SENTINELS = ("nan", "none", "nat")


def read_rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def clean(x):
    if x is None:
        return ""
    s = x.strip()
    if s.lower() in SENTINELS + ("",):
        return ""
    s = unicodedata.normalize("NFKC", s)
    return " ".join(s.split())


def phone(x):
    d = "".join(ch for ch in (x or "") if "0" <= ch <= "9").lstrip("0")
    return d[2:] if len(d) == 12 and d.startswith("91") else d


def website(x):
    v = (x or "").strip().lower()
    if v in SENTINELS:
        v = ""
    v = re.sub(r"^https?://", "", v)
    v = re.sub(r"^www\.", "", v)
    return v.rstrip("/")


def first_int(x):
    m = re.search(r"[0-9]+", x or "")
    return int(m.group()) if m else 0


def first_float(x):
    m = re.search(r"[-+]?[0-9]*[.]?[0-9]+", x or "")
    return float(m.group()) if m else 0.0


def state_names(base: str):
    rows = read_rows(base, "state_lookup")
    alias = {r["alias_key"]: r["state"] for r in rows}
    named = sorted((r for r in rows if r["list_pos"] is not None), key=lambda r: r["list_pos"])
    full = []
    for r in named:
        key = re.sub(r"[^a-z0-9]", "", r["state"].lower())
        full.append((r["state"] if key == r["alias_key"] else r["alias_key"].title(), r["state"]))
    return alias, full


def extract(city, state, full):
    c = (city or "").strip()
    s = (state or "").strip()
    if (s.lower() == "unknown" or s == "") and c:
        for written, canon in full:
            if c.endswith(" " + written):
                return c[:-len(written)].strip(), canon, True
    return c, s, False


def norm_state(s, alias):
    if s == "":
        return ""
    if s.lower() in SENTINELS + ("unknown",):
        return "unknown"
    return alias.get(re.sub(r"[^a-z0-9]", "", s.lower()), s.strip())


def normalized(row, alias, full):
    c, s, _ = extract(row["city"], row["state"], full)
    return {
        "raw_id": row["raw_id"], "name": clean(row["name"]), "address": clean(row["address"]),
        "website": website(row["website"]), "phone_number": phone(row["phone_number"]),
        "reviews_count": first_int(row["reviews_count"]), "reviews_average": first_float(row["reviews_average"]),
        "category": clean(row["category"]), "subcategory": clean(row["subcategory"]),
        "city": clean(c), "state": norm_state(s, alias), "area": clean(row["area"]),
    }


def numeric_junk(a):
    s = re.sub(r"[\s\-]", "", (a or "").strip())
    return bool(s) and all("0" <= ch <= "9" for ch in s) and len(s) > 3


def statuses(rows, alias, full):
    out = []
    for r in rows:
        n = normalized(r, alias, full)
        missing = [f for f in ("name", "address", "phone_number", "city", "state", "category") if n[f] == ""]
        invalid = []
        if n["phone_number"] and not re.fullmatch(r"[0-9]{8,18}", n["phone_number"]):
            invalid.append("phone_number")
        if numeric_junk(n["address"]):
            invalid.append("address")
        if n["website"] and "." not in n["website"]:
            invalid.append("website")
        sig = "|".join([n["phone_number"], n["name"].lower(), n["address"].lower(), n["city"].lower()])
        n["signature_hash"] = hashlib.md5(sig.encode("utf-8")).hexdigest()
        n["missing"], n["invalid"] = missing, invalid
        out.append(n)
    first = {}
    for n in sorted(out, key=lambda n: n["raw_id"]):
        first.setdefault(n["signature_hash"], n["raw_id"])
    for n in out:
        dup = first[n["signature_hash"]] < n["raw_id"]
        n["validation_status"] = ("MISSING" if n["missing"] else "DUPLICATE" if dup
                                  else "INVALID" if n["invalid"] else "VALID")
    return out


def business_key(n):
    return (n["name"][:100].lower(), n["phone_number"].lower(), n["city"][:50].lower(), n["address"][:100].lower())


def first_by_key(rows, key):
    best = {}
    for n in rows:
        k = key(n)
        if k not in best or n["raw_id"] < best[k]["raw_id"]:
            best[k] = n
    return list(best.values())
