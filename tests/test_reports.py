"""Values of the reports, worked out again in plain Python from the tiers and tables that they read."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from listwise.plans import categories, files, items, master_load, quality_reports, quality_sync, raw_reports, tiers
from listwise.sources.tables import read_states, read_table


@pytest.fixture(scope="module")
def tables(spark, sf001):
    master = quality_sync.master_listings(spark, sf001).collect()
    feed = read_table(spark, sf001, "feed_listings")
    return {"clean": quality_sync.clean_listings(spark, sf001).collect(), "master": master, "feed": feed.collect(),
            "statuses": tiers.quality_statuses(feed, read_states(spark, sf001)).collect(),
            "businesses": master_load.master_csv_upsert(spark, sf001).collect(), "log": read_table(spark, sf001, "batch_log").collect()}


def same(found, expected):
    plain = lambda v: tuple(sorted(v.items())) if isinstance(v, dict) else v
    listed = lambda rows: sorted((tuple(map(plain, r)) for r in rows), key=repr)
    assert listed(found.collect()) == listed(expected)


def percent(part, whole, places):
    return float((Decimal(100 * part) / whole).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)) if whole else 0.0


def test_pages(spark, sf001, tables):
    clean = sorted(tables["clean"], key=lambda r: -r["raw_id"])
    same(quality_reports.clean_listing_page(spark, sf001),
         [(r["raw_id"], r["name"], r["city"], r["validation_status"], len(clean), -(-len(clean) // 50)) for r in clean[100:150]])
    master = sorted(tables["master"], key=lambda r: -r["raw_id"])
    same(quality_reports.master_keyset_page(spark, sf001), [(r["raw_id"], r["name"], r["city"], True, master[19]["raw_id"]) for r in master[:20]])


def test_statuses(spark, sf001, tables):
    clean, statuses = tables["clean"], tables["statuses"]
    same(quality_reports.status_breakdown(spark, sf001),
         [(*k, n) for k, n in Counter((r["validation_status"], r["cleaning_status"]) for r in clean).items()])
    repeated = Counter(r["state"] for r in statuses if r["validation_status"] == "DUPLICATE")
    same(quality_reports.duplicates_by_state(spark, sf001), sorted(repeated.items(), key=lambda x: (-x[1], x[0]))[:15])
    by_state = defaultdict(Counter)
    for r in clean:
        by_state[r["state"]][r["validation_status"]] += 1
    rows = [(s, c.total(), c["VALID"], c["MISSING"], c["INVALID"], percent(c["VALID"], c.total(), 2)) for s, c in by_state.items()]
    same(quality_reports.quality_report_by_state(spark, sf001), sorted(rows, key=lambda r: (-r[1], r[0]))[:15])


def test_dashboard(spark, sf001, tables):
    log, raw = tables["log"], tables["feed"]
    sums = [sum(r[c] for r in log) for c in ("total_processed", "missing_count", "valid_count", "duplicate_count", "cleaned_count")]
    processed, missing, valid, duplicate, cleaned = sums
    last = max((r["last_id"] for r in log if r["last_id"] is not None), default=0)
    same(quality_reports.quality_sync_dashboard(spark, sf001),
         [(len(raw), len(tables["clean"]), *sums, last, sum(r["raw_id"] > last for r in raw), percent(valid, processed, 2),
           percent(missing, processed, 2), percent(duplicate, processed, 2), percent(cleaned, processed, 1))])
    raw_tier = tiers.raw_tier_job(spark, sf001).select("raw_id").collect()
    top = max(r["raw_id"] for r in raw)
    same(quality_reports.tier_reconciliation(spark, sf001),
         [(name, len(rows), m := max(r["raw_id"] for r in rows), top - m)
          for name, rows in (("feed", raw), ("raw", raw_tier), ("clean", tables["clean"]), ("master", tables["master"]))])
    same(quality_reports.dashboard_summary_refresh(spark, sf001),
         [(*k, n) for k, n in Counter(map(tuple, tiers.raw_tier_job(spark, sf001).select("state", "category").collect())).items()])


def test_master_duplicates(spark, sf001, tables):
    groups, cities, unknown = defaultdict(list), defaultdict(list), Counter()
    for r in tables["master"]:
        groups[r["name"], r["phone_number"], r["city"], r["category"]].append(r["raw_id"])
        cities[r["name"], r["phone_number"]].append(r["city"])
        unknown.update([r["city"]] if r["state"] == "unknown" else [])
    repeated = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    extra = sum(len(v) - 1 for v in repeated.values())
    same(quality_reports.duplicate_audit_report(spark, sf001),
         [(*k, len(v), ",".join(map(str, v)), len(repeated), extra) for k, v in sorted(repeated.items(), key=lambda x: (-len(x[1]), x[0]))[:30]])
    several = [(*k, len(set(v)), len(v), " | ".join(sorted(set(v)))) for k, v in cities.items() if len(set(v)) > 1]
    same(quality_reports.multi_city_businesses(spark, sf001), sorted(several, key=lambda r: (-r[2], -r[3], r[0], r[1]))[:30])
    same(quality_reports.unknown_state_cities(spark, sf001), [(c, n, unknown.total()) for c, n in unknown.items()])


def test_businesses(spark, sf001, tables):
    rows = tables["businesses"]
    for kind, column in (("category", "business_category"), ("city", "city")):
        counts = Counter(r[column] for r in rows if r[column] is not None)
        same(master_load.top_categories(spark, sf001).where(f"kind = '{kind}'"),
             [(kind, v, n) for v, n in sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:10]])
    distinct = [len({r[c] for r in rows if r[c] is not None}) for c in ("city", "area", "business_category")]
    matched = sum(r["city"] is not None for r in rows)
    same(master_load.master_missing_profile(spark, sf001),
         [(len(rows), *distinct, matched, len(rows) - matched, *(sum(not r[c] for r in rows) for c in ("primary_phone", "email", "address")))])


def test_rollups(spark, sf001, tables):
    states, folders = defaultdict(Counter), {r["file_id"]: r["folder_path"] for r in read_table(spark, sf001, "drive_files").collect()}
    groups = defaultdict(lambda: [None, 0])
    for r in tables["feed"]:
        states[r["state"] or "Unknown"][r["category"] or "General"] += 1
        group = groups[r["file_name"], folders.get(r["file_id"])]
        group[0], group[1] = max(group[0] or r["uploaded_at"], r["uploaded_at"]), group[1] + 1
    same(raw_reports.state_category_rollup(spark, sf001), [(s, c.total(), dict(c)) for s, c in states.items()])
    by_name = defaultdict(list)
    for (name, path), (last, rows) in groups.items():
        by_name[name].append((-last.timestamp(), path is None, path or "", rows, last))
    same(files.file_load_stats(spark, sf001), [(name, min(g)[3], min(g)[4], len(g)) for name, g in by_name.items()])
    cities = defaultdict(Counter)
    for r in read_table(spark, sf001, "item_listings").select("city", "category").collect():
        for city in (r["city"] or "Unknown", None):
            cities[city][r["category"] or "Uncategorized"] += 1
    same(items.city_category_pivot(spark, sf001), [(c, dict(n), n.total()) for c, n in cities.items()])


def test_categories(spark, sf001):
    masters = [r["category"] for r in read_table(spark, sf001, "category_master").orderBy("pos").collect()]

    def plain(text):
        text = text.lower().replace(",", "").translate({ord(c): " " for c in "._!?;:"}).replace("&", "and")
        return " ".join(text.split())

    def one(word):
        return word[:-3] + "y" if word.endswith("ies") else word[:-2] if word.endswith("es") else word[:-1] if word.endswith("s") else word

    def master(text):
        k = plain(text)
        if k in ("", "null"):
            return "OTHER"
        for m in masters:
            if plain(m) == k:
                return m
        for m in sorted(masters, key=lambda m: -len(plain(m))):
            a, b = k.split(), plain(m).split()
            n = min(len(a), len(b))
            if k.startswith(plain(m)) or plain(m).startswith(k) or one(k) == one(plain(m)) or list(map(one, a[:n])) == list(map(one, b[:n])):
                return m
        return "OTHER"

    found = read_table(spark, sf001, "feed_listings").where("category IS NOT NULL").select("category").distinct().collect()
    same(categories.canonical_category_match(spark, sf001), [(r["category"], master(r["category"])) for r in found])
