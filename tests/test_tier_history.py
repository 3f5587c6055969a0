"""Progress of loads, versions of businesses, places of listings and the change to new rules."""

from collections import Counter, defaultdict

from listwise.plans import master_history, master_load, phase, places, progress, rollover, tiers
from listwise.plans.tiers import quality_statuses
from listwise.sources.tables import read_states

UPDATED = master_load.UPDATED_ON_CONFLICT


def test_progress_is_compared_with_the_stored_version(spark, sf001, tmp_path):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("load_registry", "feed_listings", "drive_files")]
    first = progress.load_progress(*tables)
    path = progress.store_progress(first, str(tmp_path))
    again = progress.load_progress(spark.read.parquet(path), *tables[1:])
    assert {r["outcome"] for r in again.collect()} <= {"vanished", "finished", "stalled"}
    assert sum(r["rows_after"] for r in first.collect()) == tables[1].count()


def expected_versions(feed):
    found, last = [], {}
    rows = master_load.prepared_master_rows(feed).collect()
    for r in sorted(rows, key=lambda r: tuple(r["_seq"])):
        business, values = r["global_business_id"], [r[c] for c in UPDATED]
        old = last.get(business)
        changed = [c for c, a, b in zip(UPDATED, old[1], values) if a != b] if old else []
        if not old or changed:
            last[business] = (old[0] + 1 if old else 1, values)
            found.append([business, last[business][0], *r["_seq"], changed, *values])
    return sorted((*f, f[1] == last[f[0]][0]) for f in found)


def test_master_versions(spark, sf001, odd):
    in_order = lambda rows: sorted(map(tuple, rows), key=lambda r: r[:2])
    for folder in (sf001, odd):
        feed = spark.read.parquet(f"{folder}/master_feed.parquet")
        found = in_order(master_history.master_change_history(spark, folder).collect())
        assert found == in_order(expected_versions(feed))
        upsert = {r["global_business_id"]: tuple(r[c] for c in UPDATED) for r in master_load.master_upsert(feed).collect()}
        assert {r[0]: r[5:-1] for r in found if r[-1]} == upsert
    # Two loads give the history of one.
    middle = sorted(r["file_name"] for r in feed.select("file_name").collect())[feed.count() // 2]
    early = master_history.business_versions(feed.where(feed["file_name"] < middle))
    assert in_order(master_history.extended_history(early, feed.where(feed["file_name"] >= middle)).collect()) == found


def test_places(spark, sf001, odd):
    for folder in (sf001, odd):
        states = read_states(spark, folder)
        known, rows = set(states.alias.values()), tiers.normalize_listing_full(spark, folder).collect()
        seen = defaultdict(Counter)
        for r in rows:
            if r["city"] and r["state"] in known:
                seen[r["city"].lower()][r["state"]] += 1
        homes = {city: min(c, key=lambda s: (-c[s], s)) for city, c in seen.items()}
        expected = []
        for r in rows:
            city = r["city"].lower() or next((p for x in reversed(r["address"].split(",")) if (p := x.strip().lower()) in homes), None)
            named = next((s for _, s in states.full_names if city and s.lower() in city), None)
            state, source = (r["state"], "row") if r["state"] in known else (homes[city], "home") if city in homes else (named, "name") if named else (None, None)
            expected.append((r["raw_id"], city, state, source))
        assert sorted(map(tuple, places.missing_place_fill(spark, folder).collect())) == sorted(expected)
        assert {"row", "home"} <= {e[3] for e in expected}


def test_rollover(spark, sf001, tmp_path):
    feed, states = spark.read.parquet(f"{sf001}/feed_listings.parquet"), read_states(spark, sf001)
    old = {r["raw_id"]: r for r in phase.phase_clean_tier(spark, sf001).collect()}
    key = lambda r: tuple(x.lower().rstrip(" ") for x in (r["name"][:100], r["phone_number"], (r["city"] or "")[:50], r["address"][:100]))
    taken, new = {key(r) for r in old.values()}, set()
    before = dict(phase.phase_validate_strict(spark, sf001).select("raw_id", "validation_status").collect())
    checked = sorted(quality_statuses(feed, states).collect(), key=lambda r: r["raw_id"])
    for r in checked:
        if r["raw_id"] not in old and key(r) not in taken:
            taken.add(key(r))
            new.add(r["raw_id"])
    expected = [(r["raw_id"], before[r["raw_id"]], r["validation_status"], r["raw_id"] in old, r["raw_id"] in old or r["raw_id"] in new) for r in checked]
    assert sorted(map(tuple, rollover.clean_tier_rollover(spark, sf001).collect())) == expected and new

    # A second run adds nothing, and rows that come later are checked alone.
    store = str(tmp_path)
    statuses = phase.phase_strict_statuses(feed.where("raw_id <= 3000")).cache()
    rollover.open_tiers(phase.phase_clean_rows(statuses), statuses.select("raw_id", "validation_status"), store)
    rollover.reset_validation(spark, store)
    assert rollover.read_control(spark, store)["watermark"] == 0
    sizes = []
    for part in (feed.where("raw_id <= 3000"), feed.where("raw_id <= 3000"), feed, feed):
        rollover.check_again(part, states, store)
        control = rollover.read_control(spark, store)
        sizes.append((spark.read.parquet(*control["clean"]).count(), spark.read.parquet(control["statuses"]).count()))
    assert sizes[0] == sizes[1] < sizes[2] == sizes[3] and sizes[3][1] == feed.count()
