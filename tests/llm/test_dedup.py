"""Deduplication operators against plain statements of what they compute."""

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest
import xxhash

from listwise.llm import exact_dedup, line_dedup, simhash, suffix_dedup, twice_seen

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\v\f\r"


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_exact_groups(docs, corpus, same_rows):
    normal = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for i, text, _ in corpus]
    groups = defaultdict(list)
    for i, text in normal:
        groups[text].append(i)
    expected, kept = [], set()
    for i, text in normal:
        keep = min((x for x in groups[text] if x is not None), default=None)
        expected.append((i, keep, len(groups[text]), i == keep and text not in kept, digest(text)))
        if i == keep:
            kept.add(text)
    same_rows(exact_dedup.exact_groups(docs).collect(), expected)


def test_exact_groups_match_sql(spark, sf001, same_rows):
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
        same_rows(exact_dedup.exact_duplicate_groups(spark, sf001).collect(), db.sql(exact_dedup.EXACT_DUPLICATE_GROUPS_SQL).fetchall())


@pytest.mark.parametrize("filter_bits", [twice_seen.FILTER_BITS, 1 << 12])
def test_repeated_lines(docs, corpus, same_rows, filter_bits):
    """A filter that is far too small only suspects more lines; the result stays the same."""
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    order = lambda i: -1 if i is None else i
    holders = defaultdict(list)
    for i, text, _ in corpus:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(order(i))
    expected = []
    for i, text, _ in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == order(i)]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sum(row[3] for row in expected) > 0
    same_rows(line_dedup.drop_repeated_lines(docs, filter_bits=filter_bits).collect(), expected)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    """Smallest doc_id reachable over fingerprints at most three bits apart, or over equal ids."""
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            same_id = rows[a][0] is not None and rows[a][0] == rows[b][0]
            if same_id or (rows[a][1] ^ rows[b][1]).bit_count() <= 3:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return [min((rows[j][0] for j, g in enumerate(group) if g == own and rows[j][0] is not None), default=None) for own in group]


def test_simhash_components(docs, corpus, same_rows):
    rows = [(i, plain_fingerprint(text)) for i, text, _ in corpus]
    expected = [(i, x - (1 << 64) if x >> 63 else x, c) for (i, x), c in zip(rows, plain_components(rows))]
    found = simhash.near_duplicate_components(docs).select("doc_id", "fingerprint", "component_id")
    same_rows(found.collect(), expected)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(c for c in {c for *_, c in expected})


def test_chain_of_near_fingerprints(spark):
    """Each link is three bits long, so the ends are far apart but share a component."""
    chain = [0]
    for i in range(20):
        chain.append(chain[-1] ^ (0b111 << (3 * i)))
    links = simhash.near_links(spark.createDataFrame([(x,) for x in chain + [-1]], "fingerprint long"))
    found = simhash.connected_components(links).collect()
    assert {r["id"] for r in found} == set(chain)
    assert len({r["component"] for r in found}) == 1


def test_repeated_passages(docs, corpus, same_rows):
    texts = [(text or "").encode() for _, text, _ in corpus]
    count = Counter(t[a:a + 400] for t in texts for a in range(len(t) - 399))
    expected = []
    for (i, *_), text in zip(corpus, texts):
        gone = bytearray(len(text))
        for a in range(len(text) - 399):
            if count[text[a:a + 400]] > 1:
                gone[a:a + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected.append((i, kept, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone)))))
    assert sum(row[4] for row in expected) > 6
    found = suffix_dedup.drop_repeated_passages(docs).collect()
    same_rows([(r[0], bytes(r[1]), *r[2:]) for r in found], expected)


def test_long_texts_have_the_same_runs_in_blocks(corpus):
    texts = [(text or "").encode() for _, text, _ in corpus] + [b"a" * 5000, bytes(range(256)) * 20]
    whole, blocks = ({tuple(int(x) for x in run) for part in suffix_dedup.text_runs(texts, size) for run in zip(*part, strict=True)}
                     for size in (1 << 30, 2000))
    assert blocks == whole and len(whole) > 1000


def test_empty_tables(no_docs):
    for operator in (exact_dedup.exact_groups, line_dedup.drop_repeated_lines, simhash.near_duplicate_components,
                     simhash.drop_near_duplicates, suffix_dedup.drop_repeated_passages):
        assert operator(no_docs).collect() == []
