import re
from collections import Counter, defaultdict

from listwise.llm.source_divergence import source_divergence

TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def expected_rows(rows, top_terms):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def share(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 1) // (total + len(kept)) for t in kept}

        shares, whole = {s: share(counts[lang, s]) for s in sources}, share(sum((counts[lang, s] for s in sources), Counter()))
        for source in sources:
            p = shares[source]
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in shares.items() if other != source]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(items[:limit], 1)]
    return found


def test_equals_the_plain_computation(spark, docs, no_docs, same_rows):
    rows = docs.select("lang", "source", "text").collect()
    same_rows(source_divergence(docs, 50).collect(), expected_rows(rows, 50))
    assert source_divergence(no_docs).collect() == []


def test_langs_sources_and_terms_of_all_kinds(spark, same_rows):
    # Made-up texts: accents, terms that are prefixes of others, sources without terms, a lang without kept terms.
    texts = ["Straße straße STRASSE", "ab abc abcdefghij abcdefghik", "ab abc abcdefghij", "abc-ab.ab\x00É é", "", None, "123 456", "a b abcdefghij"]
    rows = [(lang, source, text) for lang in ("aa", None, "b") for i, text in enumerate(texts * 2) for source in [(None, "s", "Ü", "t")[i % 4]]]
    rows += [("lone", "x", "only here"), ("lone", "y", "and there")] + [("aa", "s", "ab " * 4000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5)
    same_rows(source_divergence(docs).collect(), expected_rows(rows, 200))
