import random
import re
from collections import Counter, defaultdict

from listwise.llm import collocations as module
from listwise.llm.collocations import collocations


def expected_rows(rows, min_count, top):
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words_of[lang] += 0
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", text):
            words = re.findall("[^\\x20\\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    part = phrase[i:i + size]
                    inside[part] = max(inside[part], a)
        scored = []
        for phrase, a in candidates.items():
            if 100 * inside[phrase] < 80 * a:
                score, k = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return found


def test_equals_the_plain_computation(spark, docs, no_docs, same_rows):
    rows = docs.select("lang", "text").collect()
    for min_count in (30, 4):
        same_rows(collocations(docs, min_count=min_count).collect(), expected_rows(rows, min_count, 2000))
    assert collocations(no_docs).collect() == []


def test_few_words_in_all_orders(spark, same_rows, monkeypatch):
    # Made-up texts of a few words: repeats that overlap, pieces of one word, phrases inside longer ones, odd white space.
    monkeypatch.setattr(module, "HOT_SHARE", 20)
    rng = random.Random(5)
    words = ["a", "a", "B", "c", "new york", "new york city", "x y", "É", "d.", "e,", "\x1cf", "q\tr", "!", "a a a"]
    rows = [(lang, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(rng.randint(0, 60))))
            for lang in ("en", "de", None, "und") for _ in range(70)] + [("en", None), ("en", "the cat " * 3000), ("zz", "")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(6)
    same_rows(collocations(docs, top=100).collect(), expected_rows(rows, 30, 100))
