"""Finding passwords, keys and tokens in texts with a trigram index.

Every rule is a regular expression. From it follow the trigrams that each match must hold, as a
Boolean query: "token" in a pattern asks for tok, oke and ken. The documents' postings for
these trigrams are intersected, and only the candidates are checked with the expression. A rule
without mandatory trigrams, such as a run of hexadecimal digits, scans every text.

Python only reads the expressions, when the job is planned. Index, intersection and checks are
DataFrame operations.

Edge cases: a null text is empty and holds nothing. Repeated doc_ids share their candidates, and
each row is checked for itself. Positions count code points. An empty table gives an empty
result. Other columns of the input are ignored.
"""

from __future__ import annotations

import re._parser as regex_tree
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

MAX_STRINGS = 64


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
)


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def mandatory_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """What each match holds, in lower case: all entries, of each entry one set of trigrams."""
    needs: list[set[str]] = []

    def strings(tree: Iterable) -> set[str] | None:
        """All strings that a part can match, if these are few. Else None, with its needs noted."""
        found, finite = {""}, True
        for kind, value in tree:
            name, part = str(kind), None
            if name == "LITERAL":
                part = {chr(value).lower()}
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                part = strings(value[-1])
            elif name == "BRANCH":
                before = len(needs)
                parts = [strings(x) for x in value[1]]
                if None not in parts:
                    part = set().union(*parts)
                else:
                    del needs[before:]  # what one branch needs, another may not
            elif name == "MAX_REPEAT":
                low, high, inner = value
                before = len(needs)
                once = strings(inner)
                if low == 0:
                    del needs[before:]
                if once is not None and high == 1:
                    part = once | ({""} if low == 0 else set())
                elif once is not None and low > 0:
                    needs.append(once)
            if part is not None and len(found) * len(part) <= MAX_STRINGS:
                found = {a + b for a in found for b in part}
            else:
                needs.append(found)
                found, finite = part or {""}, False
        if finite:
            return found
        needs.append(found)
        return None

    whole = strings(regex_tree.parse(pattern))
    query = []
    for choice in needs + ([whole] if whole else []):
        sets = {trigrams(x) for x in choice}
        if frozenset() not in sets:
            query.append([x for x in sorted(sets, key=sorted) if not any(y < x for y in sets)])
    return query


def postings(docs: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """The inverted index, (trigram, doc_id), for the trigrams that any rule asks for."""
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    every = F.array(*map(F.lit, sorted(wanted)))
    return docs.select("doc_id", text.alias("text")) \
        .select(F.explode(F.filter(every, lambda t: F.contains(F.col("text"), t))).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigrams a document holds."""
    def holds(query: list[list[frozenset[str]]]) -> Column:
        held = F.lit(True)
        for choice in query:
            either = F.lit(False)
            for grams in choice:
                either = either | (F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(grams))))) == len(grams))
            held = held & either
        return held

    wanted = {g for query in queries.values() for choice in query for grams in choice for g in grams}
    kinds = F.array_compact(F.array(*[F.when(holds(query), F.lit(kind)) for kind, query in queries.items()]))
    return postings(docs, wanted).groupBy("doc_id").agg(F.collect_set("trigram").alias("grams")) \
        .select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches from left to right: start, order of the rule, kind, end.

    Splitting at the pattern gives what lies between the matches; summed lengths are positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.char_length(x["value"]) >= rule.min_chars, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    every = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(F.regexp_like(text, pattern), every).otherwise(none)


def find_secrets(docs: DataFrame, rules: Iterable[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(doc_id, spans) for every row; spans are sorted by start and then by the order of the rules."""
    rules = list(rules)
    queries = {rule.kind: query for rule in rules if (query := mandatory_trigrams(rule.pattern))}
    docs = docs.select("doc_id", "text")
    likely = candidates(docs, queries).withColumnRenamed("doc_id", "likely_id")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    checked = [spans(text, rule, i) if rule.kind not in queries
               else F.when(F.array_contains("kinds", rule.kind), spans(text, rule, i)).otherwise(none)
               for i, rule in enumerate(rules)]
    return docs.join(likely, docs["doc_id"].eqNullSafe(likely["likely_id"]), "left") \
        .select("doc_id", F.array_sort(F.concat(*checked)).alias("spans"))


def listed(found: Column) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    rows = find_secrets(read_table(spark, base_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return rows.select("doc_id", *[of(rule.kind) for rule in BASE_RULES], F.sha2(listed(base), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))
