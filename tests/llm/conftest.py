import random

import pytest

#: Columns that the operators make themselves; an input may have them already.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size int, shard string, key string, "
          "row_key string, score double, kept string, position int, slot int, fingerprint string")


def made_up_corpus() -> list[tuple]:
    """Documents made up for the tests: copies, edited copies, shared lines and passages, odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared_line, passage = "This notice stands in many documents.", prose(120)
    texts = [prose(rng.randint(1, 150)) for _ in range(60)]
    texts += [f"{prose(30)}\n{'  ' * (i % 2)}{shared_line.upper() if i % 3 else shared_line}\n{prose(20)}" for i in range(12)]
    texts += [f"{prose(5 + i)} {passage} {prose(9)}" for i in range(6)]
    base = prose(300)
    texts += [base, base.replace(" ", "\n", 3), base, base + " end", "For " * 900, "For " * 700]
    texts += [None, "", "   ", "\n\n", "x", "ÀÉ ça va", "a b", "İstanbul ﬁn 日本語 <|endoftext|> it's", prose(20_000)]
    rows = [(i, text, "xx", f"s{i % 4}" if i % 9 else None, None, 1, "s", "k", "r", 0.5, "k", 3, 9, "f") for i, text in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, base, None, None, None) + (None,) * 9, (None, texts[0], "xx", "s1", 5) + (None,) * 9,
                   (5, "another text under a known id", "xx", "s1", 5) + (None,) * 9]


@pytest.fixture(scope="session")
def corpus():
    return [(row[0], row[1], row[3]) for row in made_up_corpus()]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(made_up_corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def null_first(row):
    return tuple((value is not None, value) for value in row)


@pytest.fixture(scope="session")
def same_rows():
    def check(found, expected):
        assert sorted(map(tuple, found), key=null_first) == sorted(map(tuple, expected), key=null_first)
    return check
