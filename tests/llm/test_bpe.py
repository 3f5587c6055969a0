import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listwise.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.BpeEncoder(vocabulary)


def ids_of(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=30), st.text("aeinst'<|>. ", max_size=40), st.text("=-!é日ß́😀 ", max_size=20)), max_size=5))
def test_ids_are_those_of_step_by_step_merging(encoder, library, texts):
    assert ids_of(encoder, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_special_tokens_and_long_pieces(encoder, library):
    rng = random.Random(3)
    texts = ["a<|endoftext|>b <|startoftext|>", "x" * 5000, "".join(rng.choice("aeinst") for _ in range(30_000)), "it's 123", "\x1c a\x00"]
    assert ids_of(encoder, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_exact_merging_alone_gives_the_same(encoder):
    words = ["tokenizations", "aaaaaaaa", "rstlne", "q"]
    pieces = [encoder.ending(w) for w in words]
    assert encoder.merged_together(pieces) == [encoder.merged(p) for p in pieces] == ids_of(encoder, words)


def test_round_trip_of_documents(spark, docs, no_docs, corpus, vocabulary, library, same_rows):
    def expected(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return ids, library.decode(ids, skip_special_tokens=False)

    encoded = bpe.encode_texts(docs, vocabulary)
    found = bpe.decode_ids(encoded, vocabulary).collect()
    same_rows([(r["doc_id"], str(r["ids"]), r["text"]) for r in found],
              [(i, str(expected(t)[0]), expected(t)[1]) for i, t, _ in corpus])
    assert bpe.decode_ids(bpe.encode_texts(no_docs, vocabulary), vocabulary).collect() == []


def test_digests(spark, odd, library):
    rows = {r["doc_id"]: r for r in bpe.round_trip_digests(spark, odd).collect()}
    texts = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").limit(200).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tuple(rows[doc_id])[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
