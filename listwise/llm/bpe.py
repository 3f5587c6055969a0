"""Encoding texts as BPE tokens and decoding them, by proposing tokens and verifying them.

BPE merges the pieces of a word one pair after the other. Most words need none of that work:

1. Propose: each word is cut greedily into the longest tokens that fit, from left to right.
2. Verify: a cut is what merging gives exactly when merging leaves every pair of neighbouring
   tokens apart. All pairs of a batch are checked together, by undoing the merges next to the
   border from the last to the first and looking for one that would have crossed it.
3. Only words with a pair that fails are merged step by step.

Every distinct word of a task is encoded once. Texts never leave the task that read them.

Edge cases: a null or blank text has no tokens and decodes to an empty text. Repeated rows and
null doc_ids give rows of their own, an empty table an empty result. Very long texts are taken one
at a time. Other columns of the input are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ..sources.tables import read_table
from .words import slices, split_words, spread

NEVER = np.iinfo(np.int32).max
#: Added to the last letter of a word, which differs from the same letter inside a word.
LAST = 0x10000
#: Normalising changes neither the length nor the borders of such words.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch
#: Pieces of up to this many letters are merged together, longer ones alone.
SHORT = 64
#: A task forgets the words it has encoded when it knows this many.
MAX_KNOWN_WORDS = 400_000


class BpeEncoder:
    """Token ids of words under a vocabulary of byte-level BPE that drops white space.

    ``vocabulary`` is the JSON text of such a tokenizer. Its normaliser and the rules that cut texts
    into pieces are applied as they are; the tokens of the pieces are found here.
    """

    def __init__(self, vocabulary: str):
        tokenizer, spec = Tokenizer.from_str(vocabulary), json.loads(vocabulary)
        model, added = spec["model"], spec["added_tokens"]
        if model.get("byte_fallback") or model.get("ignore_merges") or model.get("continuing_subword_prefix") \
                or any(token["normalized"] for token in added):
            raise ValueError("not a plain byte-level BPE vocabulary")
        self.normalize, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {token["content"]: token["id"] for token in added}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special or {"(?!)": 0})) + ")")

        self.suffix, tokens = model["end_of_word_suffix"] or "", model["vocab"]
        self.letters = {self.spelled(token): i for token, i in tokens.items()}
        size = max([*tokens.values(), *self.special.values()]) + 1
        #: The merge that makes a token (-1 for single letters), and the two tokens it joins.
        self.rank, self.left, self.right = np.full(size, -1, np.int32), np.zeros(size, np.int32), np.zeros(size, np.int32)
        pairs = [(tokens[a], tokens[b], tokens[a + b if not self.suffix else a.removesuffix(self.suffix) + b])
                 for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
        a, b, made = np.array(pairs, np.int64).reshape(-1, 3).T
        self.made = made
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), a, b
        if (np.maximum(self.rank[a], self.rank[b]) >= self.rank[made]).any():
            raise ValueError("a merge joins tokens that later merges make")
        self.merges = {(x, y): (rank, z) for rank, (x, y, z) in enumerate(pairs)}
        order = np.argsort(a << 32 | b)
        self.pair_keys, self.pair_ranks = (a << 32 | b)[order], order.astype(np.int32)

        # A token may be proposed if merging its own letters gives it.
        sound = np.ones(size, bool)
        sound[made] = self.apart(a, b, self.rank[made])
        for x, y, z in pairs:
            sound[z] &= sound[x] & sound[y]
        self.longest = ahocorasick.Automaton()
        for text, i in self.letters.items():
            if sound[i]:
                self.longest.add_word(text, i)
        self.longest.make_automaton()
        self.forget()

    def spelled(self, token: str) -> str:
        """A token's letters, the last one marked if it ends a word."""
        if not self.suffix:
            return token
        return self.ending(token.removesuffix(self.suffix)) if token.endswith(self.suffix) and token != self.suffix else token

    def ending(self, letters: str) -> str:
        return letters[:-1] + chr(ord(letters[-1]) + LAST) if self.suffix else letters

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """For neighbouring tokens a and b: whether merging never joins letters across their border.

        ``until`` is the merge at which the check ends. Of equal merges the one further left comes first.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        result = np.ones(len(a), bool)
        last = np.broadcast_to(until, len(a))
        until_a, until_b = last.copy(), last.copy()
        rows = np.arange(len(a))
        while len(rows):
            merge = self.merge_of(a, b)
            crossed = (merge < until_a) & (merge <= until_b) & (merge < last[rows])
            result[rows[crossed]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            undo_a = made_a > made_b
            until_a, until_b = np.where(undo_a, made_a, until_a), np.where(undo_a, until_b, made_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            go_on = ~crossed & (np.maximum(made_a, made_b) >= 0)
            rows, a, b, until_a, until_b = (x[go_on] for x in (rows, a, b, until_a, until_b))
        return result

    def merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of the merge that joins each a with its b, NEVER if there is none."""
        if not len(self.pair_keys):
            return np.full(len(a), NEVER, np.int32)
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merged_together(self, pieces: list[str]) -> list[list[int]]:
        """The tokens of many short pieces; each round makes the next merge of every piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.fromiter((self.letters[c] for text in pieces for c in text), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(pieces)), sizes)
        result: list[list[int]] = [[]] * len(pieces)

        def ranks(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(ids) - 1)
            return np.where((owner[at] == owner[after]) & (after > at), self.merge_of(ids[at], ids[after]), NEVER)

        rank = ranks(np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NEVER
            for i, start, size in zip(owner[starts[done]].tolist(), starts[done].tolist(), sizes[done].tolist()):
                result[i] = ids[start:start + size].tolist()
            at = np.flatnonzero(rank == np.repeat(np.where(done, -1, lowest), sizes))
            at = at[np.diff(owner[at], prepend=-1) > 0]
            ids[at] = self.made[rank[at]]
            keep = np.repeat(~done, sizes)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            changed = moved[at]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            rank[changed] = ranks(changed)
        return result

    def merged(self, letters: str) -> list[int]:
        """The tokens of one piece by merging, always the pair whose merge comes first."""
        ids: list[int | None] = [self.letters[c] for c in letters]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids)))
        merges = self.merges
        due = [(merges[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapify(due)
        while due:
            (rank, made), i = heappop(due)
            j = after[i]
            if j == len(ids) or merges.get((ids[i], ids[j])) != (rank, made):
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = made, None, after[j]
            before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], made if b == i else ids[b]) in merges:
                    heappush(due, (merges[ids[a], ids[b]], a))
        return [i for i in ids if i is not None]

    def pieces(self, word: str) -> list[str | int]:
        """The pieces that are merged on their own, and the ids of special tokens between them."""
        found: list[str | int] = []
        for part in self.special_pattern.split(word):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found += [self.ending(text) for text, _ in self.cut(self.normalize(part))]
        return found

    def all_pieces(self, words: list[str]) -> tuple[list[str | int], np.ndarray]:
        """The pieces of all words, and how many each word has; words of plain letters are cut in one go."""
        plain = np.fromiter((PLAIN(w) is not None and not self.special_pattern.search(w) for w in words), bool, len(words))
        joined = [w for w, is_plain in zip(words, plain) if is_plain]
        ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)) + 1)
        cut = self.cut(self.normalize(" ".join(joined)))
        word_of = np.searchsorted(ends, np.fromiter((at for _, (at, _) in cut), np.int64, len(cut)), "right")
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.bincount(word_of, minlength=len(joined))
        others = [self.pieces(w) for w, is_plain in zip(words, plain) if not is_plain]
        counts[~plain] = np.fromiter(map(len, others), np.int64, len(others))
        pieces = np.empty(int(counts.sum()), object)
        is_plain = np.repeat(plain, counts)
        pieces[is_plain] = [self.ending(text) for text, _ in cut]
        pieces[~is_plain] = [p for found in others for p in found]
        return pieces.tolist(), counts

    def learn(self, words: list[str]) -> None:
        """Encode new words: propose, verify, and merge what fails."""
        pieces, n_pieces = self.all_pieces(words)
        is_text = np.fromiter((isinstance(p, str) for p in pieces), bool, len(pieces))
        coded = pa.array([p for p in pieces if isinstance(p, str)], pa.string()).dictionary_encode()
        texts, text_of = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        hits = np.array([*self.propose(texts)], np.int64).reshape(-1, 2)
        ids, of = hits[:, 1], np.searchsorted(ends, hits[:, 0], "right")

        inner = np.flatnonzero(of[1:] == of[:-1])
        pairs, which = np.unique(ids[inner] << 32 | ids[inner + 1], return_inverse=True)
        failing = np.unique(of[inner[~self.apart(pairs >> 32, pairs & 0xFFFFFFFF)[which]]])
        short = np.fromiter((len(texts[i]) <= SHORT for i in failing), bool, len(failing))
        failing = np.concatenate([failing[short], failing[~short]])
        repaired = self.merged_together([texts[i] for i in failing[:short.sum()]]) + [self.merged(texts[i]) for i in failing[short.sum():]]

        # Each distinct piece's tokens in a row; special tokens follow as pieces of their own.
        special = [p for p in pieces if not isinstance(p, str)]
        keep = np.isin(of, failing, invert=True)
        owner = np.concatenate([of[keep], np.repeat(failing, [len(r) for r in repaired]), len(texts) + np.arange(len(special))]).astype(np.int64)
        pool = np.concatenate([ids[keep], np.array([i for r in repaired for i in r] + special, np.int64)])[np.argsort(owner, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts) + len(special)))])
        piece = np.empty(len(pieces), np.int64)
        piece[is_text], piece[~is_text] = text_of, len(texts) + np.arange(len(special))
        sizes = starts[piece + 1] - starts[piece]
        ids = pool[spread(starts[piece], sizes)]
        stops = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(n_pieces)]
        self.bounds = np.concatenate([self.bounds, len(self.ids) + stops])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))

    def propose(self, texts: list[str]) -> Iterator[tuple[int, int]]:
        """(last letter, token) of the longest tokens from left to right, over all texts in one go."""
        if self.suffix:
            return self.longest.iter_long("".join(texts))
        starts = np.cumsum([0, *map(len, texts)])
        return ((start + at, i) for start, text in zip(starts, texts) for at, i in self.longest.iter_long(text))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids begin and end."""
        words = split_words(texts)
        distinct = words.vocabulary.to_pylist()
        if len(self.known) > MAX_KNOWN_WORDS:
            self.forget()
        new = [w for w in distinct if w not in self.known]
        if new:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.codes]
        sizes = self.bounds[number + 1] - self.bounds[number]
        return self.ids[spread(self.bounds[number], sizes)], np.concatenate([[0], np.cumsum(sizes)])[words.bounds]


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> BpeEncoder:
    """The encoder of this worker process; building it takes longer than many a task."""
    return BpeEncoder(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and the token ids of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for first, size in slices(batch.column(1)):
                ids, bounds = encoder.encode(batch.column(1).slice(first, size))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.record_batch([batch.column(0).slice(first, size), lists], ["doc_id", "ids"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The input with a column ``text``: the tokens put together as the vocabulary's decoder does it.

    Without a decoder the tokens stand as they are in the vocabulary, with spaces between them.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(shared.value)
        names = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        for batch in batches:
            ids = batch.column("ids")
            for first in range(0, len(batch), 1000):
                part = ids.slice(first, 1000)
                offsets = pc.subtract(part.offsets, part.offsets[0])
                lists = pa.ListArray.from_arrays(offsets, tokens.take(part.flatten()))
                if tokenizer.decoder is None:
                    texts = pc.binary_join(lists, " ")
                else:
                    texts = pa.array([tokenizer.decoder.decode(x) for x in lists.to_pylist()], pa.string())
                yield pa.record_batch([*batch.slice(first, 1000).columns, texts], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))


def read_vocabulary(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file's text; the folder is by default the one in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def round_trip_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(read_table(spark, base_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
