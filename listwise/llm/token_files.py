"""Writing a corpus as token ids, and reading it back.

Documents are encoded in ascending doc_id order and each ends with an end id. The file format
is a Parquet dataset with one row per chunk of whole documents:

* ``part`` and ``chunk`` order the chunks; ``first_id`` counts the ids of the part before it;
* ``doc_ids`` and ``n_tokens`` index the documents of the chunk;
* ``positions`` says when each of them is trained on, if the writer was told;
* ``planes`` holds the ids: blocks of ``BLOCK_IDS`` ids are transposed into byte planes (all low
  bytes, then all second bytes, ...) and each plane is compressed with zstandard. High bytes
  repeat far more than low ones, so planes compress better than ids. Planes that are zero in a
  whole chunk are left out.

Spark commits the rows of a task as one unit, so a lost executor leaves no broken files, and
the dataset can lie in any store that Spark writes to.

Edge cases: a null or blank text has only the end id. Repeated doc_ids follow each other, ordered
by a hash of their texts and by position; null doc_ids come first. An empty table gives an empty dataset. Other
columns of the input are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ..session import run_folder
from ..sources.tables import read_table
from .words import split_words, spread

END_ID = 1
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
WORDS_AT_ONCE = 256
#: Words of these letters, with or without a full stop or comma, make up most texts.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
#: A task forgets the words it has encoded when it knows this many.
MAX_KNOWN_WORDS = 400_000


class WordEncoder:
    """Ids of distinct words under a vocabulary that drops case and the white space between words.

    White space separates pre-tokens in such a vocabulary, so a text's ids are those of its
    words one after the other, and a word that occurs often is encoded once per task. Words of letters
    only need no normalising and are one pre-token; they pass a tokenizer without these steps.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        plain = json.loads(vocabulary)
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        plain |= {"normalizer": None, "added_tokens": [],
                  "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, byte_level]}}
        self.letters = Tokenizer.from_str(json.dumps(plain))
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        self.stops = {mark: int(self.tokenizer.encode(mark, add_special_tokens=False).ids[0]) for mark in ".,"}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode words of letters, many as one text; each ends with an id that marks a word's end."""
        found, ends, count = [self.ids], [self.bounds], len(self.ids)
        for i in range(0, len(words), WORDS_AT_ONCE):
            group = words[i:i + WORDS_AT_ONCE]
            ids = np.array(self.letters.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids, np.uint32)
            stops = np.flatnonzero(self.ends_word[ids]) + 1
            if len(stops) != len(group):
                raise ValueError("the vocabulary does not mark the ends of words")
            found.append(ids)
            ends.append(count + stops)
            count += len(ids)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids, self.bounds = np.concatenate(found), np.concatenate(ends)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and the bounds of each word's ids."""
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        kept = pc.utf8_lower(words.filter(plain))
        cores = pc.ascii_rtrim(kept, characters=".,").dictionary_encode()
        core = cores.indices.to_numpy(zero_copy_only=False)
        cores = cores.dictionary.to_pylist()
        if len(self.known) > MAX_KNOWN_WORDS:
            self.forget()
        self.learn([w for w in cores if w not in self.known])
        number = np.fromiter(map(self.known.__getitem__, cores), np.int64, len(cores))[core]

        is_plain = plain.to_numpy(zero_copy_only=False)
        rest = [np.array(x.ids, np.uint32) for x in
                self.tokenizer.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)]
        pool = np.concatenate([self.ids, *rest])
        starts, sizes, mark = (np.zeros(len(words), np.int64) for _ in range(3))
        starts[is_plain], sizes[is_plain] = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        sizes[~is_plain] = lengths = np.fromiter(map(len, rest), np.int64, len(rest))
        starts[~is_plain] = len(self.ids) + np.cumsum(lengths) - lengths
        for text, i in self.stops.items():
            mark[is_plain] = np.where(pc.ends_with(kept, text).to_numpy(zero_copy_only=False), i + 1, mark[is_plain])
        bounds = np.concatenate([[0], np.cumsum(sizes + (mark > 0))])
        out = np.empty(bounds[-1], np.uint32)
        to, source = spread(bounds[:-1], sizes), spread(starts, sizes)
        out[to] = pool[source]
        out[bounds[1:][mark > 0] - 1] = mark[mark > 0] - 1
        return out, bounds


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The tokenizers of this worker process; loading them takes longer than many a task."""
    return WordEncoder(vocabulary)


def document_ids(encoder: WordEncoder, texts: pa.Array, end_id: int, at_once: int = 1500) -> Iterator[np.ndarray]:
    """The ids of each text, with the end id; a few texts at a time bound the memory."""
    for first in range(0, len(texts), at_once):
        words = split_words(texts.slice(first, at_once))
        ids, bounds = encoder.encode(words.vocabulary)
        sizes = np.diff(bounds)[words.codes]
        stops = np.concatenate([[0], np.cumsum(sizes)])[words.bounds]
        flat = ids[spread(bounds[words.codes], sizes)]
        for a, b in zip(stops[:-1], stops[1:]):
            yield np.append(flat[a:b], np.uint32(end_id))


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Byte planes of blocks of ids, each compressed; as many per block as the largest id needs."""
    width = max(1, (int(ids.max()).bit_length() + 7) // 8)
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i:i + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK_IDS))
    return [pack(np.ascontiguousarray(block[:, plane]).tobytes()) for block in blocks for plane in range(width)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` has packed."""
    n_blocks = -(-n_ids // BLOCK_IDS)
    width = len(planes) // n_blocks
    out = np.zeros((n_ids, 4), np.uint8)
    unpack = zstandard.ZstdDecompressor().decompress
    for i, plane in enumerate(planes):
        rows = out[i // width * BLOCK_IDS:(i // width + 1) * BLOCK_IDS]
        rows[:, i % width] = np.frombuffer(unpack(plane), np.uint8)
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID,
                      position: str | None = None) -> None:
    """Encode ``docs`` in doc_id order and write the dataset to the new folder ``path``.

    ``vocabulary`` is the JSON text of a tokenizer that drops white space and marks word ends.
    ``position`` names a column of whole numbers, each document's place in the order of training.
    """
    id_type = docs.schema["doc_id"].dataType
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["part", "chunk", "first_id", "n_ids", "doc_ids", "n_tokens", "planes"] + ["positions"] * bool(position)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(shared.value), TaskContext.get().partitionId()
        chunk, first, held, keys, places = 0, 0, [], [], []

        def packed() -> pa.RecordBatch:
            ids = np.concatenate(held)
            values = [part, chunk, first, len(ids), keys, [len(x) for x in held], to_planes(ids), places[:len(keys)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(key_type), pa.list_(pa.int32()),
                     pa.list_(pa.binary()), pa.list_(pa.int64())]
            return pa.record_batch([pa.array([v], k) for v, k, _ in zip(values, kinds, names)], names)

        for batch in batches:
            key_type, size = batch.column(0).type, sum(map(len, held))
            if position:
                places += batch.column(2).to_pylist()
            for key, ids in zip(batch.column(0).to_pylist(), document_ids(encoder, batch.column(1), end_id)):
                held.append(ids)
                keys.append(key)
                size += len(ids)
                if size >= CHUNK_IDS:
                    yield packed()
                    chunk, first, size, held, places, keys = chunk + 1, first + size, 0, [], places[len(keys):], []
        if held:
            yield packed()
        encoder.forget()

    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("chunk", T.IntegerType()),
        T.StructField("first_id", T.LongType()), T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("n_tokens", T.ArrayType(T.IntegerType())),
        T.StructField("planes", T.ArrayType(T.BinaryType())),
        *[T.StructField("positions", T.ArrayType(T.LongType()))] * bool(position)])
    place = [F.col(position).cast("long").alias("position")] if position else []
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), *["position"] * bool(position)]
    docs.select("doc_id", "text", *place).repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(chunks, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document.

    ``ids`` is the document's ids as little-endian unsigned 32-bit integers. Files written with
    positions have a column ``position`` too; sorted by it, the documents are in the order of training.
    """
    chunks = spark.read.parquet(path)
    placed = "positions" in chunks.columns
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each part that the writer made.
    ends = parts.selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS part_start")
    id_type = chunks.schema["doc_ids"].dataType.elementType

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                data = from_planes(row["planes"], row["n_ids"]).tobytes()
                sizes = np.array(row["n_tokens"], np.int64)
                stops = np.cumsum(sizes)
                yield pa.record_batch([
                    pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(row["start"] + stops - sizes), pa.array(sizes),
                    pa.array([data[4 * (b - n):4 * b] for b, n in zip(stops, sizes)], pa.binary()),
                    *[pa.array(row["positions"], pa.int64()) for _ in range(placed)]],
                    ["doc_id", "start", "n_tokens", "ids"] + ["position"] * placed)

    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
                           *[T.StructField("position", T.LongType())] * placed])
    return chunks.join(F.broadcast(ends), "part") \
        .select((F.col("part_start") + F.col("first_id")).alias("start"), "n_ids", "doc_ids", "n_tokens", "planes",
                *["positions"] * placed) \
        .mapInArrow(documents, schema)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, position: str | None = None) -> DataFrame:
    """Write ``docs`` to a new dataset in the shared work folder and read it back.

    ``tokenizer_dir`` holds the vocabulary files; by default the folder in TOKENIZER_DIR.
    ``position`` names the column with each document's place in the order of training, if there is one.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    path = run_folder(spark, "token-files") + "/ids"
    write_token_files(docs, path, vocabulary, position=position)
    return read_token_files(spark, path) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), *["position"] * bool(position))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's ids lie in the token files, with a checksum of the ids."""
    return encode_documents(read_table(spark, base_dir, "documents"))
