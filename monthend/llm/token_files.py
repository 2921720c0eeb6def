"""Token ids in compressed files that give back single documents quickly.

A folder holds two Parquet tables. `dictionary` has one zstandard dictionary, trained on the serialised ids of a
sample, and its hash. `blocks` has the documents in ascending order of id, some hundred to a row: each document's ids
are compressed on their own with the dictionary, and the row keeps where each frame begins, so that one short document
is read without unpacking its neighbours. The blocks carry the dictionary's hash, which reading checks.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthend.session import shared_dir

TRAINING_ROWS = 2_000
DICTIONARY_BYTES = 1 << 16
BLOCK_ROWS = 512
BLOCK_BYTES = 4 << 20
CACHED_WORDS = 1_000_000
#: Characters next to which white space always separates tokens: ASCII and precomposed Latin letters.
_UNUSUAL = re.compile("[^\t\n\r -~¡-¬®-įı-ɏ]")

#: Byte-level vocabularies write a byte without a printable Latin-1 character as the next free one from 256 on.
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
#: Stands between the ids of two chunks; no id is that large.
_BREAK = b"\xff" * 8


class WordEncoder:
    """Encodes texts with a tokenizer of split words, remembering the ids of words it has seen.

    It takes tokenizer files whose text is lower-cased, split by one pattern and then encoded word by word. The pattern
    is read from the file. Texts with unusual characters, which might combine across words, go to the tokenizer whole,
    and so do texts with an added token of the file, which is one id and no word.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(steps[0]["pattern"]["Regex"] + "|\n").findall
        self.known: dict[str, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content for token in added if not token.normalized]
        self.added_normalized = [self._normalized(token.content) for token in added if token.normalized]

    def _normalized(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _has_added(self, text: str) -> bool:
        if any(token in text for token in self.added):
            return True
        return bool(self.added_normalized) and any(token in self._normalized(text) for token in self.added_normalized)

    def _word(self, word: str) -> bytes:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Remembers the ids of new chunks, which stand between two white spaces; beyond CACHED_WORDS forgets the older half."""
        if len(self.known) > CACHED_WORDS:
            for old in set(islice(self.known, len(self.known) // 2)).difference(chunks):
                del self.known[old]
        new = list(chunks.difference(self.known))
        if not new:
            return
        # Chunks differ by capitals and punctuation more than by words. A word is a chunk too, so it is remembered as one.
        words = self.words("\n".join(new).lower())
        self.known["\n"] = _BREAK
        self.known.update((word, self._word(word)) for word in set(words).difference(self.known))
        self.known.update(zip(new, b"".join(map(self.known.__getitem__, words)).split(_BREAK), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        whole = [bool(_UNUSUAL.search(text)) or self._has_added(text) for text in texts]
        split = [() if alone else text.split() for text, alone in zip(texts, whole, strict=True)]
        self._learn(set(chain.from_iterable(split)))
        ids = self.known.__getitem__
        out = [b"".join(map(ids, chunks)) for chunks in split]
        alone = [i for i, x in enumerate(whole) if x]
        for i, found in zip(alone, self.tokenizer.encode_batch_fast([texts[i] for i in alone], add_special_tokens=False), strict=True):
            out[i] = np.array(found.ids, "<u4").tobytes()
        return out


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One for each Python process, so that tasks share what they remember."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _serialised(documents: DataFrame, tokenizer: str, end_id: int, pack) -> DataFrame:
    """(doc_id, n_tokens, frame) with each document's ids as bytes, packed by what `pack()` returns in the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packed, end = _encoder(tokenizer), pack(), end_id.to_bytes(4, "little")
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                ids = [np.frombuffer(x + end, "<u4") for x in encoder.encode([t or "" for t in batch.column(1).to_pylist()])]
                # Ids below 65,536 take two bytes; the first byte of a document says how many.
                data = [packed(b"\2" + x.astype("<u2").tobytes() if x.max() < 1 << 16 else b"\4" + x.tobytes()) for x in ids]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, ids), pa.int64()), pa.array(data, pa.binary())], names=["doc_id", "n_tokens", "frame"])

    return documents.mapInArrow(run, "doc_id long, n_tokens long, frame binary")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for the samples; empty if they are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> None:
    """Encodes the whole texts of (doc_id, text) and writes them to the new folder `folder`.

    A null or empty text has only the end id. Repeated ids are all kept, next to each other. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).distinct()
    sample = _serialised(documents.join(F.broadcast(chosen), "doc_id"), tokenizer, end_id, lambda: bytes)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = train_dictionary([x for batch in batches for x in batch.column(0).to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array([hashlib.sha256(data).hexdigest()]), pa.array([data], pa.binary())], names=["hash", "data"])

    sample.select("frame").coalesce(1).mapInArrow(learn, "hash string, data binary").write.parquet(f"{folder}/dictionary")
    digest, data = spark.read.parquet(f"{folder}/dictionary").first()
    data = bytes(data)
    # Kept in the input's order first, as sorting reads its input twice.
    _serialised(documents, tokenizer, end_id, lambda: zstandard.ZstdCompressor(level=3, dict_data=_dictionary(data)).compress).write.option("compression", "none").parquet(f"{folder}/unsorted")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, rows, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            ids, counts, frames = zip(*rows, strict=True)
            ends = np.cumsum([len(x) for x in frames])
            values = [[part], [start], [digest], [ids], [counts], [ends], [b"".join(frames)]]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(values, _BLOCK.types, strict=True)], schema=_BLOCK)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows.append(row)
                size += len(row[2])
                if len(rows) == BLOCK_ROWS or size >= BLOCK_BYTES:
                    yield block()
                    start, rows, size = start + sum(x[1] for x in rows), [], 0
        if rows:
            yield block()

    frames = spark.read.parquet(f"{folder}/unsorted")
    # By id and length alone: Spark sends a sample of the keys that it splits by to its driver.
    ordered = frames.repartitionByRange("doc_id", "n_tokens").sortWithinPartitions("doc_id", "n_tokens", "frame")
    ordered.mapInArrow(gather, "part int, start long, dictionary string, doc_ids array<long>, counts array<long>, ends array<long>, frames binary").write.option("compression", "none").parquet(f"{folder}/blocks")


_BLOCK = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("frames", pa.binary()),
])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: start counts all ids before it, ids are little-endian 32-bit."""
    digest, data = spark.read.parquet(f"{folder}/dictionary").first()
    data = bytes(data)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each partition that wrote: how many ids come before its first.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("part").collect()
    before = dict(zip([row.part for row in sizes], np.cumsum([0] + [row.n for row in sizes]).tolist(), strict=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(data)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError(f"a block was written with dictionary {row['dictionary']}, the folder has {digest}")
                cuts = [0, *row["ends"]]
                plain = [unpack(row["frames"][a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
                ids = [np.frombuffer(x, f"<u{x[0]}", offset=1).astype("<u4").tobytes() for x in plain]
                starts = before[row["part"]] + row["start"] + np.cumsum([0, *row["counts"][:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["counts"], pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files and reads them back: place, number and checksum of each one's ids."""
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
