"""Byte-level byte-pair encoding and decoding with a file of token ranks.

A text is split into pieces by a pattern, and the bytes of each piece are merged pair by pair, lowest rank first and
leftmost among equals. This is done for all different pieces of some texts at once: pieces of about the same length are
the padded rows of a matrix, and each round merges one pair in every row, which makes all rows shorter by one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.words import mix, with_columns

#: Contractions, then letters, digits or other characters with a space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters whose pieces are encoded together.
SECTION = 1 << 21
#: Bytes from which on a piece has no row but an array of its own.
LONG_PIECE = 256
#: Pieces whose ids a process remembers; beyond it forgets the older half.
REMEMBERED = 400_000
_CELLS = 1 << 20
_PAD = (1 << 31) - 1
_NONE = np.int64(1 << 40)
_FREE = np.int64(-1)
_CUT = regex.compile(r"\S\s")
_VOCABULARIES: dict[tuple[str, str], Vocabulary] = {}


class Vocabulary:
    """Tokens with their ranks, which are their ids, and the rank of every pair of tokens that makes another one."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(self.ranks.get(x[:i]), self.ranks.get(x[i:]), rank) for x, rank in self.ranks.items() for i in range(1, len(x))]
        left, right, made = np.array([x for x in pairs if x[0] is not None and x[1] is not None], np.int64).reshape(-1, 3).T
        self._fill(left << 32 | right, made)

    def _fill(self, keys: np.ndarray, values: np.ndarray) -> None:
        """An open hash table: a key stands at its slot or behind it, with no free slot between."""
        self.mask = np.int64((1 << (4 * len(keys)).bit_length()) - 1)
        self.keys, self.values = np.full(self.mask + 1, _FREE), np.zeros(self.mask + 1, np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == _FREE)
            free = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[free]], self.values[slot[free]] = keys[free], values[free]
            rest = np.delete(np.arange(len(keys)), free)
            keys, values, slot = keys[rest], values[rest], slot[rest] + 1 & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys.astype(np.uint64)).view(np.int64) & self.mask

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; _NONE for those that make no token."""
        keys = (left << 32 | right).ravel()
        out, slot, at = np.full(keys.shape, _NONE), self._slot(keys), np.arange(len(keys))
        while len(at):
            found = self.keys[slot]
            same = found == keys[at]
            out[at[same]] = self.values[slot[same]]
            further = ~same & (found != _FREE)
            at, slot = at[further], slot[further] + 1 & self.mask
        return out.reshape(left.shape)

    def _merge_rows(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges every row of a matrix padded with _PAD; yields finished rows and their numbers."""
        number, ranks = np.arange(len(tokens)), self.pair_ranks(tokens[:, :-1], tokens[:, 1:])
        while len(tokens):
            least = ranks.min(1, initial=_NONE)
            over = least == _NONE
            if over.any():
                yield number[over], tokens[over]
                number, tokens, ranks, least = (x[~over] for x in (number, tokens, ranks, least))
                continue
            rows, at, width = np.arange(len(tokens)), ranks.argmin(1), tokens.shape[1]
            tokens[rows, at] = least
            kept = np.ones(tokens.shape, bool)
            kept[rows, at + 1] = False
            tokens = tokens[kept].reshape(-1, width - 1)
            kept = np.ones(ranks.shape, bool)
            kept[rows, at] = False
            ranks = ranks[kept].reshape(-1, width - 2)
            for change, place in ((at > 0, at - 1), (at < width - 2, at)):
                row, place = rows[change], place[change]
                ranks[row, place] = self.pair_ranks(tokens[row, place], tokens[row, place + 1])

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merges one long piece. A round merges the lowest pair at all places, up to one that makes an even lower pair."""
        ranks = self.pair_ranks(tokens[:-1], tokens[1:])
        while len(ranks) and (least := ranks.min()) < _NONE:
            at = np.flatnonzero(ranks == least)
            number = np.arange(len(at))
            # Where such pairs overlap, each merge takes the next one's first token away.
            at = at[(number - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, number, 0))) % 2 == 0]
            around = np.r_[tokens, _PAD, _PAD]
            before = np.where(np.diff(at, prepend=-3) == 2, least, around[at - 1])
            lower = (self.pair_ranks(before, np.full(len(at), least)) < least) & (at > 0) | (self.pair_ranks(np.full(len(at), least), around[at + 2]) < least)
            at = at[: int(lower.argmax()) + 1] if lower.any() else at
            tokens[at] = least
            tokens, ranks = np.delete(tokens, at + 1), np.delete(ranks, at)
            place = at - np.arange(len(at))
            place = np.unique(np.r_[place - 1, place])
            place = place[(place >= 0) & (place < len(ranks))]
            ranks[place] = self.pair_ranks(tokens[place], tokens[place + 1])
        return tokens

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        out, rest = {}, []
        for piece in pieces:
            data = piece.encode()
            rank = self.ranks.get(data)
            if rank is not None:
                out[piece] = rank.to_bytes(4, "little")
            elif len(data) >= LONG_PIECE:
                out[piece] = self._merge_long(self.bytes[np.frombuffer(data, np.uint8)]).astype("<u4").tobytes()
            else:
                rest.append((len(data), piece, data))
        rest.sort(key=lambda x: x[0])
        sizes = np.array([x[0] for x in rest], np.int64)
        first = 0
        while first < len(rest):
            # Rows of a matrix are at most half padding.
            last = min(int(np.searchsorted(sizes, 2 * sizes[first], "right")), first + max(1, _CELLS // int(2 * sizes[first])))
            inside = np.arange(sizes[last - 1]) < sizes[first:last, None]
            tokens = np.full(inside.shape, _PAD, np.int64)
            tokens[inside] = self.bytes[np.frombuffer(b"".join(x[2] for x in rest[first:last]), np.uint8)]
            for number, merged in self._merge_rows(tokens):
                filled = merged != _PAD
                data, ends = merged[filled].astype("<u4").tobytes(), 4 * np.cumsum(filled.sum(1))
                for i, a, b in zip((number + first).tolist(), [0, *ends.tolist()], ends.tolist(), strict=False):
                    out[rest[i][1]] = data[a:b]
            first = last
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        out, waiting, size = [[] for _ in texts], [], 0

        def finish() -> None:
            known, new = self.known, set()
            for _, pieces in waiting:
                new.update(pieces)
            new.difference_update(known)
            known |= self.encode_pieces(new)
            for row, pieces in waiting:
                out[row].append(b"".join(map(known.__getitem__, pieces)))
            waiting.clear()
            surplus = list(islice(known, len(known) // 2)) if len(known) > REMEMBERED else []
            for piece in (*surplus, *(x for x in new if len(x) > LONG_PIECE // 4)):
                known.pop(piece, None)

        for row, text in enumerate(texts):
            for section in _sections(text):
                waiting.append((row, self.split(section)))
                size += len(section)
                if size >= SECTION:
                    finish()
                    size = 0
        finish()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all tokens; ids outside the vocabulary add nothing."""
        numbers = np.frombuffer(ids, "<u4")
        parts = (numbers[k : k + SECTION].tolist() for k in range(0, len(numbers), SECTION))
        return b"".join(b"".join(map(self.tokens.get, part, repeat(b""))) for part in parts)


def _sections(text: str) -> Iterator[str]:
    """A long text in parts that split into the same pieces, as no piece goes on with white space after other characters."""
    start = 0
    while len(text) - start > SECTION and (cut := _CUT.search(text, start + SECTION)):
        yield text[start : cut.end() - 1]
        start = cut.end() - 1
    yield text[start:]


def vocabulary(path: str, pattern: str = PATTERN) -> Vocabulary:
    """Read once in each Python process."""
    if (path, pattern) not in _VOCABULARIES:
        _VOCABULARIES[path, pattern] = Vocabulary(path, pattern)
    return _VOCABULARIES[path, pattern]


def encode(documents: DataFrame, path: str, text_col: str = "text", ids_col: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """`documents` with `ids_col`, the ids of the whole text as little-endian 32-bit integers in one binary value.

    Null and empty texts have no ids. `path` is a file of base64 tokens and ranks that all executors can read. Names of
    special tokens are ordinary text. An existing column `ids_col` is replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {ids_col: pa.array(vocabulary(path, pattern).encode([x or "" for x in batch.column(text_col).to_pylist()]), pa.binary())}

    return with_columns(documents, {ids_col: "binary"}, compute)


def decode(encoded: DataFrame, path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """`encoded` with `bytes_col`, the UTF-8 bytes of the ids in `ids_col`; null for null. An existing column is replaced."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        known = vocabulary(path)
        return {bytes_col: pa.array([None if x is None else known.decode(x) for x in batch.column(ids_col).to_pylist()], pa.binary())}

    return with_columns(encoded, {bytes_col: "binary"}, compute)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes every document with the ranks in the folder that TOKENIZER_DIR names: checksums of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), path).drop("text")
    summed = encoded.select("doc_id", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    return decode(summed, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
