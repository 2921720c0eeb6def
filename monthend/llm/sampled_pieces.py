"""SentencePiece encodings sampled without replacement, and decoding.

A text's segmentations are the paths through its lattice of pieces, each as likely as the product of its pieces'
weights. Sampling k of them without replacement is a search for the k paths with the largest Gumbel-perturbed
log-likelihood. An A-star search finds them lazily: a path, once found, is the best of its subtree, and for each of its
pieces the best of all paths that leave it there has a perturbed value of its own, drawn below that of the path. The
next sample leaves at the largest of these values.

No piece reaches from one word into the next, so the lattice is made once for each distinct word of a block of texts.
Every draw depends on the row's key alone, so the samples are the same in any partitioning.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.words import Block, blocks, longer_sums, mix, prefix_hashes, range_hashes, range_sums, with_columns

SAMPLES = 2
#: Bytes of text that share a lattice, which takes several hundred times that in a Python process.
LATTICE_BYTES = 1 << 17
SPACE = "▁"
#: Log-weight of each byte of a character that the vocabulary lacks.
BYTE_WEIGHT = -12.0
_MASK = np.uint64((1 << 20) - 1)
_TABLE_MASK = np.uint64((1 << 18) - 1)
#: Bytes of the character that a byte begins; none if it continues one.
_WIDTH = np.repeat(np.array([1, 0, 2, 3, 4]), [0x80, 0x40, 0x20, 0x10, 0x10])
_PIECES: dict[str, Pieces] = {}


class Pieces:
    """The vocabulary of a byte-pair model file, whose scores only rank the pieces; a piece's weight falls with its rank."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes = [model.id_to_piece(i).encode() for i in every]
        self.byte_ids = np.zeros(256, np.int32)
        texts = []
        for i in every:
            if model.is_byte(i):
                value = int(self.bytes[i][3:5], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes[i] = b""
            else:
                texts.append(i)
        self.texts = dict(enumerate(self.bytes))
        self.by_id = np.array(self.bytes, object)
        whole, parts = self._sums([self.bytes[i] for i in texts])
        # By place in the table, so that the few sums of one place stand next to each other.
        order = np.lexsort((whole, whole & _TABLE_MASK))
        self.sums, ids = whole[order], np.array(texts, np.int32)[order]
        place, first, count = np.unique(self.sums & _TABLE_MASK, return_index=True, return_counts=True)
        self.table, self.most = np.full(int(_TABLE_MASK) + 1, -1, np.int32), int(count.max())
        self.table[place] = first
        ranks = np.argsort(np.lexsort((mix(self.sums), [-model.get_score(int(i)) for i in ids])))
        #: Of the pieces in order of the table, then of all single bytes.
        self.ids, self.weights = np.r_[ids, self.byte_ids], np.r_[-np.log1p(ranks), np.full(256, BYTE_WEIGHT)]
        self.begins = np.zeros(int(_MASK) + 1, np.uint8)  # 1 if a sum may be that of a piece's beginning, 3 if of a whole one
        self.begins[parts & _MASK] = 1
        self.begins[whole & _MASK] = 3

    def find(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the sums are those of pieces, and the number of each one's piece."""
        at = self.table[sums & _TABLE_MASK].astype(np.int64)
        other = np.flatnonzero(self.sums[at] != sums)
        for _ in range(self.most - 1):
            at[other] = np.minimum(at[other] + 1, len(self.sums) - 1)
            other = other[self.sums[at[other]] != sums[other]]
        same = np.ones(len(sums), bool)
        same[other] = False
        same = np.flatnonzero(same)
        return same, at[same]

    @staticmethod
    def _sums(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The range_sums of the texts and of all their beginnings."""
        sizes = np.array([len(x) for x in texts])
        ends = np.cumsum(sizes)
        sums = prefix_hashes(np.frombuffer(b"".join(texts), np.uint8))
        return range_sums(sums, ends - sizes, ends), range_sums(sums, np.repeat(ends - sizes, sizes), np.arange(ends[-1]) + 1)


def _pieces(path: str) -> Pieces:
    """Read once in each Python process."""
    if path not in _PIECES:
        _PIECES[path] = Pieces(path)
    return _PIECES[path]


class Lattice(NamedTuple):
    """The pieces at every byte of a block's distinct words, as edges in order of their begin.

    `begin` and `end` are the nodes of each word in the texts, `words` each text's first word. `key` is an edge's node
    plus the share of paths through the node that take it or an edge before it, `log_rest` the log of the share that take
    another edge.
    """

    words: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    log_share: np.ndarray
    log_rest: np.ndarray
    key: np.ndarray
    first: np.ndarray


def build_lattice(block: Block, pieces: Pieces) -> Lattice:
    data, sums = block.data, prefix_hashes(block.data)
    space = np.zeros(len(data) + 3, bool)
    space[3:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81) if len(data) > 2 else False
    edge = np.zeros(len(data) + 1, bool)
    edge[block.offsets] = True
    start = np.flatnonzero(space[3:] & (edge[:-1] | ~space[:-3]))
    stop = np.r_[start[1:], len(data)] if len(start) else start
    _, some, word = np.unique(range_hashes(sums, start, stop), return_index=True, return_inverse=True)
    size = (stop - start)[some]
    base = np.cumsum(size + 1) - size - 1
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    place, node, left = np.repeat(start[some], size) + offset, np.repeat(base, size) + offset, np.repeat(size, size) - offset

    letters = data[place]
    width = _WIDTH[letters]
    alive, length, found = np.flatnonzero(width), 0, []
    single, sums = np.zeros(len(place), bool), np.zeros(len(alive), np.uint64)
    while len(alive):
        length += 1
        longer = np.flatnonzero(left[alive] >= length)
        alive = alive[longer]
        sums = longer_sums(sums[longer], letters[alive + (length - 1)], length)
        begins = pieces.begins[sums & _MASK]
        whole, may = np.flatnonzero(begins == 3), np.flatnonzero(begins)
        hit, at = pieces.find(sums[whole])
        hit = alive[whole[hit]]
        alive, sums = alive[may], sums[may]
        found.append((hit, np.full(len(hit), length), at))
        single[hit[width[hit] == length]] = True
    # Characters without a piece: one edge for each byte.
    unknown = np.flatnonzero(~single & (width > 0))
    unknown = np.repeat(unknown, width[unknown]) + np.concatenate([np.arange(w) for w in width[unknown].tolist()] or [np.zeros(0, int)]).astype(int)
    found.append((unknown, np.ones(len(unknown), int), len(pieces.sums) + letters[unknown].astype(int)))
    source, length, at = (np.concatenate(x) for x in zip(*found, strict=True))

    order = np.argsort(source, kind="stable")
    source, length, at = source[order], length[order], at[order]
    piece, weight = pieces.ids[at], pieces.weights[at]
    # Total weight of all ways from a node to its word's end, nearest nodes first.
    total = np.full(int((size + 1).sum()), -np.inf)
    total[base + size] = 0.0
    far = left[source]
    order = np.argsort(far.astype(np.uint16) if len(far) and far.max() < 1 << 16 else far, kind="stable")
    begins, ends = node[source], node[source] + length
    near, a, b = begins[order], ends[order], weight[order]
    heads = np.flatnonzero(np.diff(near, prepend=-1))
    nodes = near[heads]
    cuts = np.unique(np.r_[0, np.cumsum(np.bincount(far))])
    groups = np.searchsorted(heads, cuts)
    for i, j, p, q in zip(cuts[:-1].tolist(), cuts[1:].tolist(), groups[:-1].tolist(), groups[1:].tolist(), strict=True):
        total[nodes[p:q]] = np.logaddexp.reduceat(b[i:j] + total[a[i:j]], heads[p:q] - i)
    source = begins
    log_share = np.minimum(weight + total[source + length] - total[source], 0.0)
    share = np.exp(log_share)
    # Beside an edge with more than half, the others are summed: 1 - share would lose very small ones.
    small = np.bincount(source, np.where(share > 0.5, 0.0, share), len(total))
    with np.errstate(divide="ignore"):
        log_rest = np.log(np.where(share > 0.5, small[source], 1.0 - share))
    first = np.r_[0, np.cumsum(np.bincount(source, minlength=len(total)))]
    running = np.r_[0.0, np.cumsum(share)]
    key = source + np.minimum(running[1:] - running[first[source]], 1.0)
    last = first[1:][first[1:] > first[:-1]] - 1
    key[last] = source[last] + 1.0
    return Lattice(np.searchsorted(start, block.offsets), base[word], (base + size)[word], source, source + length, piece, log_share, log_rest, key, first)


def _uniform(seed: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """A draw in (0, 1) for each seed and number."""
    return ((mix(seed + np.atleast_1d(number).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _walk(lattice: Lattice, node: np.ndarray, end: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A random path from each given node to its word's end: rows of (edge, number of the word), in order."""
    active, taken = np.flatnonzero(node < end), []
    at, steps = node[active], np.zeros(len(node), np.int64)
    while len(active):
        aim = at + _uniform(seed[active], len(taken))
        edge = lattice.first[at]
        behind = np.flatnonzero(lattice.key[edge] <= aim)
        while len(behind):
            edge[behind] += 1
            behind = behind[lattice.key[edge[behind]] <= aim[behind]]
        taken.append((edge, active))
        steps[active] += 1
        at = lattice.target[edge]
        more = at < end[active]
        active, at = active[more], at[more]
    path, begin = np.empty((2, int(steps.sum())), np.int64), np.cumsum(steps) - steps
    path[1] = np.repeat(np.arange(len(node)), steps)
    for step, (edge, word) in enumerate(taken):
        path[0, begin[word] + step] = edge
    return path


class _Search:
    """The samples of one text so far, and the best values of the paths that leave them."""

    def __init__(self, lattice: Lattice, seed: int, k: int):
        self.lattice, self.k = lattice, k
        self.seeds = mix(np.uint64(seed & (1 << 64) - 1) ^ mix(np.arange(3 * k + 3, dtype=np.uint64)))
        self.paths: list[np.ndarray] = []
        self.likelihoods: list[float] = []
        self.waiting: list[tuple[float, int, int, tuple[int, ...]]] = []  # -value, path, place, edges taken there
        self.next = (np.zeros((2, 0), np.int64), float(-np.log(-np.log(_uniform(self.seeds[-1], 0)[0]))), 0, ())

    def add(self, tail: np.ndarray) -> None:
        """Completes the path that `leave` began, and values the paths that leave it from there on."""
        head, value, since, taken = self.next
        path = np.concatenate([head, tail], 1)
        shares = self.lattice.log_share[path[0]]
        before = np.cumsum(shares) - shares
        rest = self.lattice.log_rest[path[0, since:]]
        if taken:
            others = self._others(path[0, since], (*taken, path[0, since]))
            rest[0] = np.log(np.exp(self.lattice.log_share[others]).sum()) if len(others) else -np.inf
        open_ = np.flatnonzero(rest > -np.inf)
        waits = np.log(-np.log(_uniform(self.seeds[3 * len(self.paths)], open_))) - before[since:][open_] - rest[open_]
        best = np.argpartition(waits, self.k)[: self.k + 1] if len(waits) > self.k + 1 else np.arange(len(waits))
        for i, wait in zip(open_[best].tolist(), np.logaddexp(-value, waits[best]).tolist(), strict=True):
            heapq.heappush(self.waiting, (wait, len(self.paths), since + i, (*(taken if i == 0 else ()), int(path[0, since + i]))))
        self.paths.append(path)
        self.likelihoods.append(float(shares.sum()))

    def _others(self, edge: int, taken: tuple[int, ...]) -> np.ndarray:
        """The edges that leave the same node as `edge` and are not taken."""
        node = self.lattice.source[edge]
        return np.array([i for i in range(*self.lattice.first[node : node + 2].tolist()) if i not in taken], np.int64)

    def leave(self) -> tuple[int, int] | None:
        """Begins the next best path: the word in which it leaves an earlier one, and the node it goes on from."""
        if not self.waiting:
            return None
        value, parent, at, taken = heapq.heappop(self.waiting)
        path = self.paths[parent]
        word, choices = int(path[1, at]), self._others(path[0, at], taken)
        shares = np.cumsum(np.exp(self.lattice.log_share[choices]))
        draw = _uniform(self.seeds[3 * len(self.paths) + 1], 0)[0] * shares[-1]
        edge = choices[min(int(np.searchsorted(shares, draw)), len(choices) - 1)]
        self.next = (np.concatenate([path[:, :at], [[edge], [word]]], 1), -value, at, taken)
        return word, int(self.lattice.target[edge])


def sample_paths(lattice: Lattice, seeds: list[int], k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to k distinct segmentations, best perturbed value first: pieces, log-likelihood, log of inclusion.

    The inclusion score is the chance that a path is among the samples, given the largest value that is not.
    """
    searches = [_Search(lattice, seed, k) for seed in seeds]
    going = [(text, int(lattice.words[text]), None) for text in range(len(seeds)) if lattice.words[text] < lattice.words[text + 1]]
    for sample in range(k):
        # One walk for the rest of all texts: (text, first word, node in it if not its begin).
        spans = [np.arange(word, lattice.words[text + 1]) for text, word, _ in going]
        words = np.concatenate([*spans, np.zeros(0, np.int64)]).astype(np.int64)
        sizes = np.array([len(x) for x in spans], np.int64)
        starts = np.cumsum(sizes) - sizes
        node = lattice.begin[words].copy()
        if sample:
            node[starts] = [at for _, _, at in going]
        number = words - np.repeat(np.array([lattice.words[text] for text, _, _ in going], np.int64), sizes)
        seed = np.repeat(np.array([searches[text].seeds[3 * sample + 2] for text, _, _ in going], np.uint64), sizes)
        path = _walk(lattice, node, lattice.end[words], mix(seed + number.astype(np.uint64)))
        cuts = np.searchsorted(path[1], np.r_[starts, len(words)])
        path[1] = words[path[1]]
        for (text, _, _), a, b in zip(going, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            searches[text].add(path[:, a:b])
        if sample < k - 1:
            going = [(text, *left) for text, _, _ in going if (left := searches[text].leave())]
    return [
        [(lattice.piece[path[0]], likelihood, _log_inclusion(likelihood + (x.waiting[0][0] if x.waiting else np.inf))) for path, likelihood in zip(x.paths, x.likelihoods, strict=True)]
        for x in searches
    ]


def sample_texts(texts: list[str], keys: list[int], pieces: Pieces, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """The sample_paths of all texts, whose spaces are U+2581; no lattice is kept while the next one is made."""
    drawn = []
    for block in blocks(pa.array(texts, pa.string()), lower=False, size=LATTICE_BYTES):
        drawn += sample_paths(build_lattice(block, pieces), keys[block.first : block.first + len(block.offsets) - 1], k)
    return drawn


def _log_inclusion(x: float) -> float:
    return x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 10.0)))))


_SAMPLES = "array<struct<ids:array<int>,log_likelihood:double,log_inclusion:double>>"


def encode(documents: DataFrame, model: str, k: int = SAMPLES, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`documents` with `samples`, up to k distinct encodings of the whole text drawn without replacement, and `restored`.

    `restored` tells whether the first sample decodes to the text again, which fails only for texts that hold U+2581.

    A text with fewer segmentations has them all; null and empty texts have none. Rows with equal key and text get
    equal samples. Existing columns of the two names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = [SPACE + text.replace(" ", SPACE) if text else "" for text in batch.column(text_col).to_pylist()]
        drawn = sample_texts(texts, batch.column("_key").to_pylist(), _pieces(model), k)
        every = [x for row in drawn for x in row]
        starts = lambda sizes: pa.array(np.cumsum([0, *sizes]), pa.int32())
        ids = pa.ListArray.from_arrays(starts([len(x[0]) for x in every]), pa.array(np.concatenate([np.zeros(0, np.int32), *(x[0] for x in every)])))
        struct = pa.StructArray.from_arrays([ids, *(pa.array([x[i] for x in every], pa.float64()) for i in (1, 2))], ["ids", "log_likelihood", "log_inclusion"])
        restored = [_text(_pieces(model).by_id[row[0][0]].tolist() if row else []) == (text or "") for row, text in zip(drawn, batch.column(text_col).to_pylist(), strict=True)]
        return {"samples": pa.ListArray.from_arrays(starts(map(len, drawn)), struct), "restored": pa.array(restored, pa.bool_())}

    return with_columns(documents.withColumn("_key", F.xxhash64(key_col)), {"samples": _SAMPLES, "restored": "boolean"}, compute).drop("_key")


def _text(pieces: Iterable[bytes]) -> str:
    """The text of consecutive pieces."""
    text = b"".join(pieces).decode("utf-8", "replace")
    return text.replace(SPACE, " ").removeprefix(" ")


def decode(encoded: DataFrame, model: str, ids_col: str, text_col: str) -> DataFrame:
    """`encoded` with the text of the piece ids in `ids_col`; null for null, an existing column `text_col` is replaced.

    Ids outside the vocabulary and control pieces add nothing. Bytes that form no character become U+FFFD.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = [None if ids is None else _text(map(_pieces(model).texts.get, ids, repeat(b""))) for ids in batch.column(ids_col).to_pylist()]
        return {text_col: pa.array(texts, pa.string())}

    return with_columns(encoded, {text_col: "string"}, compute)


def encode_corpus(documents: DataFrame) -> DataFrame:
    """Samples of (doc_id, text) by the model file in the folder that TOKENIZER_DIR names, checked by decoding the first."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(documents.select("doc_id", "text"), model).select("doc_id", "samples", "restored")


def sampled_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampled encodings of every document, and whether the first decodes to the text again."""
    return encode_corpus(spark.read.parquet(f"{sf_dir}/documents.parquet"))
