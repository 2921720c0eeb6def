"""Benchmark decontamination with a generalised suffix automaton of the test items.

The items' words form one automaton (`SuffixAutomaton`). Each document's words stream through it; the state reached
after a word tells the longest run of words, ending there, that also stands in some item. A run of `window` words or
more is a leak, and so is a whole item that is shorter than the window. Only stretches of words that all occur in the
items can hold a leak, so the automaton reads just those.

Items come in groups of at most `GROUP_CHARS` characters. Each group has an automaton of bounded size that is sent to
all tasks, and reads all documents; documents are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.words import PUNCTUATION, blocks, find_words, with_columns

GROUP_CHARS = 1_000_000
WINDOW = 13
#: Words of a benchmark passage that may stay in a document that is otherwise clean.
LONGEST_LEAK = 30


class SuffixAutomaton:
    """Every run of words of the items, with the items it stands in; an item is (id, number of its text)."""

    def __init__(self, items: dict[tuple[str, int], list[int]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[tuple[str, int]]] = [set()]
        whole: dict[int, set[tuple[str, int]]] = {}
        for item, words in items.items():
            state = 0
            for word in words:
                state = self._extend(state, word)
                self.items[state].add(item)
            if 0 < len(words) < window:
                whole.setdefault(state, set()).add(item)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            self.items[self.link[state]] |= self.items[state]
        #: For each state, the short items that its words end with, as (number of words, items).
        self.short: list[tuple] = [()] * len(self.next)
        for state in order:
            own = ((self.length[state], frozenset(whole[state])),) if state in whole else ()
            self.short[state] = own + self.short[self.link[state]]
        self.shortest = min([window] + [len(words) for words in items.values() if words])
        self.vocabulary = np.unique(np.array([w for words in items.values() for w in words], np.uint64))

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the words of `state` and `word`, apart from the longer runs that share `target`."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def leaks(self, words: list[int]) -> tuple[list[tuple[int, int]], set[tuple[str, int]]]:
        """The word ranges of `words` that are leaks, in order of their ends, and the items they come from."""
        state = matched = 0
        found, items = [], set()
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched >= self.window:
                inner = state
                while self.length[self.link[inner]] >= self.window:
                    inner = self.link[inner]
                found.append((at - self.window, at))
                items |= self.items[inner]
            for length, short in self.short[state]:
                if length <= matched:
                    found.append((at - length, at))
                    items |= short
        return found, items


def _item_groups(benchmark: DataFrame, id_col: str, text_col: str):
    """The items' words by item id, in groups of bounded size."""
    group, size = {}, 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if not text:
            continue
        block = next(blocks(pa.array([text])))
        group.setdefault(item, []).append(find_words(block, PUNCTUATION).hash.tolist())
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = {}, 0
    yield group


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """`documents` with n_words, leak_spans (word ranges [from, to), merged, in order) and leak_items (item ids, sorted).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A null text has no words;
    an item without words leaks nothing, one without an id is in leak_spans only; items that share an id count as one item
    with several texts. Repeated
    documents are each judged alone. Columns that already have one of the three names are replaced.
    """
    found = documents.withColumns({"leak_spans": F.array().cast("array<struct<from:int,to:int>>"), "leak_items": F.array().cast("array<string>"), "n_words": F.lit(0).cast("long")})
    for group in _item_groups(benchmark, item_col, item_text_col):
        found = _add_leaks(found, group, window, text_col)
    return found


def _add_leaks(documents: DataFrame, group: dict[str, list[list[int]]], window: int, text_col: str) -> DataFrame:
    texts = {(item, k): words for item, several in group.items() for k, words in enumerate(several)}
    shared = documents.sparkSession.sparkContext.broadcast(texts)
    built: list[SuffixAutomaton] = []

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not built:  # once a task
            built.append(SuffixAutomaton(shared.value, window))
        machine = built[0]
        spans, items = batch.column("leak_spans").to_pylist(), batch.column("leak_items").to_pylist()
        counts = []
        for block in blocks(batch.column(text_col)):
            words = find_words(block, PUNCTUATION)
            counts.append(np.diff(words.first))
            for row, start, end in _known_runs(words, machine):
                ranges, which = machine.leaks(words.hash[start:end].tolist())
                if ranges:
                    shift, k = start - words.first[row], block.first + row
                    spans[k] = _merge([(x["from"], x["to"]) for x in spans[k]] + [(a + shift, b + shift) for a, b in ranges])
                    items[k] = sorted({*items[k], *(item for item, _ in which if item is not None)})
        return {
            "leak_spans": pa.array(spans, batch.column("leak_spans").type),
            "leak_items": pa.array(items, batch.column("leak_items").type),
            "n_words": pa.array(np.concatenate([*counts, []]).astype(np.int64)),
        }

    return with_columns(documents, {"leak_spans": "array<struct<from:int,to:int>>", "leak_items": "array<string>", "n_words": "long"}, compute)


def _known_runs(words, machine: SuffixAutomaton):
    """(row, first word, end) of the stretches of words that all stand in the items and are long enough for a leak."""
    if not len(words.hash) or not len(machine.vocabulary):
        return
    at = np.searchsorted(machine.vocabulary, words.hash)
    known = machine.vocabulary[np.minimum(at, len(machine.vocabulary) - 1)] == words.hash
    edge = np.zeros(len(known) + 1, bool)
    edge[words.first] = True
    begins = known & np.r_[True, ~known[:-1] | edge[1:-1]]
    ends = known & np.r_[~known[1:] | edge[1:-1], True]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = end - start >= machine.shortest
    start, end = start[long], end[long]
    yield from zip((np.searchsorted(words.first, start, "right") - 1).tolist(), start.tolist(), end.tolist())


def _merge(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1]["to"]:
            merged[-1]["to"] = max(merged[-1]["to"], end)
        else:
            merged.append({"from": start, "to": end})
    return merged


def judged(leaks: DataFrame, coverage_percent: int = 5) -> DataFrame:
    """Adds n_hit (words inside leaks) and contaminated: some are, and they reach the share of all words."""
    n_hit = F.aggregate("leak_spans", F.lit(0).cast("long"), lambda n, x: n + x["to"] - x["from"])
    return leaks.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * coverage_percent))


def remove_leaks(leaks: DataFrame, longest: int = LONGEST_LEAK, coverage_percent: int = 5, text_col: str = "text") -> DataFrame:
    """The documents of `find_leaks` with clean_text, from which the leaks beyond a limit are cut.

    These are the leaks of more than `longest` words, and all leaks of a contaminated document. A cut takes a leak's words
    and what stands between them; the separators around it stay. Other texts, null ones too, are as they were.
    """
    beyond = F.when(F.col("contaminated"), F.col("leak_spans")).otherwise(F.filter("leak_spans", lambda x: x["to"] - x["from"] > longest))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, cuts = batch.column(text_col).to_pylist(), batch.column("_cuts").to_pylist()
        for row in (i for i, spans in enumerate(cuts) if spans):
            words, data, kept, at = find_words(next(blocks(pa.array([texts[row]]))), PUNCTUATION), texts[row].encode(), [], 0
            for span in cuts[row]:
                kept.append(data[at : words.start[span["from"]]])
                at = words.end[span["to"] - 1]
            texts[row] = b"".join([*kept, data[at:]]).decode()
        return {"clean_text": pa.array(texts, pa.string())}

    return with_columns(judged(leaks, coverage_percent).withColumn("_cuts", beyond), {"clean_text": "string"}, compute).drop("_cuts")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many of its words repeat benchmark passages, from how many items, and whether it is contaminated."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = judged(find_leaks(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"), "contaminated",
    )
