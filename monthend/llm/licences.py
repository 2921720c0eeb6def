"""Licence notices found through a positional index of rare words.

Each template is a short notice; its rarest words by inverse document frequency over the corpus go into a small index
of word -> (template, position). A text looks up only those words. Hits whose place minus position agree point at the
same start of a notice; such a candidate counts once its mandatory key phrase stands there word for word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.words import PUNCTUATION, blocks, find_words, with_columns

RARE_WORDS = 3


class Template(NamedTuple):
    label: str
    text: str
    key_phrase: str
    base: bool = False


#: Base phrases are matched exactly; the others are usual notices with the phrase that must be there.
TEMPLATES = (
    Template("mit", "under the mit license", "under the mit license", True),
    Template("apache-2", "apache license version 2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", "cc by nc", True),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc0", "dedicated to the public domain under cc0", "public domain under cc0"),
)


def _hashes(text: str) -> np.ndarray:
    return find_words(next(blocks(pa.array([text]))), PUNCTUATION).hash


@functools.cache
def _hashes_of(template: Template) -> tuple[np.ndarray, np.ndarray, int]:
    """The words of the template and of its key phrase, and where in the template the phrase begins."""
    text, phrase = _hashes(template.text), _hashes(template.key_phrase)
    return text, phrase, next(i for i in range(len(text)) if np.array_equal(text[i : i + len(phrase)], phrase))


def document_frequencies(documents: DataFrame, vocabulary: np.ndarray, text_col: str) -> dict[int, int]:
    """In how many texts each vocabulary word occurs, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                words = find_words(block, PUNCTUATION)
                at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                known = vocabulary[at] == words.hash
                pairs = np.unique(words.row()[known] * len(vocabulary) + at[known])
                counts += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(counts)], names=["word", "n"])

    rows = documents.select(text_col).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(vocabulary[word]): n for word, n in rows}


class Index(NamedTuple):
    """Postings sorted by word: the template, the position in it, and how many postings the template has."""

    word: np.ndarray
    template: np.ndarray
    position: np.ndarray
    needed: np.ndarray


def build_index(frequency: dict[int, int], templates: tuple[Template, ...] = TEMPLATES) -> Index:
    """The rarest distinct words of each template's key phrase; ties go to the first in the phrase."""
    postings, needed = [], []
    for k, template in enumerate(templates):
        _, phrase, offset = _hashes_of(template)
        phrase = phrase.tolist()
        rare = sorted(range(len(phrase)), key=lambda i: (frequency.get(phrase[i], 0), i))[:RARE_WORDS]
        postings += [(phrase[i], k, offset + i) for i in rare]
        needed.append(len(rare))
    postings.sort()
    word, template, position = zip(*postings, strict=True)
    return Index(np.array(word, np.uint64), np.array(template), np.array(position), np.array(needed))


def scan(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text_col: str = "text") -> DataFrame:
    """`documents` with n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places where a base template's phrase stands, first_word and last_word are the least and largest
    word number at which one begins (null without any). Labels are distinct, sorted and joined by commas. The score is
    the best share of a found template's words that stand at their place. Null and empty texts have none of these.
    """
    vocabulary = np.unique(np.concatenate([_hashes(t.text) for t in templates]))
    index = build_index(document_frequencies(documents, vocabulary, text_col), templates)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found: list[list[tuple[int, int, float]]] = [[] for _ in range(batch.num_rows)]
        counts = []
        for block in blocks(batch.column(text_col)):
            words = find_words(block, PUNCTUATION)
            counts.append(np.diff(words.first))
            for row, template, start, share in _notices(words, index, templates):
                found[block.first + row].append((template, start, share))
        base = [[(k, at) for k, at, _ in x if templates[k].base] for x in found]
        return {
            "n_words": pa.array(np.concatenate([*counts, []]).astype(np.int64)),
            "n_base": pa.array([len(x) for x in base], pa.int64()),
            "first_word": pa.array([min((at for _, at in x), default=None) for x in base], pa.int64()),
            "last_word": pa.array([max((at for _, at in x), default=None) for x in base], pa.int64()),
            "base_labels": pa.array([",".join(sorted({templates[k].label for k, _ in x})) for x in base]),
            "labels": pa.array([",".join(sorted({templates[k].label for k, _, _ in x})) for x in found]),
            "score": pa.array([max((share for _, _, share in x), default=0.0) for x in found], pa.float64()),
        }

    fields = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string", "labels": "string", "score": "double"}
    return with_columns(documents, fields, compute)


def _notices(words, index: Index, templates: tuple[Template, ...]) -> Iterator[tuple[int, int, int, float]]:
    """(text, template, word number of its start, share of its words in place) of each verified candidate."""
    left, right = (np.searchsorted(index.word, words.hash, side) for side in ("left", "right"))
    hits = np.flatnonzero(right > left)
    posting = np.concatenate([np.arange(left[i], right[i]) for i in hits.tolist()] or [np.zeros(0, np.int64)])
    place = np.repeat(hits, (right - left)[hits])
    starts = np.stack([index.template[posting], place - index.position[posting]], 1)
    candidates, agree = np.unique(starts, axis=0, return_counts=True)
    for k, start in candidates[agree == index.needed[candidates[:, 0]]].tolist():
        text, phrase, offset = _hashes_of(templates[k])
        at = start + offset
        row = int(np.searchsorted(words.first, at, "right")) - 1
        if at < 0 or row >= len(words.first) - 1 or at + len(phrase) > words.first[row + 1]:
            continue
        if not np.array_equal(words.hash[at : at + len(phrase)], phrase):
            continue
        begin, end = max(start, int(words.first[row])), min(start + len(text), int(words.first[row + 1]))
        share = float((words.hash[begin:end] == text[begin - start : end - start]).sum()) / len(text)
        yield row, k, at - int(words.first[row]), share


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices in every document."""
    found = scan(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
