"""The filter audit on small invented texts, against running every order step by step."""

from __future__ import annotations

import re
from itertools import permutations

from monthend.llm.filter_audit import audit

SCHEMA = "doc_id long, text string, source string, n int, fails string, digest long, bits int"
CLEAN = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", " \n\t", "é", CLEAN, CLEAN, CLEAN + " #", "Some " * 70, CLEAN.upper(), CLEAN + " &", "A|B", CLEAN + " " + CLEAN, CLEAN.title(), "Some " * 70, ""]


def step_by_step(rows, labels):
    first = {}
    for number, text, *_ in rows:
        if number is not None:
            first[text or ""] = min(first.get(text or "", number), number)
    parts, out = {}, {}
    for number, text, source, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        failed = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": number is not None and first[text] < number,
        }
        parts.setdefault(source or "", []).append(({x for x, y in failed.items() if y}, *labels.get(number, (0, 0))))
    for part, documents in parts.items():
        everywhere = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = documents
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                late = sum(letter in x[0] for x in documents) - len(gone)
                left = [x for x in left if letter not in x[0]]
                everywhere[letter] += len(gone)
                alone = sum(x[0] == {letter} for x in documents)
                out[part, "".join(order), step] = [len(left), len(gone), late, alone, sum(x[1] == 1 for x in gone), sum(x[2] == 1 for x in gone)]
        for key, counts in out.items():
            if key[0] == part:
                counts.append(everywhere[key[1][key[2] - 1]])
    return out


def found(spark, rows, labels):
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    return {tuple(x)[:3]: list(x)[3:] for x in audit(spark.createDataFrame(rows, SCHEMA).repartition(3), marks).collect()}


def test_audit_equals_running_every_order(spark):
    rows = [(i, text, (None, "a", "b")[i % 3], 7, "x", 1, 2) for i, text in enumerate(TEXTS * 2)]
    labels = {i: (i % 2, None if i % 5 == 0 else i % 3 % 2) for i in range(0, 30, 2)}
    assert found(spark, rows, labels) == step_by_step(rows, labels)


def test_rows_without_an_id_and_repeated_rows_each_count(spark):
    rows = [(None, CLEAN, "a", 0, "", 0, 0)] * 2 + [(3, CLEAN, "a", 0, "", 0, 0)] * 2 + [(3, "other", "", 0, "", 0, 0), (4, CLEAN, None, 0, "", 0, 0)]
    assert found(spark, rows, {3: (1, 1)}) == step_by_step(rows, {3: (1, 1)})


def test_empty_tables(spark):
    assert found(spark, [(1, CLEAN, "a", 0, "", 0, 0)], {})["a", "ABCDE", 5] == [1, 0, 0, 0, 0, 0, 0]
    documents = spark.createDataFrame([], SCHEMA)
    assert audit(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
