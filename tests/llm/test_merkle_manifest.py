"""Manifests of small invented tables against a tree built run by run."""

from __future__ import annotations

from hashlib import sha256

from monthend.llm.merkle_manifest import FANOUT, check_documents, numbered, write_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place int, root long"
ROWS = [(i, f"s{i % 3}" if i % 7 else None, "en" if i % 5 else None, i, None if i == 9 else f"Text é {i}", "x", 5, 1) for i in range(600)]
ROWS += [(700, "alone", "en", 1, "A", "x", 5, 1), (701, "", "en", 0, "", "x", 5, 1)]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]))


def climb(nodes):
    """The root, and for each node its siblings before and after it on every level."""
    steps, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + FANOUT, len(nodes))) for k in range(0, len(nodes), FANOUT)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    steps[i].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        nodes, members = [digest(*(nodes[k] for k in run)) for run in runs], [[i for k in run for i in members[k]] for run in runs]
    return nodes[0], steps


def expected(rows):
    """Of every leaf: id, hash, root of its source, root and proof."""
    sources = sorted({row[1] for row in rows}, key=lambda x: (x is not None, x))
    leaves = [sorted(((row[0] is not None, row[0] or 0, leaf(row)) for row in rows if row[1] == source)) for source in sources]
    trees = [climb([x[2] for x in group]) for group in leaves]
    root, top = climb([x[0] for x in trees])
    return [(number if known else None, own, subroot, root, proof + above)
            for group, (subroot, proofs), above in zip(leaves, trees, top, strict=True) for (known, number, own), proof in zip(group, proofs, strict=True)]


def as_rows(checked):
    return [(x.doc_id, x.leaf, x.subroot, x.root, [tuple(step) for step in x.proof or ()]) for x in checked]


def order(x):
    return str(x)


def test_manifest_equals_a_tree_built_run_by_run(spark, tmp_path):
    documents = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    write_manifest(documents, str(tmp_path / "m"))
    checked = check_documents(documents, str(tmp_path / "m")).collect()
    assert sorted(as_rows(checked), key=order) == sorted(expected(ROWS), key=order)
    assert all(x.verified and x.folded_root == x.root for x in checked)


def test_changed_missing_and_added_documents_are_not_verified(spark, tmp_path):
    write_manifest(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "m"))
    later = [(*row[:4], "changed", *row[5:]) if row[0] in (4, 9, 700) else row for row in ROWS if row[0] != 12] + [(9000, *ROWS[3][1:])]
    found = {x.doc_id: x for x in check_documents(spark.createDataFrame(later, SCHEMA), str(tmp_path / "m")).collect()}
    assert {i for i, x in found.items() if not x.verified} == {4, 9, 12, 700, 9000}
    assert found[12].leaf and found[12].folded_root is None and found[9000].leaf is None
    row, steps = next(row for row in later if row[0] == 4), found[4].proof
    folded = leaf(row)
    for step in steps:
        folded = digest(step.left, folded, step.right)
    assert found[4].folded_root == folded != found[4].root


def test_rows_without_an_id_and_repeated_rows_have_leaves_of_their_own(spark, tmp_path):
    rows = [(None, "a", None, None, "x", "", 0, 0)] * 3 + [(None, "a", None, None, "y", "", 0, 0), (5, None, None, None, None, "", 0, 0), (5, None, "b", 1, "z", "", 0, 0), (5, "a", "b", 1, "z", "", 0, 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    write_manifest(documents, str(tmp_path / "m"))
    checked = check_documents(documents, str(tmp_path / "m")).collect()
    assert sorted(as_rows(checked), key=order) == sorted(expected(rows), key=order) and all(x.verified for x in checked)
    fewer = check_documents(spark.createDataFrame(rows[1:], SCHEMA), str(tmp_path / "m")).collect()
    assert any(not x.verified for x in fewer)


def test_empty_table_and_single_row(spark, tmp_path):
    documents = spark.createDataFrame(ROWS[:1], SCHEMA)
    write_manifest(documents.limit(0), str(tmp_path / "none"))
    assert check_documents(documents.limit(0), str(tmp_path / "none")).count() == 0
    assert [x.verified for x in check_documents(documents, str(tmp_path / "none")).collect()] == [False]
    write_manifest(documents, str(tmp_path / "one"))
    only = check_documents(documents, str(tmp_path / "one")).first()
    assert only.root == only.subroot == only.leaf == leaf(ROWS[0]) and only.proof == [] and only.verified


def test_numbers_go_on_across_partitions(spark, tmp_path):
    rows = spark.range(5000).selectExpr("if(id % 10 = 0, 'b', 'a') AS k", "5000 - id AS v").repartition(7)
    spark.sparkContext.setCheckpointDir(spark.sparkContext.getCheckpointDir() or str(tmp_path))
    found = numbered(rows, ["k"], ["v"], "n").orderBy("k", "v").collect()
    assert [(x.k, x.n, x.size) for x in found] == [("a", i, 4500) for i in range(4500)] + [("b", i, 500) for i in range(500)]
