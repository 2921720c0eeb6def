"""The corpus operators on small invented texts, against plain restatements of what they return."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from monthend.llm import benchmark_leaks, licences, near_duplicates, page_text, preferences, quality, repeated_passages, sampled_pieces, token_files, toxicity
from monthend.llm.links import components
from monthend.llm.words import blocks

SCHEMA = "doc_id long, text string, score int, n_words string"  # two columns whose names operators use
ODD = [None, "", " \n\t", "a", "é ß 漢字 \U0001f600"]


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, shared passages and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéf", k=draw.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(draw.choices(words, k=draw.choice((3, 40, 120, 300)))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=60))
    near = [" ".join("changed" if i == k * 20 else w for i, w in enumerate(prose[-1].split())) for k in range(4)]
    return [*ODD, *prose, *prose[:6], *near, *(f"{x}\n{passage}\n{x[:30]}" for x in prose[:5])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, x, 5, "x") for i, x in enumerate(texts)], SCHEMA).repartition(3).cache()


def rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_near_duplicate_classes_equal_all_pairs(documents, texts):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = rows(near_duplicates.near_duplicate_classes(documents))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(x), c) for x, c in zip(sets, label, strict=True)]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("regions", [2, 2000])
def test_repeated_passages_equal_all_windows(documents, texts, keep_first, regions, monkeypatch):
    """Also where the regions of a gram are dealt over several pieces."""
    monkeypatch.setattr(repeated_passages, "PIECE_REGIONS", regions)
    data = [(text or "").encode() for text in texts]
    count = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    seen, expected = set(), []
    for x in data:
        cut = np.zeros(len(x), bool)
        for i in range(len(x) - 199):
            window = x[i : i + 200]
            if window in seen if keep_first else count[window] > 1:
                cut[i : i + 200] = True
            seen.add(window)
        expected.append(bytes(np.frombuffer(x, np.uint8)[~cut]))
    found = rows(repeated_passages.remove_repeats(documents, keep_first))
    assert [bytes(found[i].kept_bytes) for i in range(len(texts))] == expected
    assert [(found[i].n_bytes, found[i].n_removed) for i in range(len(texts))] == [(len(x), len(x) - len(y)) for x, y in zip(data, expected, strict=True)]


@pytest.mark.parametrize("size", [450, 1 << 19])
def test_regions_hold_every_window_once(texts, size):
    """Also where long texts are read in parts."""
    found = Counter()
    for data, row, begin, gram, _, (start, end) in repeated_passages._regions(pa.array(texts), size):
        for i, at, least, a, b in zip(row.tolist(), begin.tolist(), gram.tolist(), start.tolist(), end.tolist(), strict=True):
            assert texts[i].encode()[at : at + b - a] == data[a:b].tobytes()
            found.update((i, at + k, data[a + k : a + k + 200].tobytes(), least) for k in range(b - a - 199))
    assert sorted(x[:2] for x in found.elements()) == [(i, k) for i, text in enumerate(texts) for k in range(len((text or "").encode()) - 199)]
    assert len({x[2:] for x in found}) == len({x[2] for x in found})  # equal windows have equal grams


def test_longest_previous_factors_equal_all_pairs():
    data = bytes(random.Random(5).choices(b"ab", k=300)) * 2
    order = sorted(range(len(data)), key=lambda i: data[i:])
    common = lambda a, b: len(os.path.commonprefix([data[a:], data[b:]]))
    shared = np.array([0, *(common(a, b) for a, b in zip(order, order[1:], strict=False))])
    found = repeated_passages.longest_previous_factors(np.array(order), shared)
    assert found.tolist() == [max((common(i, j) for j in range(i)), default=0) for i in order]


def test_benchmark_leaks_equal_all_windows(spark, documents, texts):
    long = texts[30].split() if len(texts[30].split()) >= 40 else max(texts[5:40], key=lambda t: len(t)).split()
    items = [(1, " ".join(long[5:25])), (2, "changed"), (3, None), (4, ""), (1, "no such words here")]
    found = rows(benchmark_leaks.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")))
    windows = {tuple(long[i : i + 13]): 1 for i in range(5, 13)} | {("changed",): 2, ("no", "such", "words", "here"): 1}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, items = set(), set()
        for window, item in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items.add(str(item))
        assert (found[i].n_words, sum(x.to - x["from"] for x in found[i].leak_spans), found[i].leak_items) == (len(words), len(hit), sorted(items))


def test_long_and_dense_leaks_are_cut(spark):
    """A leak without an item id counts too; short leaks stay in a text that they hardly cover."""
    item, other = (" ".join(f"{name}{i}" for i in range(40)) for name in ("é", "other"))
    own = " ".join(f"own{i}" for i in range(1000))
    short = " ".join(item.split()[:20])
    texts = [f"Start, {item.upper().replace('É', 'é')}! {own} {short}.", f"{short} end", own, None, ""]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(None, item), (2, other)], "item_id long, text string"))
    clean = rows(benchmark_leaks.remove_leaks(found))
    assert [clean[i].clean_text for i in range(5)] == [f"Start, ! {own} .", " end", own, None, ""]
    assert [clean[i].contaminated for i in range(5)] == [True, True, False, False, False] and clean[0].leak_items == []
    assert rows(benchmark_leaks.remove_leaks(found, coverage_percent=50))[0].clean_text == f"Start, ! {own} {short}."


def test_pipeline_keeps_one_row_of_each_class(spark, texts, tmp_path):
    """Rows without an id, rows that repeat whole, and different texts under one id."""
    one, two, three, four = sorted(set(filter(None, texts[5:45])), key=len)[-4:]
    passage = three[:300]
    data = [(1, one), (None, two), (None, two), (None, three), (7, four), (7, four), (7, f"{passage} and an end"), (8, one), (1 << 62, "short"), (None, None)]
    docs = spark.createDataFrame([(*x, len(x[1] or "")) for x in data], "doc_id long, text string, n_chars long").repartition(3)
    for k, stage in enumerate((lambda _, x, __: corpus_pipeline.with_row_ids(x), corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages)):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
    found = docs.collect()
    assert len({x.row_id for x in found}) == len(found) == 7
    assert Counter(x.doc_id for x in found) == {1: 1, None: 3, 7: 2, 1 << 62: 1}
    assert {one, two, four} <= {x.text for x in found}
    assert sum(passage in (x.text or "") for x in found) == 1


def test_licences(spark):
    notices = ["Released under the MIT License. Again: under the MIT license", "Apache License, Version 2.0", "under the mit", "This is licensed under the GNU General Public License, version 3."]
    found = rows(licences.scan(spark.createDataFrame([(i, x, 1, "") for i, x in enumerate([*notices, *ODD])], SCHEMA)))
    assert [(found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels, found[i].labels) for i in range(5)] == [
        (2, 1, 6, "mit", "mit"), (1, 0, 0, "apache-2", "apache-2"), (0, None, None, "", ""), (0, None, None, "", "gpl-3"), (0, None, None, "", "")]


def test_text_statistics(documents, texts):
    found = rows(quality.text_statistics(documents))
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        count = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if count[x] > 1 for j in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_learned_rules_find_the_threshold(spark):
    data = [(i, 100.0, 5.0, 0.3 if i % 4 == 0 else 0.0, 0.0, 0.0, 0.1, None if i == 1 else int(i % 4 != 0)) for i in range(400)]
    labelled = spark.createDataFrame(data, f"id long, {', '.join(f'{x} double' for x in quality.FEATURES)}, good int")
    rules = quality.learn_rules(labelled)
    assert labelled.where(~quality.keep_column(rules)).count() == 100
    assert quality.learn_rules(labelled.limit(0)) == []


def test_toxicity_on_held_out_texts(spark):
    """The insult is made up for the test."""
    draw = random.Random(1)
    data = [(i, " ".join([*draw.choices("ab cd ef gh ij kl".split(), k=30), "zounderkite" if i % 3 == 0 else "friend"]), int(i % 3 == 0)) for i in range(600)]
    labelled = spark.createDataFrame([*data[:400], (900, None, 0), (901, "x", None)], "id long, text string, label int")
    found = rows(toxicity.score(spark.createDataFrame([*data[400:], (999, None, 0)], "doc_id long, text string, label int"), toxicity.fit(labelled)))
    assert all((found[i].score >= 0.5) == bool(toxic) for i, _, toxic in data[400:])
    assert 0 <= found[999].score <= 1


def test_token_files_round_trip(spark, documents, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(documents, str(tmp_path / "tokens"), path)
    found, start = rows(token_files.read_tokens(spark, str(tmp_path / "tokens"))), 0
    plain = token_files.WordEncoder(path).tokenizer
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[i].start, found[i].n_tokens, zlib.crc32(found[i].ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_added_tokens_are_one_id():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["one text<|endoftext|>and the next", "<|startoftext|> a b", "<|endoftext|>", "<|EndOfText|> endoftext"]
    ids = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
    assert ids == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert 49407 in ids[0] and ids[1][0] == 49406 and ids[2] == [49407] and 49407 not in ids[3]


def test_documents_are_scored_and_numbered_in_one_python_process(spark, tmp_path):
    said = ["a fine day", "you awful fool"]  # made up for this test
    spark.createDataFrame([(i, said[i % 2]) for i in range(40)] + [(7, said[0]), (None, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
    found = kept.collect()
    assert {x.row_id for x in found} >= set(range(0, 40, 2)) and len({x.row_id for x in found}) == len(found)


def test_samples_are_distinct_likely_and_decode(documents, texts):
    found = rows(sampled_pieces.encode_corpus(documents))
    assert all(found[i].restored and len({tuple(x.ids) for x in found[i].samples}) == len(found[i].samples) == (2 if text else 0) for i, text in enumerate(texts))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    second = sampled_pieces.encode(documents, path).selectExpr("doc_id", "get(samples, 1).ids AS ids")
    decoded = rows(sampled_pieces.decode(second, path, "ids", "text"))
    assert [decoded[i].text for i in range(len(texts))] == [text or None for text in texts]
    pieces = sampled_pieces.Pieces(path)
    lattice = sampled_pieces.build_lattice(next(blocks(pa.array(["▁the▁ad"]), lower=False)), pieces)
    every = sampled_pieces.sample_paths(lattice, [4], 1000)[0]
    assert sum(np.exp(likelihood) for _, likelihood, _ in every) == pytest.approx(1)
    drawn = Counter(tuple(x[0][0]) for x in (sampled_pieces.sample_paths(lattice, [seed * 7919], 1)[0] for seed in range(3000)))
    assert all(abs(drawn[tuple(ids)] / 3000 - np.exp(likelihood)) < 0.04 for ids, likelihood, _ in every)


def test_page_text(spark):
    furniture = '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>'
    after = '<aside>More</aside><section id="comments"><p>First!</p></section><footer>&copy; us</footer>'
    pages = [f"<html><head><title>t</title><script>var t='</p>';</script></head><body>{furniture}{x}{after}</body></html>" for x in (
        "<article><h1>A &amp; B</h1><p>one\n  <b>two</b></p><p></p><ul><li>three</ul></article>", "<div><h1>No article</h1><p>but text &eacute;</p></div>")]
    data = [(i, None if i == 3 else f"http://h{i % 2}.example/", x, "old") for i, x in enumerate([*pages, None, "", "<p>unclosed <a", pages[0]])]
    found = rows(page_text.extract_text(spark.createDataFrame(data, "page_id long, url string, html string, text string")), "page_id")
    assert [found[i].text for i in range(6)] == ["A & B\none two\nthree", "No article\nbut text é", "", "", "unclosed", "A & B\none two\nthree"]


def test_wrappers_choose_inside_article_elements(spark):
    """Links and a notice that all pages of a host repeat are no article; a page alone does not show that."""
    page = '<main><div>Read our terms</div><h1>Title {0}</h1><p>Text {0}</p><ul><li><a href="/{0}">Link {0}</a></li><li><a href="/">Start</a></li></ul></main><p>beside</p>'
    data = [(i, "http://many.example/", page.format(i)) for i in range(4)]
    data += [(4, "http://many.example/", "<div><h2>Title</h2><p>no main</p></div>"), (5, "http://one.example/", page.format(5))]
    data += [(6 + i, "http://copies.example/", page.format(0)) for i in range(3)]
    data += [(9, "http://cards.example/", '<article><a href="/">Card</a></article><div><p>The text</p></div>')]
    found = rows(page_text.extract_text(spark.createDataFrame(data, "page_id long, url string, html string")), "page_id")
    notice = "Read our terms\n"
    assert [found[i].text for i in range(4)] == [f"Title {i}\nText {i}" for i in range(4)]
    assert [found[i].text for i in range(4, 10)] == ["Title\nno main", f"{notice}Title 5\nText 5", *[f"{notice}Title 0\nText 0"] * 3, "The text"]


@pytest.mark.parametrize("page", [
    '<div class="site-content has-sidebar"><h1>A</h1><p>one</p><div class="sidebar">x</div></div>',
    '<div class="no-sidebar"><article><h1>A</h1><p>one</p></article></div>',
    '<div class="menu layout"><nav>x</nav><main><h1>A</h1><p>one</p><div class="share">x</div></main><aside><article>x</article></aside></div>',
    '<form action="/"><header>x</header><h1>A</h1><p>one</p><footer>x</footer></form><form><p>Your name</p></form>',
    '<form><article><h1>A</h1><p>one</p></article></form>',
    '<article><h1>A</h1><p>one</p></article><div class="sidebar"><article>x</article></div>',
    '<h1>A</h1><p>one</p><section id="comments"><article>x</article></section><div hidden><main>x</main></div>',
])
def test_containers_of_a_page_are_no_furniture(page):
    assert [x.text for x in page_text.read_slots(page) if not x.name.startswith("!")] == ["A", "one"]


@pytest.mark.parametrize(("page", "text"), [
    ('<article><h1><a href="/a">The headline {0}</a></h1><p>one {0}</p></article>', "The headline {0}\none {0}"),
    ('<body><a name="top"><div><h1>Title {0}</h1><p>one</p><p>two {0}</p></div>', "Title {0}\none\ntwo {0}"),
    ('<article><h1>T {0}</h1><p>A text with two sources, number {0}.</p><ul><li><a href="/x">Source {0}</a><li><a href="/y">Other</a></ul></article>', "T {0}\nA text with two sources, number {0}.\nSource {0}\nOther"),
    ("<article><h1>T {0}</h1><p>a {0}</p><h2>Method</h2><p>b {0}</p></article>", "T {0}\na {0}\nMethod\nb {0}"),
    ("<article><p title=it's>one {0}</p><p>two don't</p><p>{0}</p></article>", "one {0}\ntwo don't\n{0}"),
    ('<article><p>see <a href="/x">here {0}</p><p>and then a plain paragraph {0}</p></article>', "see here {0}\nand then a plain paragraph {0}"),
])
@pytest.mark.parametrize("count", [1, 4])
def test_articles_keep_their_links_and_headings(spark, page, text, count):
    data = [(i, "http://a.example/", page.format(i)) for i in range(count)]
    found = rows(page_text.extract_text(spark.createDataFrame(data, "page_id long, url string, html string")), "page_id")
    assert [found[i].text for i in range(count)] == [text.format(i) for i in range(count)]


def test_preferences(spark):
    """The conversations are made up for the test."""
    shared = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Why?")]
    turns = [(1, side, *x) for side in (True, False) for x in [*shared, shared[0], (3, "assistant", "Because" if side else "No"), (None, None, None)]]
    found = preferences.format_preferences(spark.createDataFrame([*turns, (None, True, 0, "user", "x")], "pair_id long, preferred boolean, turn long, role string, text string")).collect()
    assert Counter(x.part for x in found) == {"prompt": 3, "chosen": 2, "rejected": 2}
    assert sorted((x.part, x.content[x.train_from : x.train_to]) for x in found if x.train_to) == [("chosen", "Because\n"), ("rejected", "No\n")]


def test_training_pairs(spark):
    """The conversations are made up for the test. An answer without a turn number comes last."""
    schema = "pair_id long, preferred boolean, turn long, role string, text string"
    turns = [(1, side, *x) for side in (True, False) for x in [(-1, "system", "Be kind"), (0, "user", "Why?"), (None, "assistant", "Because" if side else "No")]]
    turns += [(1, True, 5, "assistant", "Well"), (2, True, 0, "user", "Alone"), (3, True, 0, "user", "Same"), (3, False, 0, "user", "Same")]
    found = rows(preferences.training_pairs(preferences.format_preferences(spark.createDataFrame(turns, schema))), "pair_id")
    assert found[1].prompt == "<|system|>\nBe kind\n<|user|>\nWhy?\n"
    assert found[1].chosen == "<|assistant|>\nWell\n<|assistant|>\nBecause\n" and found[1].rejected == "<|assistant|>\nNo\n"
    assert [found[1].chosen[x.begin : x.end] for x in found[1].chosen_mask] == ["Well\n", "Because\n"]
    assert [found[1].rejected[x.begin : x.end] for x in found[1].rejected_mask] == ["No\n"]
    assert tuple(found[2])[1:] == ("", "<|user|>\nAlone\n", [], "", []) and tuple(found[3])[1:] == ("<|user|>\nSame\n", "", [], "", [])
    assert preferences.training_pairs(preferences.format_preferences(spark.createDataFrame([], schema))).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 45), (7, 7)]
    assert {(x.id, x.label) for x in components(spark.createDataFrame(links, "a long, b long")).collect()} == {(i, 1) for i in range(1, 31)} | {(i, 40) for i in (40, 45, 50)}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    for result in (near_duplicates.near_duplicate_classes(none), repeated_passages.remove_repeats(none), licences.scan(none), quality.text_statistics(none), sampled_pieces.encode_corpus(none)):
        assert result.count() == 0


def test_encoding_needs_little_memory_beside_the_texts():
    pieces = sampled_pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["".join(f"▁{hashlib.md5(b'%d %d' % (i, j)).hexdigest()[:12]}" for j in range(200)) for i in range(200)]  # made-up words
    tracemalloc.start()
    drawn = sampled_pieces.sample_texts(texts, list(range(200)), pieces, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(len(row) == 2 for row in drawn) and peak < 70e6


def test_lattices_look_up_whole_pieces_only(monkeypatch):
    pieces = sampled_pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    looked, find = [], pieces.find
    monkeypatch.setattr(pieces, "find", lambda sums: looked.append((len(sums), len(find(sums)[0]))) or find(sums))
    text = "▁Segmentations▁proposition▁initialized▁transmission▁satisfaction▁capabilities▁überall▁漢字"
    lattice = sampled_pieces.build_lattice(next(blocks(pa.array([text]), lower=False)), pieces)
    asked, found = np.sum(looked, 0)
    assert 0 < found <= asked <= 1.1 * found
    known = {x: i for i, x in enumerate(pieces.bytes) if len(x) > 1 or i not in pieces.byte_ids}
    every = {(word[a:b], known[word[a:b]]) for word in (("▁" + x).encode() for x in text.split("▁")[1:]) for a in range(len(word)) for b in range(a + 1, len(word) + 1) if word[a:b] in known}
    assert {(pieces.bytes[i], i) for i in lattice.piece.tolist() if i not in pieces.byte_ids} == every
