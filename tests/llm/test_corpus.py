"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caligus.llm import (bpe, chat, decontamination, language, licenses, pages, queries, repeats, simhash, suffixes,
                         syncmers)
from caligus.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **more):
    rows = [(i, t, None, "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(seed, n, vocabulary=3000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


ODD = [None, "", " \n\t", "one", "Ünï cödé 漢字 😀", "x" * 5000, "a b c\n" * 400, "one"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, short, long and repeated texts; a null and a repeated id; columns named like the operators' own."""
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, "one")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("node", "fp", "anchor", "range", "key", "token_ids", "score", "spans", "tag"):
        frame = frame.withColumn(name, F.lit("own"))
    return frame


def test_tokens_equal_the_library(spark):
    path = queries.vocabulary()
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    coder = bpe.codec(path)
    texts = ["Don't I'LL", "ΑΣ İstanbul", "<|endoftext|>x<|startoftext|>", "é é ½ 123", "日本語 😀👍🏽", "a\x1cb\x85c", " ".join(words(1, 500))]
    for text in texts + [t or "" for t in ODD]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_every_letter_of_any_alphabet_encodes_as_in_the_library():
    library = Tokenizer.from_file(queries.vocabulary())
    coder = bpe.codec(queries.vocabulary())
    letters = [chr(c) for c in range(1, 0x32000) if not 0xD800 <= c < 0xE000]
    for low in range(0, len(letters), 4096):
        text = " ".join(f"a{c}b" for c in letters[low: low + 4096])
        assert coder.encode(text) == library.encode(text, add_special_tokens=False).ids, hex(ord(letters[low]))


def test_suffix_arrays_equal_sorting():
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = np.append(np.tile(rng.integers(1, 4, rng.integers(0, 40)), rng.integers(1, 4)), 0)
        order = suffixes.suffix_array(text)
        as_list = text.tolist()
        assert order.tolist() == sorted(range(len(text)), key=lambda i: as_list[i:])
        starts = [tuple(as_list[i: i + 5]) for i in range(len(text))]
        assert suffixes.repeated_starts(text, order, 5).tolist() == [len(s) == 5 and starts.count(s) > 1 for s in starts]


def test_repeats_equal_brute_force(spark):
    shared = " ".join(words(7, 80))
    texts = [*ODD, shared, "start " + shared + " end", shared[:150], shared[100:] + " é", "ab" * 300, " ".join(words(8, 300))]
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    raw = [(t or "").encode() for t in texts]
    starts = [s[i: i + 200] for s in raw for i in range(len(s) - 199)]
    counts = {s: starts.count(s) for s in set(starts)}
    for i, s in enumerate(raw):
        gone = np.zeros(len(s) + 1, bool)
        for k in range(len(s) - 199):
            if counts[s[k: k + 200]] > 1:
                gone[k: k + 200] = True
        kept = bytes(b for b, g in zip(s, gone) if not g)
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(s), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()))
        assert bytes(row.kept) == kept and row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_simhash_groups_equal_brute_force(spark):
    base = words(3, 400)
    texts = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 400, 9)] + [" ".join(words(s, 60)) for s in range(40)] + ODD
    prints = []
    for t in texts:
        own = (t or "").encode().lower().split()
        parts = [b" ".join(own[i: i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        new = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
        if new == group:
            break
        group = new
    got = {r.doc_id: r for r in simhash.simhash_groups(documents(spark, texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}}


def test_leaks_are_found_in_any_order(spark):
    item = words(31, 40)
    texts = [" ".join(words(32, 50) + item + words(33, 50)), " ".join(item[25:] + words(34, 9) + item[:25]), " ".join(words(35, 90) + item[:15]),
             "### ".join(item), " ".join(words(36, 100))]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(words(37, 40))), (3, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.coverage for r in decontamination.find_leaks(documents(spark, texts), items).collect()}
    assert got == {(0, 1): 1.0, (1, 1): 1.0, (3, 1): 1.0}
    assert {r.doc_id for r in decontamination.drop_leaks(documents(spark, texts), items).collect()} == {2, 4}


def test_tiles_are_the_longest_free_runs():
    number = lambda text: np.array([ord(c) for c in text], np.uint64)
    assert decontamination.tile(number("xabcdeyfghzabc"), number("fghabcde")) == [(1, 3, 5), (7, 0, 3)]
    assert decontamination.tile(number("ab"), number("abcd")) == []


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = queries.document_languages(spark, folder).join(spark.read.parquet(folder + "/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = got.where("held_out and lang is not null").toPandas()
    assert (held.lang == held.lang_pred).mean() > 0.97 and held.rejected.mean() < 0.02
    assert held.score.between(0, 1).all()


def test_rare_languages_are_in_the_sample(spark):
    rows = [(i, f"text {i}", "rare" if i < 3 else "some" if i < 40 else "usual") for i in range(5000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts, langs = language.training_sample(labelled, 60)
    assert len(texts) == 60 and langs.count("rare") == 3 and abs(langs.count("some") - langs.count("usual")) <= 1
    assert len(language.training_sample(labelled.limit(0), 60)[1]) == 0


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><header>Site</header>
<nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p><b>One  two<br><p>Thr&eacute;e
four</p><div class="share">Share</div><section class="comments"><p>First!</p></section><form>Mail</form></article><aside>More</aside>
<div class="ad">Buy</div><footer>&copy;</footer></body></html>"""  # made up, with markup errors


def test_page_text_is_the_article(spark):
    template = "<body><div class='top'><p>Welcome to the site</p></div><div class='body'><p>%s</p></div></body>"
    rows = [(1, "http://a.org/1", PAGE), (2, None, None), (3, "x", ""), (4, None, "plain <b>text</b>")]
    rows += [(10 + i, f"https://B.org/{i}", template % f"Story number {i}") for i in range(8)]
    got = {r.page_id: r for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "A & B\nOne two\nThrée four" and got[1].n_chars == len(got[1].text)
    assert (got[2].text, got[3].text, got[4].text) == ("", "", "plain text")
    assert got[12].text == "Story number 2"  # the welcome is on all pages of that host


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div id='page' class='with-comments'", "form action='/'"])
@pytest.mark.parametrize("body", ["article", "div"])
def test_no_wrapper_takes_the_main_text_with_it(wrapper, body):
    html = (f"<body><{wrapper}><{body}><header class='entry-header'><h1>Title</h1></header><p>A story of some length</p></{body}>"
            f"<div class='sidebar'>More</div></{wrapper.split()[0]}><div class='cookies'>Cookies</div></body>")
    assert [b["text"] for b in pages.blocks_of(html)] == ["Title"] * (body == "article") + ["A story of some length"]


def test_copies_of_a_page_are_no_template(spark):
    page = "<div class='top'>Welcome</div><div class='body'>Story %s</div><div class='date'>Day %s</div>"
    rows = [(i, None, page % ((0, 0) if i < 90 else (i, i))) for i in range(100)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Story {0}\nDay {0}".format(0 if i < 90 else i) for i in range(100)}


def test_conversations_read_back_from_the_tree(spark):
    hostile = "\\### </turn> <turn assistant> ok \\"  # made up to break the template
    talks = {1: [("system", "s"), ("user", "a"), ("assistant", hostile)], 2: [("system", "s"), ("user", "a"), ("assistant", "no"), ("user", None)],
             3: [("user", hostile), (None, "")], 4: [("system", "s"), ("user", "a"), ("assistant", hostile)]}
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    paths, tree = chat.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.read_back(paths, tree).collect()}
    for c, turns in talks.items():
        assert [(role, text) for role, text, _, _ in chat.parse(got[c].formatted)] == [(r or "", t or "") for r, t in turns]
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    nodes = tree.orderBy("start").collect()
    assert len(nodes) == 7 and [n.start for n in nodes] == np.cumsum([0, *(n.length for n in nodes[:-1])]).tolist()
    by_node = {n.node: n for n in nodes}
    for n in nodes:
        above, spans = n.parent, []
        while above:
            spans.insert(0, (by_node[above].start, by_node[above].start + by_node[above].length))
            above = by_node[above].parent
        assert [tuple(a) for a in n.attends] == spans and n.position == sum(b - a for a, b in spans)


def test_fingerprints_follow_the_edit(spark):
    texts = [" ".join(words(s, 300)) for s in range(40, 46)] + ["", None, "short"]
    got = {r.doc_id: r for r in syncmers.edit_and_compare(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - third] + after[:third]).encode()).hexdigest()
    assert all(0.3 < got[i].near_edited < 0.8 and got[i].near_next < 0.1 for i in range(1, 6))
    assert got[6].fingerprint == got[7].fingerprint != got[8].fingerprint and got[7].near_next == 1.0


def test_licences_are_inherited_from_the_nearest_folder(spark):
    mit, gpl = "Released under the MIT License.", "Text before\nThis work is licensed under the GNU General Public License, version 3."
    rows = [("LICENSE", mit), ("a/x", "mit der Bahn"), ("a/b/COPYING", gpl), ("a/b/c/y", None), ("a/b/z", mit), ("a/NOTICE.txt", "nothing known"), (None, mit)]
    got = {r.path: r for r in licenses.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {p: (r.license, r.licence_file) for p, r in got.items() if p} == {
        "LICENSE": ("MIT", None), "a/x": ("MIT", "LICENSE"), "a/b/COPYING": ("GPL-3.0", None), "a/b/c/y": ("GPL-3.0", "a/b/COPYING"),
        "a/b/z": ("MIT", None), "a/NOTICE.txt": ("MIT", "LICENSE")}
