"""Packing, tokenizer alignment and ranked search against plain versions. All texts are made up."""

import hashlib
import math
import os
import random
import re
import struct
import time
from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caligus.llm import alignment, packing, pages, queries, ranking, syncmers
from caligus.llm.encoding import byte_letters

TEXTS = [None, "", " ", " \n\t", "one", "one", "Ünï cödé 漢字 😀", "x" * 5000, "a b c\n" * 400, "tab\tand  two   spaces ", "  lead", "no break   wide",
         "end.\n\n next \r\n line\r", "piece ▁ mark", "<|endoftext|> and <s> here", "don't I'LL 'tis", "a \x1c b\x85 c", "<0x0A> \x00",
         "É Éa ßtraße ΑΣ ٣", *(" ".join(random.Random(s).choices(["alpha", "beta,", "Gamma", "delta\n", "the", "of", "x1", "Zürich"], k=90)) for s in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated id, and columns named like the operators' own."""
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(5, "one")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for name in ("block", "words", "rank", "tokens", "start", "token_groups", "terms"):
        frame = frame.withColumn(name, F.lit("own"))
    return frame


def test_packing_fills_sequences_with_every_token_once():
    rng = np.random.default_rng(1)
    for _ in range(500):
        capacity = int(rng.choice([1, 2, 7, 8, 64]))
        lengths = rng.integers(1, int(rng.choice([3, 20, 200])), int(rng.integers(0, 30)))
        found = packing.pack(lengths, capacity)
        filled = Counter()
        for sequence, offset, length in zip(found.sequence, found.offset, found.length):
            assert length > 0 and filled[sequence] == offset
            filled[sequence] += length
        assert all(n == capacity or n < capacity and n & (n - 1) == 0 for n in filled.values())
        for i, length in enumerate(lengths):
            mine = sorted((s, n) for d, s, n in zip(found.document, found.start, found.length) if d == i)
            assert [s for s, _ in mine] == [sum(n for _, n in mine[:k]) for k in range(len(mine))] and sum(n for _, n in mine) == length


def test_packed_tokens_are_those_of_the_library(spark, docs):
    library = Tokenizer.from_file(queries.vocabulary())
    library.no_padding()
    library.no_truncation()
    rows = packing.pack_documents(docs, queries.vocabulary(), end_token=2, capacity=256).collect()
    ids = defaultdict(dict)
    for row in rows:
        ids[row.doc_id][row.start] = struct.unpack(f"<{row.length}I", row.tokens)
    for i, text in enumerate(TEXTS):
        if i != 5:
            assert [x for _, piece in sorted(ids[i].items()) for x in piece] == library.encode(text or "", add_special_tokens=False).ids + [2], text
    assert packing.pack_documents(docs.limit(0), queries.vocabulary(), end_token=2).count() == 0


def plain_alignment(texts, first, second):
    """Tokens, groups and links of whole texts, one at a time."""
    library = Tokenizer.from_file(first)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=second)
    letter = {c: b for b, c in enumerate(byte_letters())}
    out = []
    for text in texts:
        a = [(i, bytes(letter[c] for c in library.id_to_token(i))) for i in library.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if not text or any(b"".join(s for _, s in x) != (" " + text).encode() for x in (a, b)):
            out.append(None)
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(s) for _, s in side]).tolist()
            spans.append([(i, e - len(s), e) for (i, s), e in zip(side, ends)])
        shared = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *shared], shared)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        out.append((len(a), len(b), groups, links))
    return out


def test_tokenizers_align_as_on_whole_texts(spark, docs):
    files = queries.vocabulary(name="byte_bpe_50k.json"), queries.vocabulary(name="piece_bpe_32k.model")
    texts = [t if t is None else t[:1500] for t in TEXTS]
    frame = docs.withColumn("text", F.substring("text", 1, 1500))
    plain = plain_alignment(texts + ["one"], *files)
    held = Counter(pair for row in plain if row for pair in set(row[3]))
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    want = []
    for i, row in zip([*range(len(texts)), 5], plain):
        if row is None:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, groups, links = row
            want.append((i, n_a, n_b, len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
                         hashlib.sha256(";".join(groups).encode()).hexdigest()))
    assert sorted(map(tuple, alignment.compare_tokenizers(frame, *files).collect())) == sorted(want)
    groups = {row.doc_id: row.token_groups for row in alignment.token_groups(frame, *files).collect()}
    assert groups == {i: ";".join(row[2]) if row else "" for i, row in enumerate(plain[:-1])}
    assert alignment.compare_tokenizers(frame.limit(0), *files).count() == 0


def test_search_ranks_as_a_plain_sum(spark, docs, monkeypatch):
    asked = ["alpha beta the x1 alpha", "one", "", None, "漢字 zürich Zürich", "nowhere", "a b c " * 300]
    items = spark.createDataFrame([*enumerate(asked), (1, "one"), (None, "one")], "item_id long, text string").withColumn("rank", F.lit(0))
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    rows = [(i, Counter(terms(t))) for i, t in [*enumerate(TEXTS), (5, "one")]]
    count, length = sum(bool(c) for _, c in rows), sum(sum(c.values()) for _, c in rows)
    df = Counter(t for _, c in rows for t in c)
    weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for t, n in df.items()}
    want = []
    for item, text in enumerate(asked):
        scores = []
        for i, c in rows:
            m = 75 + 25 * sum(c.values()) * count // length
            scores.append((-sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]), i))
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:7], 1)]
    assert sorted(map(tuple, ranking.search(docs, items, k=7).collect())) == want
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 4)
    assert sorted(map(tuple, ranking.search(docs, items, k=7).collect())) == want
    assert ranking.search(docs.limit(0), items).count() == 0 and ranking.search(docs, items.limit(0)).count() == 0


def test_weights_beyond_float64_stay_exact():
    query, place, weight = np.array([0, 0, 1]), np.array([0, 1, 1]), np.array([3, (1 << 40) + 1, 5])
    found = ranking.tiles(query, place, weight)
    assert [t.weights.dtype for t in found] == [np.float64, np.int64]
    assert sum(int(t.weights[0] @ np.full(len(t.terms), 999_999, t.weights.dtype)) for t in found) == 999_999 * ((1 << 40) + 4)


def numbered(seed, n):
    rng = random.Random(seed)
    return [f"v{rng.randrange(10 ** 6)}" for _ in range(n)]


def test_fingerprints_hold_every_anchor_and_find_a_shared_passage(spark):
    long, other, shared = numbered(1, 20_000), numbered(2, 20_000), numbered(3, 500)
    first, second = long[:7000] + shared + long[7000:], other[:12_000] + shared + other[12_000:]
    changed = [w if i % 400 else "changed" for i, w in enumerate(long)]
    texts = [" ".join(x) for x in (first, second, long, changed, ["one"], [])]
    rows = spark.createDataFrame([*enumerate(texts)], "i int, text string").withColumn("anchors", syncmers.anchors("text"))
    hashed = rows.where("i = 2").selectExpr("transform(split(text, ' '), w -> xxhash64(w))").first()[0]
    runs = [hashed[i: i + syncmers.K] for i in range(len(hashed) - syncmers.K + 1)]
    want = [i for i, run in enumerate(runs) if min(run) in (run[0], run[-1])]
    assert rows.where("i = 2").selectExpr(syncmers.positions("anchors")).first()[0] == want
    pairs = rows.alias("a").join(rows.alias("b"), F.expr("a.i < b.i")).selectExpr("a.i", "b.i as j", "a.anchors as x", "b.anchors as y")
    found = {(r.i, r.j): r for r in pairs.select("i", "j", syncmers.likeness("x", "y").alias("near"), F.expr(syncmers.matches("x", "y")).alias("m")).collect()}
    at, shift = zip(*(divmod(m, 1 << syncmers.SHIFT_BITS) for m in found[0, 1].m))
    assert set(shift) == {5000 + (1 << syncmers.SHIFT_BITS - 1)} and 0.01 < found[0, 1].near < 0.04
    assert 7000 <= at[0] < 7020 and 7480 < at[-1] < 7500
    assert 0.95 < found[2, 3].near < 1 and found[1, 2].near == found[4, 5].near == 0


def test_next_documents_follow_in_descending_order(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "RANGE_ROWS", 3)
    ids = [5, 10 ** 15, -7, 12, 12, 10 ** 9, 3, None, 8, 10 ** 12, 77]
    rows = [(i, f"{i} {n}") for n, i in enumerate(ids)]
    got = {r.text: r.next for r in syncmers.next_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = [t for _, t in sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))]
    assert got == dict(zip(order, order[1:] + order[:1]))


def pages_of(spark, rows):
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"row": F.lit("own"), "host": F.lit("own")})
    return {r.page_id: r.text for r in pages.main_text(frame).collect()}


def test_any_markup_gives_a_text():
    rng = random.Random(5)
    parts = ["<![", "<![foo bar]>", "<![CDATA[x]]>", "<!", "<!-", "<!--", "-->", "<div", " class='ad nav'", ">", "</div>", "<p>", "</p>", "<li>", "<b>", "&#x0;", "&amp",
             "<form>", "text ", "<?php", "?>", "</", "<", "\x00", "<script>", "</script>", "<a href=\"", "\"", "<article>", "</article>", "]]>", "<td>", "<br/>"]
    for _ in range(3000):
        pages.blocks_of("".join(rng.choices(parts, k=rng.randrange(1, 25))))
    assert [b["text"] for b in pages.blocks_of("<p>one<![foo bar]> two</p><p>three")] == ["one two", "three"]
    assert [b["text"] for b in pages.blocks_of("<p>one</p><![ cut off")] == ["one"]
    deep = "<div class='ad x'><b>" * 20_000
    began = time.perf_counter()
    assert [b["text"] for b in pages.blocks_of(deep + "core" + "</i>" * 20_000)] == ["core"]
    assert time.perf_counter() - began < 5


def test_near_copies_of_a_page_take_no_story_away(spark):
    page = "<div class='top'>Welcome to this made-up site</div><div class='body'>Story number %s, told at some length</div><div class='date'>Day %s</div>"
    got = pages_of(spark, [(i, "http://a.example/", page % (0 if i < 90 else i, i)) for i in range(100)])
    assert got == {i: f"Story number {0 if i < 90 else i}, told at some length\nDay {i}" for i in range(100)}
    assert pages_of(spark, [(1, None, None), (1, None, ""), (None, "x", "<p>a")]) == {1: "", None: "a"}
    assert pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_page_texts_move_between_steps_in_compressed_form(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(3_000)]
    rows = [(i, f"https://a.example/{i}", "".join(f"<p>{' '.join(rng.choices(words, k=200))}</p>" for _ in range(5))) for i in range(200)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {i: html[3:-4].replace("</p><p>", "\n") for i, _, html in rows}
    stored = sum(os.path.getsize(unquote(urlparse(f).path)) for f in got.inputFiles() if "page-blocks" in f)
    assert 0 < stored < 0.6 * sum(len(html) for _, _, html in rows)
