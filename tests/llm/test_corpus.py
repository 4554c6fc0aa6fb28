"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages, chat turns and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.llm.chat import conversation_digests, format_conversations, read_windows
from spindle.llm.components import connected_components
from spindle.llm.fingerprints import GRAM, WINDOW, fingerprint_texts, likeness, winnow
from spindle.llm.frequent_keys import join_counted
from spindle.llm.jobs import mixed_sources
from spindle.llm.main_text import RUN, main_text, pages_around, split_page, without_template
from spindle.llm.mixing import _key_share, mix, plan_mix
from spindle.llm.near_duplicates import near_duplicates, one_of_each, shingles
from spindle.llm.packing import Limits, Packer, Piece, pack_documents
from spindle.llm.quality import quality_score, train
from spindle.llm.repeated_lines import remove_repeated_lines
from spindle.llm.top_k import best_of_blocks, top_k
from spindle.llm.url_rules import SPAM_GLOBS, HostRule, judge
from spindle.llm.word_quality import with_quality

DOCS = "doc_id long, text string, source string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("dor", "fen", "gal", "hit", "jum")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def documents(spark):
    base = prose(1, 120)
    rows = [
        (1, base, "a"), (2, base, "a"), (3, base.replace(WORDS[0], WORDS[1], 1), "b"), (4, prose(2, 300), None),
        (5, None, "b"), (6, "", "c"), (7, "one two", "c"), (8, prose(3, 20_000), "a"), (None, prose(4, 50), "b"),
    ]
    return spark.createDataFrame(rows, DOCS)


def rows_of(frame, key: str) -> dict:
    return {r[key]: r for r in frame.collect()}


# -- packing ----------------------------------------------------------------------


def test_every_token_is_packed_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark).union(spark.createDataFrame([(20, "a <|endoftext|>b<|endoftext|> <|endoftext", "a")], DOCS))
    pieces = pack_documents(docs).collect()
    for doc in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for held in sequences.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 2048 or at & (at - 1) == 0
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limits", [Limits(64, 3, 64), Limits(64, 64, 40), Limits(64, 5, 20)])
def test_sequences_keep_every_limit(limits):
    draw, packer, out = random.Random(7), Packer(limits, pool=16), []
    for row in range(200):
        size = draw.choice([1, 2, 5, 30, 70, 200])
        out += packer.add(Piece(row, 0, np.arange(size, dtype="<u4"), draw.randint(0, size), size))
    out += packer.fill()
    assert sum(len(p.ids) for s in out for p in s) == sum({p.row: p.total for s in out for p in s}.values())
    for s in out:
        assert sum(len(p.ids) for p in s) <= limits.tokens
        assert len(s) <= limits.segments
        assert sum(p.loss() for p in s) <= limits.loss_tokens


# -- chat -----------------------------------------------------------------------------


def test_conversations_come_back_from_their_windows(spark):
    turns = [
        (1, 0, "system", "be kind"), (1, 1, "user", "<turn assistant>x</turn>\n\\l"), (1, 2, "assistant", "a\\<b>\n" * 9),
        (1, 3, "user", None), (1, 4, "assistant", "done"), (2, None, None, "?"), (2, 1, "assistant", ""), (2, 1, "assistant", ""),
        (3, 0, "assistant", "long " * 3000), (3, 1, "user", "ok"), (3, 2, "assistant", "fine"), (None, 0, "user", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(table, new_tokens=20, history_tokens=10)
    found = rows_of(conversation_digests(windows), "conv_id")
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        said = "".join(f"{r}\n{t}\n" for r, t in own)
        learned = "".join(t for r, t in own if r == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(own), sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    later = [w for w in windows.collect() if w.conv_id == 1 and w.window_no]
    assert later and all(w.text.startswith("<turn system>be kind</turn>") and w.repeated_turns for w in later)
    assert all(len(w.targets) == len(w.loss) for w in read_windows(windows).collect())
    assert format_conversations(table.limit(0)).count() == 0


def test_windows_keep_their_budget(spark):
    draw = random.Random(2)
    sizes = [draw.choice([0, 1, 3, 9, 30, 90, 99, 150]) for _ in range(300)]
    rows = [(1, i, "user" if i else "system", prose(i, n)) for i, n in enumerate(sizes)]
    windows = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), new_tokens=100, history_tokens=40)
    found, at = windows.orderBy("window_no").collect(), 0
    for w in found:
        own = [n + 1 for n in sizes[at : at + w.turns - w.repeated_turns]]
        assert sum(own) <= 100 or len(own) == 1
        history = 0
        while history < at - 1 and sum(sizes[at - history - 1 : at]) + history + 1 <= 40:
            history += 1
        assert w.repeated_turns == history + (at > 0)
        at += len(own)
    assert at == len(sizes) and [w.window_no for w in found] == list(range(len(found)))


# -- pages ----------------------------------------------------------------------------


def test_main_text_of_marked_and_unmarked_pages(spark):
    menu = "<div>Home News Sport Weather Contact us today</div>"
    marked = (
        "<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body><nav>Menu</nav><article><h1>A &amp; B</h1>"
        "<p>one\n two<b>x</b><br>three<div class='comments'><p>first!</p></div><p>last &nbsp;<form>send</form></article><aside>ad</aside>"
    )
    rows = [(i, f"http://h.example/{i}", f"{menu}<p>{prose(i, 40)}</p><div>Copyright all rights reserved by us</div>") for i in range(6)]
    rows += [(10, "http://other.example/", marked), (11, "http://h.example/x", marked), (12, None, None), (13, "", "a < b"), (14, "x://y", menu)]
    found = rows_of(main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert [found[i].text for i in range(6)] == [prose(i, 40) for i in range(6)]
    assert found[10].text == found[11].text == "A & B\n\none twox three\n\nlast"
    assert (found[12].text, found[13].text, found[14].text) == ("", "a < b", "Home News Sport Weather Contact us today")


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class=no-sidebar", "div class='sidebar widget'", "form id=page", "div id=search"])
def test_wrapped_articles_are_main_text(wrapper):
    end = wrapper.split()[0]
    page = f"<p>top</p><{wrapper}><div class='menu'>Home</div><article>Story<div class='share'>Send</div></article></{end}>"
    assert split_page(page)[0] == "Story"
    assert split_page(f"<article>First</article>{page.replace('no-', '').replace('has-', '')}")[0] == "First"


def test_wrapped_pages_without_an_article_keep_their_text():
    assert split_page("<div class='no-sidebar'><p>Story</p><div class='related-posts'>More</div></div>") == (None, "Story")
    assert split_page("<form><p>Story</p><nav>Menu</nav></form>") == (None, "Story")
    assert split_page("<main>Story<div class='comments'><article>A much longer comment</article></div></main>")[0] == "Story"


@pytest.mark.parametrize("group_chars", [16_000_000, 2_000])
def test_blocks_on_two_pages_go_on_hosts_of_every_size(spark, monkeypatch, group_chars):
    monkeypatch.setattr("spindle.llm.main_text.GROUP_CHARS", group_chars)
    notice = "<div>The office is closed on all public holidays</div>"
    rows = [(i, f"http://h.example/{i}", f"<p>{prose(i, 40)}</p>{notice if i in (3, 30) else ''}") for i in range(60)]
    found = rows_of(main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert {i: r.text for i, r in found.items()} == {i: prose(i, 40) for i in range(60)}


@pytest.mark.parametrize("article", [
    "<article data-title='The hidden cost of rain' title=\"display: none\">One<p>Two</p></article>",
    "<article>One<svg/><p>Two</p></article>",
    "<article>One<svg viewBox='0 0 1 1' /><p hidden>Three</p><p>Two</p><p style='display:none'>Three</p></article>",
    "<div data-role=x role=main>One<p aria-hidden=true>Three</p><p>Two</p></div>",
])
def test_attributes_hide_text_only_by_their_meaning(article):
    assert split_page(f"<p>top</p>{article}")[0] == "One\n\nTwo"


def test_articles_on_two_pages_stay_and_menus_go():
    menu, none = "Home News Sport Weather Contact us today please", np.array([], dtype=np.int64)
    copied = f"{prose(1, 5)}\n\n{prose(2, 60)}\n\n{prose(3, 12)}"
    pages = [f"{copied}\n\n{prose(i, 9)}" for i in (10, 11)] + [f"{prose(i, 30)}\n\n{prose(4, 12)}\n\n{prose(i + 50, 30)}" for i in (12, 13)]
    pages += [prose(i, 30) for i in range(20, 24)]
    framed = [f"{menu}\n\n{p}\n\n{menu}" for p in pages]
    assert without_template(framed, [True] * 8, none, none) == pages
    assert without_template([menu, menu, menu], [True, False, True], none, none) == [menu, None, menu]


def test_repeated_substrings_against_brute_force():
    draw = np.random.default_rng(1)
    pages = np.repeat(np.arange(12), 41)
    tokens = draw.integers(0, 2, len(pages))
    tokens[40::41] = -1 - np.arange(12)
    runs = [tuple(tokens[i : i + RUN]) if i + RUN <= len(tokens) and min(tokens[i : i + RUN]) >= 0 else None for i in range(len(tokens))]
    holders: dict = {}
    for run, page in zip(runs, pages):
        holders.setdefault(run, set()).add(page)
    want = [max((len(holders[r]) for r in runs[max(0, i - RUN + 1) : i + 1] if r), default=0) for i in range(len(tokens))]
    assert pages_around(tokens, pages, np.zeros(len(tokens), dtype=np.int64)).tolist() == want


# -- fingerprints ---------------------------------------------------------------------


def test_winnowing_against_brute_force():
    text = prose(5, 60)
    kept = winnow(text)
    assert (np.diff(kept[:, 1].astype(int)) > 0).all()
    assert (np.diff(kept[:, 1].astype(int)) <= WINDOW).all()
    shared = text[50 : 50 + WINDOW + GRAM - 1]
    assert set(winnow("Q" * 40 + shared + "Z" * 40)[:, 0]) & set(kept[:, 0])
    # All windows of a text of one letter tie, and the rightmost k-gram of each is kept.
    assert winnow("a" * 60)[:, 1].tolist() == list(range(WINDOW - 1, 60 - GRAM + 1))
    assert len(winnow("")) == 0 and len(winnow("ab")) == 1
    assert likeness(winnow(""), winnow("")) == 1 and likeness(kept, winnow("other")) == 0


def test_fingerprints_keep_other_columns(spark):
    rows = spark.createDataFrame([(1, "x", None), (2, None, ""), (3, prose(1, 50), prose(1, 50))], "k int, a string, b string")
    found = fingerprint_texts(rows, {"fa": "a", "fb": "b"}, {"near": ("a", "b")}).orderBy("k").collect()
    assert [r.near for r in found] == [0.0, 1.0, 1.0]
    assert found[1].fa == found[1].fb == "" and found[2].fa == found[2].fb


# -- mixing ---------------------------------------------------------------------------


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 5 + i % 40), f"s{i % 5}" if i % 5 else None) for i in range(500)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = plan_mix(spark, docs)
    by_source = plan.join(docs, "doc_id").groupBy("source").agg(
        F.sum("size").alias("size"), F.max("target").alias("target"), F.sum("taken").alias("taken")
    ).collect()
    assert sum(r.target for r in by_source) == pytest.approx(1.5 * sum(r["size"] for r in by_source))
    assert all(r.target <= 2 * r["size"] + 1e-6 and abs(r.taken - r.target) <= 22 for r in by_source)
    assert sorted(plan.collect(), key=str) == sorted(plan_mix(spark, docs).collect(), key=str)
    mixed = mix(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert plan_mix(spark, docs.limit(0)).count() == 0 and plan_mix(spark, documents(spark)).count() == 9


def test_repeated_rows_stay_within_the_epochs(spark):
    rows = [(i // 4, prose(i // 4, 5 + i % 7), "a" if i < 60 else "b") for i in range(90)]
    plan = plan_mix(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert len(plan) == len(rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in plan)


def test_better_documents_are_drawn_first(spark, scratch_dir):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", " $$$ "), "a" if i < 200 else "b") for i in range(800)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(0, 800, 3)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    plan = mixed_sources(spark, scratch_dir).where("target % source_size > 0").collect()
    good, poor = ([r.copies for r in plan if r.doc_id % 2 == side] for side in (1, 0))
    assert sum(good) / len(good) > sum(poor) / len(poor) + 0.2


def test_word_quality_of_unseen_texts(spark):
    def poor(i):
        junk = [prose(i, 80).replace(" ", " | "), prose(i, 80).replace(" ", "!! ").upper(), f"{prose(i, 1)} " * 80]
        return junk[i // 2 % 3]

    rows = [(i, prose(i, 80) if i % 2 else poor(i), "a") for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, "a"), (601, "", "a")], DOCS).withColumn("quality", F.lit("old"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5000, 1), (601, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality for r in with_quality(docs, labels).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] > 0.5) == bool(i % 2) for i in range(300, 600))
    assert right >= 285
    for some in (labels.limit(0), labels.where("quality = 1")):
        assert {r.quality for r in with_quality(docs, some).collect()} == {0.5}


def test_slices_of_mostly_poor_documents_are_even(spark):
    levels = F.expr("array(named_struct('level', -40, 'n', 900), named_struct('level', 0, 'n', 100))")
    key = -F.log((F.col("id") * 7919 % 1000 + 0.5) / 1000) / F.when(F.col("id") < 900, F.exp(F.lit(-5.0))).otherwise(1.0)
    slices = spark.range(1000).groupBy(F.floor(_key_share(key, levels) * 10)).count().collect()
    assert len(slices) == 10 and max(r["count"] for r in slices) < 150


# -- quality --------------------------------------------------------------------------


def test_quality_on_unseen_texts(spark):
    good = [(i, prose(i, 60), 1) for i in range(200)]
    bad = [(1000 + i, prose(i, 60).replace(" ", "$$$ "), 0) for i in range(100)]
    model = train(spark, spark.createDataFrame([*good, *bad, (None, None, None)], "id long, text string, label int"))
    unseen = [(prose(900, 60), 1), (prose(901, 60).replace(" ", "$$$ "), 0), ("", 2), (None, 2), (prose(902, 30_000), 1)]
    scores = spark.createDataFrame(unseen, "text string, want int").select("want", quality_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.7) == bool(r.want) for r in scores if r.want < 2)
    assert scores[2].score == scores[3].score == pytest.approx(2 / 3, abs=0.1)
    alone = train(spark, spark.createDataFrame(good, "id long, text string, label int"))
    assert alone.score("x") == pytest.approx(0.5, abs=0.2)


# -- search ---------------------------------------------------------------------------


@pytest.mark.parametrize("width", [3, 16, 40])
def test_top_k_against_brute_force(width):
    draw = np.random.default_rng(width)
    c, ids = np.floor(draw.normal(size=(width, 300)) * 30), draw.permutation(300)
    for q, found, scores in best_of_blocks(c[:, :20], c, ids[:20], ids, 7):
        products = c[:, q] @ c
        order = [i for i in np.lexsort((ids, -products)) if i != q][:7]
        assert found.tolist() == order and scores.tolist() == products[order].tolist()


def test_top_k_skips_unusable_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, None]), (4, None), (5, [float("nan"), 1.0]), (6, [1.0]), (7, [-0.1, 0.0]), (8, [])]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    found = top_k(vectors.where("id = 1"), vectors, 5).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 2, 1024 * 1024), (1, 2, 7, -103 * 1024)]
    assert top_k(vectors.limit(0), vectors).count() == 0


# -- near duplicates ------------------------------------------------------------------


def words_in_runs(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_brute_force(spark):
    draw, rows = random.Random(3), []
    for group in range(12):
        words = prose(group, 150).split()
        for copy in range(draw.randint(1, 6)):
            edited = words.copy()
            for _ in range(draw.randint(0, 5) * (copy > 0)):
                edited[draw.randrange(150)] = f"edit{draw.random()}"
            rows.append((len(rows), " ".join(edited), "s"))
    rows += [(500, "", "s"), (501, None, "s"), (502, "a b", "s"), (503, "a  b\n", "s"), (None, rows[0][1], "s")]
    docs = spark.createDataFrame(rows, DOCS)
    sets = [words_in_runs(t) for _, t, _ in rows]
    near = [[i != j and (a == b or len(a & b) >= 0.8 * len(a | b)) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    found = rows_of(near_duplicates(spark, docs), "doc_id")
    assert len(found) == len(rows)
    for (doc, _, _), linked in zip(rows, near):
        assert found[doc].n_links == sum(linked)
        assert all(found[rows[j][0]].class_id == found[doc].class_id for j, x in enumerate(linked) if x)
    kept = one_of_each(spark, docs).where("doc_id is not null")
    assert {r.doc_id for r in kept.collect()} == {r.class_id for r in found.values()}
    assert near_duplicates(spark, docs.limit(0)).count() == 0
    assert len(shingles(prose(1, 20_000))) > 10_000


def test_repeated_rows_are_copies_of_a_near_duplicate(spark):
    first = prose(1, 200)
    second = f"{first} end"
    docs = spark.createDataFrame([(1, first, "a")] + [(2, second, "a")] * 50 + [(3, prose(2, 200), "a")], DOCS)
    found = near_duplicates(spark, docs).distinct().orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 50), (2, 1, 50), (3, 3, 0)]
    assert [r.doc_id for r in one_of_each(spark, docs).orderBy("doc_id").collect()] == [1, 3]


def test_texts_that_share_an_id_are_each_compared(spark):
    first, second = prose(1, 200), prose(2, 200)
    rows = [(5, first, "a"), (5, second, "a"), (7, f"{first} end", "a"), (9, f"{second} end", "a"),
            (8, prose(3, 200), "a"), (None, f"{prose(3, 200)} end", "a"), (None, prose(4, 200), "a"), (None, f"{prose(4, 200)} end", "a")]
    found = near_duplicates(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        ["(5, 5, 1)", "(5, 5, 1)", "(7, 5, 1)", "(9, 5, 1)", "(8, 8, 1)", "(None, 8, 1)", "(None, None, 1)", "(None, None, 1)"]
    )
    docs = spark.createDataFrame([(3, first, "a"), (5, f"{first} end", "a"), (5, second, "a")], DOCS)
    assert {r.text for r in one_of_each(spark, docs).collect()} == {first, second}


def test_joins_with_frequent_keys(spark, scratch_dir):
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, -1, if(id % 7 = 0, null, id)) as key")
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    rows.write.parquet(f"{scratch_dir}/rows")
    groups.write.parquet(f"{scratch_dir}/groups")
    rows, groups = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("rows", "groups"))
    found = join_counted(rows, groups, ["key"], 5000)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(groups.drop("n"), "key").collect()))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(spark, edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


# -- URLs -------------------------------------------------------------------------------


def test_url_rules():
    rules = (HostRule("allow", "com", "/"), HostRule("block", "a.com", "/en/"), HostRule("allow", "www.a.com", "/en/"))
    urls = ["http://A.com/en/1?q", "https://www.a.com/en/", "x://b.a.com/fr/en/", "http://xa.com#/en/", "http://evil.org/a.com/en/",
            None, "no scheme", "http://spam.org/" + "x" * 5000, "http://ba.com/en/"]
    found = judge(urls, rules, ("*spam*",))
    assert found["rule"].tolist() == ["a.com/en/", "www.a.com/en/", "com/", None, None, None, None, None, "com/"]
    assert found["verdict"].tolist() == ["block", "allow", "allow", "allow", "allow", "allow", "allow", "block", "allow"]
    assert found["host"].tolist()[:2] == ["a.com", "www.a.com"] and found["path"][3] == ""
    assert len(judge([], rules, ())) == 0


@pytest.mark.parametrize(("url", "verdict"), [
    ("http://x.org/cheapest-flights", "allow"), ("http://x.org/antispam-guide", "allow"), ("http://x.org/CASINO", "block"),
    ("http://casino.org/", "block"), ("http://x.casino", "block"), ("http://x.org/a/cheap-pills.html", "block"), ("http://x.org/Cgi-Bin/a", "block"),
    ("http://x.org/?casino", "allow"), ("http://x.org/casin\u00f6", "allow"), ("http://x.org/a\u00f6casino", "allow"),
])
def test_spam_words_are_whole_words_in_any_case(url, verdict):
    assert judge([url], (), SPAM_GLOBS)["verdict"].tolist() == [verdict]


def test_globs_against_brute_force(monkeypatch):
    monkeypatch.setattr("spindle.llm.url_rules.CELLS", 60)
    draw = random.Random(4)
    urls = ["".join(draw.choice("aB.") for _ in range(draw.randint(0, 6))) + "/" + "".join(draw.choice("Ab-/") for _ in range(draw.randint(0, 9))) for _ in range(400)]
    for glob in ("*a*", "*^ab^*", "a*/b*", "*b", "*/a*b", "a.b/*", "*-^*", "*a*b*a*"):
        # The same glob as a regular expression; host and path are framed by line feeds.
        host, slash, path = glob.partition("/")
        between = "" if not slash or host.endswith("*") else "\n"
        source = host + between + slash + path
        want = re.compile("".join({"*": "(?s:.*)", "^": r"[^a-zA-Z0-9]"}.get(c, re.escape(c)) for c in source), re.I)
        texts = [f"\n{u.replace('/', chr(10) + '/', 1)}\n" for u in urls]
        texts = [t[0 if glob[0] in "*^" else 1 : None if glob[-1] in "*^" else -1] for t in texts]
        found = judge([f"http://{u}" for u in urls], (), (glob,))["verdict"].tolist()
        assert found == ["block" if want.fullmatch(t) else "allow" for t in texts], glob


def test_one_very_long_url_among_many():
    urls = [f"http://x.org/{i}" for i in range(3000)] + ["http://x.org/" + "y" * 200_000 + "/casino"]
    assert judge(urls, (), SPAM_GLOBS)["verdict"].tolist() == ["allow"] * 3000 + ["block"]


# -- repeated lines ---------------------------------------------------------------------


def test_repeated_windows_go_after_their_first_place(spark):
    rows = [
        (1, "a\nb\nc\nd\nx", 0), (2, "y\nb\nc \nd\nz\na\nb\nc", 0), (3, "b\nc", 0), (4, None, 0), (5, "q\nq\nq\nq\nq", 0),
        (6, "\n\n\n\n", 0), (7, "a\nb\nc\nd\nx", 0), (None, "a\nb\nc", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int")
    found = rows_of(remove_repeated_lines(docs), "doc_id")
    assert {k: r.text for k, r in found.items()} == {
        1: "a\nb\nc\nd\nx", 2: "y\nz", 3: "b\nc", 4: None, 5: "q\nq\nq", 6: "\n\n\n\n", 7: "", None: "a\nb\nc"
    }
    assert found[2].removed_lines == 6 and found[1].removed_lines == 0
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_of_one_or_two_lines_go(spark):
    long, other = prose(1, 51), f"{prose(2, 30)}.\n{prose(3, 25)}."
    wide = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(60))
    rows = [
        (1, f"{prose(4, 9)}\n{long}\n{other}\n{wide}"), (2, f"x\n{long}\ny"), (3, f"{other}\nz"), (4, f"{wide}\nv"), (5, "one line"), (6, "one line "),
        (7, "two\nlines"), (8, "two\nlines"), (9, "one line\nmore"), (10, f"{prose(5, 17)} {long}\nw"), (11, f"{prose(5, 17)} {prose(6, 40)}"),
    ]
    found = rows_of(remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")), "doc_id")
    assert {k: r.text for k, r in found.items() if k < 10} == {
        1: rows[0][1], 2: "x\ny", 3: "z", 4: "v", 5: "one line", 6: "", 7: "two\nlines", 8: "", 9: "one line\nmore"
    }
    assert [found[i].removed_lines for i in (2, 3, 6, 8, 9)] == [1, 2, 1, 2, 0]
    assert found[11].text == rows[10][1]


def test_what_is_left_of_two_lines_stays_on_two(spark):
    shared = [f"{prose(i, 13)}." for i in range(4)]
    rows = [(1, f"{shared[0]} {shared[1]}\n{shared[2]} {shared[3]}"), (2, f"{prose(8, 13)}. {shared[1]}\n{shared[2]} {shared[3]} {prose(9, 13)}.")]
    found = rows_of(remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")), "doc_id")
    assert found[1].text == rows[0][1] and found[2].text == f"{prose(8, 13)}. \n{prose(9, 13)}."
