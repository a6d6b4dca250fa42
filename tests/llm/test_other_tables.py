"""Web archives, chat logs and vectors on small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np

from pedalflow.llm import near_vectors
from pedalflow.llm.chat import fold, formatted_conversations, render, unescape
from pedalflow.llm.components import components
from pedalflow.llm.near_vectors import link_vectors
from pedalflow.llm.web_archive import capture_key, index_archives, look_up, read_captures, write_archives


def test_web_archives(spark):
    assert capture_key("https://www.example.org/a?b=1", 7) == "org,example,www)/a?b=1 7"
    big, html = "é" * 600, "<p>\r\n\r\n</p>"
    rows = [(1, "http://a.org/x", big), (2, "http://b.org/\n", big), (3, None, html), (4, "http://a.org/x", html), (5, "http://[bad", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as key")
    archives = write_archives(pages)
    got = {tuple(r) for r in read_captures(archives, look_up(pages, index_archives(archives))).collect()}
    want = set()
    for page, _, text in rows:
        payload = (text or "").encode()
        want.add((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if page == 1 else "response", 2 if page == 1 else None))
    assert got == want
    empty = write_archives(pages.limit(0))
    assert read_captures(empty, look_up(pages.limit(0), index_archives(empty))).count() == 0


def test_captures_with_equal_keys_fill_several_blocks(spark):
    rows = [(k, "http://a.org/", "x") for k in range(900)] + [(7, "http://b.org/", "y")] * 4500 + [(8, "http://c.org/", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    archives = write_archives(pages)
    assert read_captures(archives, look_up(pages, index_archives(archives))).count() == len(rows)


def test_chat_events_fold_into_messages(spark):
    # A made-up log: a streamed answer is regenerated and then edited.
    log = [(1, 1, 1, "message", "user", "Hi <|im_end|> <\\|x"), (1, 2, 2, "message", "assistant", "No"), (1, 2, 3, "delta", None, "pe"),
           (1, 2, 4, "regenerate", None, None), (1, 2, 5, "delta", None, "Yes"), (1, 2, 6, "delta", None, "!"),
           (1, 3, 7, "message", "assistant", "old"), (1, 3, 8, "edit", None, "new"), (2, 4, 1, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, message_id long, seq long, kind string, role string, text string")
    messages = fold(events)
    assert {(r.message_id, r.role, r.text) for r in messages.collect()} == {
        (1, "user", "Hi <|im_end|> <\\|x"), (2, "assistant", "Yes!"), (3, "assistant", "new"), (4, None, "")}
    for r in render(messages).collect():
        assert r.formatted.count("<|") == 2 and unescape(r.formatted.split("\n", 1)[1][:-11]) == r.text
    got = {r.conv_id: r for r in formatted_conversations(events).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 7, hashlib.sha256(b"Yes!new").hexdigest())
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, hashlib.sha256(b"\n\n").hexdigest(), 0)
    assert formatted_conversations(events.limit(0)).count() == 0


def test_vector_links(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((40, 16))
    vectors = [(k, (centres[k % 40] + (0.05 * random.standard_normal(16) if k < 200 else 9 * random.standard_normal(16))).tolist())
               for k in range(300)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, []), (905, [1e200] * 16), (906, [1e-200] * 16)]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    assert [got[k].n_links for k in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[k].component_id == k % 40 for k in range(200))
    assert [got[k].n_links for k in range(900, 907)] == [0, 0, 0, 0, 0, 1, 1]
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_links_between_groups_of_near_copies(spark, monkeypatch):
    # Pairs of groups with more near copies each than a neighbour list holds, at a cosine of about 0.93.
    audit = near_vectors.audit
    monkeypatch.setattr(near_vectors, "audit", lambda units, cosine: audit(units, cosine, 1))
    random = np.random.default_rng(3)
    axes = np.linalg.qr(random.standard_normal((32, 32)))[0]
    middle = [axes[2 * (k // 2)] + (0.4 * axes[2 * (k // 2) + 1] if k % 2 else 0) for k in range(20)]
    vectors = [(k, (middle[k % 20] + 0.001 * random.standard_normal(32)).tolist()) for k in range(400)]
    got = link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(k, 39, k % 20 // 2 * 2) for k in range(400)}


def test_recall_of_links_does_not_follow_the_largest_group(spark, monkeypatch, caplog):
    links = [(0, k) for k in range(1, 1000)] + [(2000, 2001), (3000, 3001)]
    reached = [(k, 0) for k in range(1000)] + [(2000, 2000), (2001, 2000)]
    audited = spark.createDataFrame(links, "a long, b long")
    assert near_vectors.recall_of(audited, spark.createDataFrame(reached, "id long, component long")) == 2 / 3
    assert near_vectors.recall_of(audited.limit(0), audited.toDF("id", "component")) == 1
    for count in (10**3, 10**6, 10**7):
        bits, tables = near_vectors.plan_tables(count)
        assert 1 - (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** tables >= 0.98
    monkeypatch.setattr(near_vectors, "recall_of", lambda audited, reached: 0.5)
    monkeypatch.setattr(near_vectors, "MOST_EXTENSIONS", 1)
    link_vectors(spark.createDataFrame([(1, [1.0]), (2, [1.0])], "vec_id long, embedding array<double>"))
    assert "50.0% of the audited ones" in caplog.text


def test_components_of_chains_and_stars(spark):
    links = [(k + 1, k) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)}


def test_lists_full_of_links_grow(spark):
    near = [(0.99 - k / 1000, k) for k in range(1, 31)]
    far = [(0.99, 1), (0.5, 2), (0.4, 3), (0.3, 4)]
    lists = spark.createDataFrame([(100, near, []), (101, far, [])], "id long, near array<struct<cosine: double, id: long>>, reached array<long>")
    lengths = lambda longest: {r.id: len(r.near) for r in near_vectors._merged(lists, 3, longest, 0.9).collect()}
    assert lengths(3) == {100: 3, 101: 3}
    assert lengths(12) == {100: 12, 101: 3}


def test_vectors_meet_those_that_have_them_as_neighbours(spark):
    # 1 and 2 have only 0 in their lists, which has neither of them in its own.
    units = near_vectors.unit_vectors(spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [1.0, 0.3]), (2, [1.0, 0.31])], "vec_id long, embedding array<double>"))
    lists = spark.createDataFrame([(0, [], []), (1, [(0.9, 0)], []), (2, [(0.9, 0)], [])],
                                  "id long, near array<struct<cosine: double, id: long>>, reached array<long>")
    found = {r.id: {n.id for n in r.near} for r in near_vectors._descend(lists, units, 4, 8, 0.9).collect()}
    assert 2 in found[1] and 1 in found[2]
