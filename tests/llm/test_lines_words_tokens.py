"""Repeated lines, spelling variants and aligned tokens on small made-up rows, odd ones
included, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import duckdb
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pedalflow.llm import token_alignment
from pedalflow.llm.bpe import byte_letters
from pedalflow.llm.line_dedup import LINE_DEDUP_SQL, kept_lines, without_repeated_lines
from pedalflow.llm.spelling import spelling_variants, with_trie_nodes, words_of
from pedalflow.llm.token_alignment import Aligner, aligned_tokens, ends_inside

SCHEMA = "doc_id long, text string, line string, n int, row string, hash string"
MENU = "Home | Products | About"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, "x", 1, "x", "x") for k, text in rows], SCHEMA)


def test_repeated_lines_stay_in_the_first_document(spark):
    rows = [(3, f"{MENU}\nown text of three\n\n  {MENU.upper()}\t"), (1, f"{MENU}\nshort\n{MENU}"), (2, f"\x0b{MENU} \nshort\n"),
            (4, None), (5, ""), (6, MENU + "\xa0"), (None, MENU), (7, "é" * 9 + "\n" + "ß" * 10), (8, "é" * 9 + "\nß" + "ß" * 9),
            (9, f"{MENU}\n" * 20_000), (2, f"\x0b{MENU} \nshort\n"), (2, f"another text\n{MENU}")]
    got = Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in without_repeated_lines(documents(spark, rows)).collect())
    assert got == Counter([
        (3, 4, 2, "own text of three\n"), (1, 3, 0, f"{MENU}\nshort\n{MENU}"), (2, 3, 1, "short\n"), (2, 3, 1, "short\n"),
        (4, 1, 0, ""), (5, 1, 0, ""), (6, 1, 0, MENU + "\xa0"), (None, 1, 0, MENU), (7, 2, 0, "é" * 9 + "\n" + "ß" * 10),
        (8, 2, 1, "é" * 9), (9, 20_001, 20_000, ""), (2, 2, 1, "another text")])
    few = without_repeated_lines(documents(spark, rows), most_broadcast=0)
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in few.collect()) == got
    often = without_repeated_lines(documents(spark, rows), min_documents=4).collect()
    assert {r.doc_id for r in often if r.n_dropped} == {2, 3, 9}
    assert without_repeated_lines(documents(spark, rows).limit(0)).count() == 0


def test_kept_lines_equal_their_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert {tuple(r) for r in kept_lines(spark, sf001).collect()} == {*con.execute(LINE_DEDUP_SQL).fetchall()}


def variants(counts, ratio=10):
    """Brute force: near words by trying every deletion, forms and roots one by one."""
    words = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= 2}
    near, holes = defaultdict(set), defaultdict(set)
    for w in words:
        for k in range(len(w)):
            holes[w[:k], w[k + 1:]].add(w)
            if (shorter := w[:k] + w[k + 1:]) in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for same in holes.values():
        for w in same:
            near[w] |= same - {w}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_spelling_variants(spark):
    random.seed(11)
    counts = Counter({"address": 3000, "adress": 90, "adresss": 30, "addresss": 20, "addres": 2, "addresses": 7, "balloon": 9, "baloon": 5,
                      "ballooon": 2, "kitchen": 2, "kitchem": 2, "étagère": 40, "étagere": 4, "once only": 1, "a" * 5000: 2, "a" * 4999: 20,
                      None: 3, "": 3, "chain01": 2, "chain02": 20, "chain12": 200, "chain13": 2000})
    for _ in range(3000):
        counts["".join(random.choice("abé") for _ in range(random.randint(6, 9)))] += random.choice([1, 2, 30])
    rows = [(w, k) for k, (w, n) in enumerate(counts.items()) for _ in range(n)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(5))
    want = variants(counts)
    assert {tuple(r) for r in got.collect()} == want
    assert any(root != form for _, form, root, *_ in want if form)
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_trie_nodes_stand_for_prefixes(spark):
    words = sorted({f"{k * 7919 % 1000:03d}" * (k % 3 + 1) for k in range(900)} | {""})
    table = with_trie_nodes(spark.createDataFrame([(w,) for w in words], "word string"), "word", "nodes")
    number = {}
    for r in table.collect():
        assert len(r.nodes) == len(r.word) + 1
        for k, node in enumerate(r.nodes):
            assert number.setdefault(r.word[:k], node) == node
    assert len({*number.values()}) == len(number)


def test_words_of_texts(spark):
    rows = [(1, "Straße, ÀÉÎôü-Kitchen! kitchens2 short"), (2, None), (None, "x" * 9000)]
    assert [tuple(r) for r in words_of(documents(spark, rows)).collect()] == [(1, "kitchen"), (1, "kitchens"), (None, "x" * 9000)]


@pytest.fixture(scope="module")
def vocabularies():
    home = os.environ["TOKENIZER_DIR"]
    return os.path.join(home, token_alignment.BYTE_VOCABULARY), os.path.join(home, token_alignment.PIECE_VOCABULARY)


def aligned(texts, vocabularies):
    """Brute force: the tokenizers' own results, grouped by comparing all end offsets."""
    first, second = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    first.encode_special_tokens = True
    code = {letter: byte for byte, letter in enumerate(byte_letters())}
    found, corpus = [], Counter()
    for text in texts:
        a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, second.encode(text or "")
        spelt_a = [bytes(map(code.__getitem__, first.id_to_token(i))) for i in a]
        spelt_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups, held_a, held_b, ends = [], [], [], [0, 0]
        if text and b"".join(spelt_a) == b"".join(spelt_b) == f" {text}".encode():
            rest = iter(zip(b, spelt_b))
            for i, spelt in zip(a, spelt_a):
                held_a.append(i)
                ends[0] += len(spelt)
                while ends[1] < ends[0]:
                    j, other = next(rest)
                    held_b.append(j)
                    ends[1] += len(other)
                if ends[0] == ends[1]:
                    groups.append((held_a, held_b))
                    held_a, held_b = [], []
        corpus.update((x[-1], y[-1]) for x, y in groups)
        found.append(groups)
    most = Counter()
    for (_, b), n in corpus.items():
        most[b] = max(most[b], n)
    for groups in found:
        links = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(groups), sum(corpus[x] == most[x[1]] for x in links),
               sum(corpus[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_aligned_tokens(spark, vocabularies):
    random.seed(5)
    parts = ["a", " the", "  ", "\n", "é", "日本", "🙂", "22", ",", "'s", "▁", "<|endoftext|>", "<0x41>", "\x00", "\xa0", "ﬁ", "wood", "chuck"]
    texts = [None, "", " ", "x" * 5000, "very long words " * 4000] + ["".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(300)]
    table = documents(spark, enumerate(texts)).unionByName(documents(spark, [(None, "the"), (7, "the")]))
    want = Counter(zip([*range(len(texts)), None, 7], aligned([*texts, "the", "the"], vocabularies)))
    # Also with so few pairs broadcast that most are joined by shuffle.
    for most in (token_alignment.MOST_BROADCAST, 5):
        assert Counter((r[0], tuple(r[1:])) for r in aligned_tokens(table, *vocabularies, most_broadcast=most).collect()) == want
    assert aligned_tokens(table.limit(0), *vocabularies).count() == 0


def test_ends_inside_groups():
    random.seed(2)
    for _ in range(300):
        last = random.randint(1, 60)
        a, b = ([*sorted(random.sample(range(1, last), random.randint(0, last - 1))), last] for _ in range(2))
        assert ends_inside(a, b) == ([k for k, x in enumerate(a) if x not in b], [k for k, x in enumerate(b) if x not in a])


def test_long_texts_are_aligned_in_parts(vocabularies, monkeypatch):
    aligner, text = Aligner(*vocabularies), "It was, as they say, a dark and stormy night in 1830. " * 50
    whole = aligner.align(text)
    monkeypatch.setattr(token_alignment, "PART_CHARS", 30)
    assert len([*aligner.parts(text)]) > 50 and aligner.align(text)[:4] == whole[:4]
