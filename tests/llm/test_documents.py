"""Corpus preparation on small made-up documents, odd rows included, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pedalflow.llm.bpe import Decoder, Encoder, Vocabulary, default_vocabulary, encode_texts
from pedalflow.llm.language_model import CLASSES, LEVELS, ClassModel, _features, _summed, _tokens, score_texts, weight_rows
from pedalflow.llm.mixing import draw, mixed, split_blocks
from pedalflow.llm.near_duplicates import keep_one_of_each, near_duplicates
from pedalflow.llm.pii import find_personal_data, mask, reliable_patterns
from pedalflow.llm.quality_rules import judge, keep_good
from pedalflow.llm.repeated_paragraphs import paragraph_starts, repeated_paragraphs, tune_bands
from pedalflow.llm.tables import only_last_table_kept, store
from pedalflow.llm.text_hash import hash_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kind string, band string"
BASE = " ".join(f"word{k}" for k in range(60))
TEXTS = [
    BASE, BASE, BASE.upper().replace("WORD30", "other"), BASE.replace("word1 ", "x ").replace("word20", "y z"),
    None, "", "  \n\t", "two words", "Two  WORDS", "the end of the\nthe end of the\n" * 3,
    "mail a.b@c.example.org or 1.2.3.4, pay 4111 1111 1111 1111, call +1 (212) 555-0100.",
    "x" * 5000, "ça coûte ½ € <|endoftext|> ΑΣ. " * 40, " ".join(f"long{k % 977}" for k in range(30000)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, None, [None, "a", "b"][k % 3], None, "extra", "extra") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def folded(text):
    return [w.encode().lower() for w in words(text)]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    vocabulary = default_vocabulary()
    for result in (judge(none), near_duplicates(none), repeated_paragraphs(none), draw(none, ["doc_id"]),
                   find_personal_data(none, ["doc_id"]), encode_texts(none, vocabulary), score_texts(none, none)):
        assert result.count() == 0


def test_quality_measures(spark, documents):
    got = {r.doc_id: r for r in judge(documents).collect()}
    for k, text in enumerate(TEXTS):
        w, r = words(text), got[k]
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {i + j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    kept = keep_good(spark, documents, "")
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in got.items() if r.kept}


def test_near_duplicates(spark, documents):
    sets = []
    for text in TEXTS:
        w = folded(text)
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates(documents.union(documents.limit(2))).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (k, len(s), group[k], group[k] == k) for k, s in enumerate(sets)}
    assert len(got) == len(TEXTS)
    assert {0, 4, 5, 7} <= {r.doc_id for r in keep_one_of_each(spark, documents, "").collect()}


def test_one_row_stays_of_near_copies_whatever_their_ids(spark):
    other, third = BASE.replace("word", "other"), BASE.replace("word", "third")
    rows = [(3, BASE), (1, BASE), (1, BASE), (1, other), (None, BASE.replace("word59", "last")), (None, third), (None, third), (2, None), (2, None)]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, BASE), (1, other), (None, third), (2, None), (2, None)]))


def test_repeated_passages_are_found_wherever_lines_break(spark):
    assert tune_bands(0.8) == (14, 4)
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    own = lambda n: [word() for _ in range(n)]
    passages = [own(n) for n in (50, 50, 80, 80, 200)]
    wrapped = lambda w: "\n".join(" ".join(w[k:k + 10]) for k in range(0, len(w), 10))
    edited = [w if k % 60 != 30 else "edited" for k, w in enumerate(passages[4])]
    # Each passage stands in two texts: in one within a long line, in the other in short lines of its own.
    texts = [" ".join([*own(40), *p, *own(30)]) for p in passages] + [f"{wrapped(own(12))}\n{wrapped(p)}\n" for p in [*passages[:4], edited]]
    texts += [" ".join(own(300)) for _ in range(20)] + [None, "", "a b " * 400, " ".join(passages[0][:12]), f"{BASE} {BASE}"]
    rows = [(k, text, 1) for k, text in enumerate(texts)]
    got = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    found = {r.doc_id for r in got}
    assert found == {*range(10), 32, 34}
    for r in got:
        if r.doc_id < 10:
            assert r.first_doc_id == r.doc_id % 5 and r.removed == (r.doc_id >= 5)
            mine, first = (words(texts[k])[start: start + 8] for k, start in ((r.doc_id, r.start), (r.first_doc_id, r.first_start)))
            assert len({*mine} & {*first}) >= 7
    # The three short paragraphs that were edited count as different; the others are found.
    assert sum(r.n_words for r in got if r.doc_id == 9) >= 80


def test_similar_paragraphs_are_linked_without_equal_ones_beside_them(spark):
    draw = random.Random(7)
    texts, want = [], set()
    while len(texts) < 120:
        # Made-up words; the copy differs in its last word, so no paragraph but the last stays the same.
        text = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(draw.randrange(24, 40))]
        if paragraph_starts(*hash_words(pa.array([" ".join(text)]))[:2]).sum() == 1:
            want.add((len(texts) + 1, len(texts)))
            texts += [" ".join(text), " ".join([*text[:-1], "edited"])]
    uncut = {k for k, text in enumerate(texts) if paragraph_starts(*hash_words(pa.array([text]))[:2]).sum() == 1}
    got = repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id) for r in got if r.removed and r.doc_id in uncut} == {pair for pair in want if pair[0] in uncut}


def test_encoding_equals_the_tokenizers_library(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_vocabulary())
    for r in encode_texts(documents, default_vocabulary()).collect():
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, bytes(r.ids), r.ids_sha256) == (len(ids), raw, hashlib.sha256(raw).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_streamed_words_round_trip():
    vocabulary = Vocabulary(default_vocabulary())
    encoder, decoder = Encoder(vocabulary), Decoder(vocabulary, raw=True)
    for word in ("ab" * 3000, "thethe" * 700, "日本語" * 500):
        assert "".join(decoder.decode(encoder.encode(word))) == word + " "


def test_mix_meets_its_targets(spark, documents):
    rows = draw(documents, ["doc_id", "source"], shards=4).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(words(TEXTS[r._kept.doc_id]))
        assert sum(d.words for d in r.draws) <= 3 * r.size
        size[r._kept.source] += r.size
        taken[r._kept.source] += sum(d.words for d in r.draws)
        target[r._kept.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - t) <= 1 and t <= 3 * size[s] for s, t in target.items())
    again = draw(documents, ["doc_id", "source"], shards=4).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_come_near_targets_worked_out_by_hand(spark):
    # 8,000 words in all at weights 5, 2, 1: source a stops at three times its size, and b and c share the rest 2 to 1.
    sizes = {"a": 1000, "b": 2000, "c": 5000}
    targets = {"a": 3000, "b": 5000 * 2 / 3, "c": 5000 / 3}
    rows = [(k, "w " * 10, s, k % 7) for s, n in sizes.items() for k in range({"a": 0, "b": 1000, "c": 2000}[s], {"a": 0, "b": 1000, "c": 2000}[s] + n // 10)]
    copies = mixed(spark, spark.createDataFrame(rows + [(9000, None, "a", 1), (9001, " ", "c", 1)], "doc_id long, text string, source string, key int"), "").collect()
    taken = Counter(r.source for r in copies)
    assert all(abs(10 * taken[s] - t) <= 5 for s, t in targets.items())
    assert max(Counter(r.doc_id for r in copies).values()) == 3 and {r.text for r in copies} == {"w " * 10}


def test_stages_keep_columns_of_any_name(spark, documents):
    names = ["row", "kept", "_row", "_kept", "_text", "masked", "_masked", "key", "place", "block", "draws", "shard", "size", "id", "component_id", "from"]
    table = documents.select("*", *[F.lit(k).alias(name) for k, name in enumerate(names)])
    for stage in (keep_good, keep_one_of_each, mask, mixed):
        result = stage(spark, table, "")
        assert result.columns == table.columns
        assert {tuple(r[name] for name in names) for r in result.collect()} == {(*range(len(names)),)}


def test_used_tables_are_removed(spark):
    with only_last_table_kept(spark):
        first = store(spark.range(3), "first")
        last = store(first.withColumn("x", F.lit(1)), "last")
    assert last.count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist|FILE_NOT_EXIST"):
        spark.read.parquet(first.inputFiles()[0]).count()


def test_blocks_are_split_whole(spark):
    ends = {r.place: r.ends for r in split_blocks(spark.createDataFrame([(0, 700), (1, 0), (2, 55)], "place int, blocks long"), 5).collect()}
    assert (ends[0][-1], ends[1], ends[2][-1]) == (700, [0] * 5, 55)
    sizes = [sum(ends[p][k] - (ends[p][k - 1] if k else 0) for p in ends) for k in range(5)]
    assert max(sizes) - min(sizes) <= 2


def test_personal_data(spark, documents):
    found = {r._kept.doc_id: r for r in find_personal_data(documents, ["doc_id"]).collect()}
    text = TEXTS[10]
    assert [(s.kind, text[s.start:s.end]) for s in found[10].found] == [
        ("email", "a.b@c.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert (found[4].n_email, found[4].found) == (0, [])
    masked = {r.doc_id: r for r in mask(spark, documents, "").collect()}
    assert masked[10].text == "mail [EMAIL] or [IP], pay [CARD], call [PHONE]."
    assert masked[0].text == BASE and masked[4].text is None


def test_contexts_reveal_irregular_numbers(spark):
    # Made-up numbers: known ones teach a context, which then reveals another.
    texts = [f"please phone me at +1 212 555 010{k} today" for k in range(8)] + ["please phone me at 212-555-0199 today", "order 1234567 came"]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"]).collect()
    spans = {r._kept.doc_id: [(s.kind, texts[r._kept.doc_id][s.start:s.end]) for s in r.found] for r in got}
    assert spans[8] == [("phone", "212-555-0199")] and spans[9] == []
    edges = spark.createDataFrame([("a b", str(k), "ip" if k < 3 else None) for k in range(9)], "context string, instance string, kind string")
    assert reliable_patterns(edges).count() == 0


def test_contexts_reveal_numbers_in_groups_and_spelt_addresses(spark):
    # Made-up numbers and addresses.
    hidden = ["(212) 555-0199", "212 555 0199", "212-555-0199", "01 23 45 67 89", "4111 1111 1111 1112", "555-0199"]
    spelt = ["jane at example dot com", "jane dot roe (at) example.com"]
    texts = ([f"please phone me at +1 212 555 01{k}" for k in range(10, 60)] + [f"now write to jane{k}@example.com" for k in range(50)]
             + [f"please phone me at {x} 24 hours" for x in hidden] + [f"now write to {x} today" for x in spelt])
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"]).collect()
    spans = {r._kept.doc_id: [(s.kind, texts[r._kept.doc_id][s.start:s.end]) for s in r.found] for r in got}
    assert [spans[k] for k in range(100, len(texts))] == [[("phone", x)] for x in hidden] + [[("email", x)] for x in spelt]


def test_language_model(spark, documents):
    training = documents.filter("doc_id not in (1, 7)")
    counts = Counter(w for k, t in enumerate(TEXTS) if k not in (1, 7) for w in [*folded(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(documents, training).collect():
        tokens = [*folded(TEXTS[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert r.score < 0


def test_class_probabilities_are_computed_in_small_parts():
    random_ = np.random.default_rng(1)
    tokens, features = random_.integers(0, 2**64, 100_001, dtype=np.uint64), random_.integers(0, 2**64, (3, 100_001), dtype=np.uint64)
    shares = [np.log(random_.dirichlet(np.ones(CLASSES), CLASSES**level)).astype(np.float32) for level in range(LEVELS)]
    model = ClassModel(shares, random_.normal(size=(512, CLASSES)).astype(np.float32))
    for level, (rows, own, likely, chosen) in enumerate(model.levels(tokens, features)):
        above = (tokens >> np.uint64(60 - 4 * level) >> np.uint64(4)).astype(int) if level else np.zeros(len(tokens), dtype=int)
        expected = np.exp(shares[level][above] + model.weights[rows].sum(axis=0))
        expected /= expected.sum(axis=1, keepdims=True)
        assert np.allclose(np.stack([likely.real, likely.imag], axis=1).reshape(CLASSES, -1).T, expected, atol=1e-5)
        assert np.allclose(np.exp(chosen), expected[np.arange(len(own)), own], atol=1e-5)
    tracemalloc.start()
    for _ in model.levels(tokens, features, with_likely=False):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Two whole tables of scores.
    assert peak < 2 * len(tokens) * CLASSES * 4


def test_larger_corpora_have_more_weights():
    rows = [weight_rows(n) for n in (20_000_000, 50_000_000, 100_000_000)]
    assert rows[1] > 1.3 * rows[0] and rows[2] > 1.7 * rows[0]


def test_all_levels_are_summed_over_all_texts(spark, documents):
    random_ = np.random.default_rng(2)
    shares = [np.log(random_.dirichlet(np.ones(CLASSES), CLASSES**level)).astype(np.float32) for level in range(LEVELS)]
    model = ClassModel(shares, random_.normal(size=(4 * 300, CLASSES)).astype(np.float32))
    tokens, at = _tokens(pa.array(TEXTS, pa.string()))
    seen, expected = np.zeros((2, 4 * 300, CLASSES))
    for rows, own, likely, _ in model.levels(tokens, _features(tokens, at)):
        for row in rows:
            np.add.at(seen, (row, own), 1)
            np.add.at(expected, row, np.ascontiguousarray(likely.T).view(np.float32))
    assert all(part.any() for part in np.split(seen, LEVELS))
    for got, sums in zip(_summed(documents.select("text"), model, with_seen=True), (seen, expected)):
        assert np.allclose(got, sums, atol=1e-3)


def test_model_beats_single_words_on_held_out_texts(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 7 == 2]
    unseen = documents.filter(documents.doc_id.isin(held))
    scores = score_texts(unseen, documents.filter(~documents.doc_id.isin(held))).agg({"score": "sum", "base_score": "sum"}).first()
    assert scores["sum(score)"] > scores["sum(base_score)"]


def test_model_learns_which_words_follow_which(spark):
    # Made-up words: each first word has a second one of its own.
    text = lambda firsts, shift=0: " ".join(f"first{a} second{(7 * b) % 50}" for a, b in zip(firsts, firsts[shift:] + firsts[:shift]))
    orders = [[(a * k + k // 7) % 50 for a in range(50)] for k in range(1, 300) if k % 2 and k % 5]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    paired, broken = score_texts(frame([text(orders[3]), text(orders[3], 1)]), frame(map(text, orders))).orderBy("doc_id").collect()
    assert paired.base_score == pytest.approx(broken.base_score)
    assert paired.score > broken.score + 20
    assert paired.score > paired.base_score + 20
