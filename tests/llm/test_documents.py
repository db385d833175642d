"""Document operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from shopstar.llm.decontaminate import find_benchmark_text
from shopstar.llm.encoding import WordEncoder, byte_bpe_file, word_encoder
from shopstar.llm.importance import gram_counts, importance_weights, resample, top_threshold
from shopstar.llm.language import identify_languages, label_words, learn_languages
from shopstar.llm.packing import Capacity, pack_documents, plan_fillings
from shopstar.llm.simhash import near_duplicates
from shopstar.llm.suffix_dedup import (
    _compress_texts, _cut_pieces, _emit_anchors, _piece_type, _shared_anchors, _unpack, _with_texts, remove_repeats)
from shopstar.llm.token_counts import PieceCounter, count_tokens
from shopstar.llm.token_files import read_token_files, write_token_files
from tests.llm.rows import corpus, made_up_texts


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def exact_ids(texts):
    tokenizer = Tokenizer.from_file(byte_bpe_file())
    return [found.ids for found in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("most_holders", [0, 4, 2000])
def test_repeated_passages_are_cut_from_later_documents(spark, monkeypatch, most_holders):
    monkeypatch.setattr("shopstar.llm.suffix_dedup.GROUP_BYTES", 4000)
    texts = made_up_texts(60)
    ids = [*range(59), 58]  # the last two rows share an id
    first = {}
    for i, text in zip(ids, texts):
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first[data[at : at + 50]] = min(i, first.get(data[at : at + 50], i))
    want = set()
    for i, text in zip(ids, texts):
        data, cut = (text or "").encode(), set()
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < i:
                cut.update(range(at, at + 50))
        want.add((i, len(data), len(cut), sum(c - 1 not in cut for c in cut),
                  bytes(b for at, b in enumerate(data) if at not in cut)))
    found = remove_repeats(corpus(spark, texts, ids), most_holders=most_holders).drop("key", "others").collect()
    assert {(*row[:4], bytes(row.kept)) for row in found} == want and len(found) == 60


def test_a_group_sends_each_string_of_a_crowded_passage_once():
    rnd = random.Random(11)
    some = lambda size: bytes(rnd.choice(b"abcdefgh ") for _ in range(size))
    passage = some(200)
    docs = pa.table({"doc_id": range(300), "key": range(300), "part": pa.array([0] * 300, pa.int32()),
                     "data": [some(60) + passage + some(60) for _ in range(300)]})
    shared = _shared_anchors(100)(_emit_anchors(50, 1)(docs))
    sent = _cut_pieces(50, 1)(docs, shared)
    pieces = _unpack(sent.filter(sent.column("home").is_null()).column("packed"), _piece_type(50))
    within = [row for row in pieces if row["bytes"].tobytes().strip(b"\0") in passage]
    assert len(within) == 151 and {row["doc"] for row in within} == {0}


def test_texts_travel_compressed():
    text = b"made up words that are said again and again, " * 20
    docs = pa.record_batch({"doc_id": [1, 2], "data": [text, b""]})
    sent = pa.Table.from_batches(_compress_texts(iter([docs])))
    assert len(sent.column("data")[0].as_py()) < len(text) / 5
    assert _with_texts(sent).to_pylist() == docs.to_pylist()


def test_rows_without_id_neither_cut_nor_are_cut(spark):
    text = "made up words that go on for rather more than fifty bytes in all"
    found = remove_repeats(corpus(spark, [text, text, text], [None, 5, 6])).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in found) == [(0, 0), (5, 0), (6, len(text))]


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts(80, seed=2)

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    found = near_duplicates(corpus(spark, texts)).collect()
    assert {tuple(row) for row in found} == {(i, f"{p:016x}", root[i]) for i, p in enumerate(prints)}


def test_benchmark_passages_are_found_word_by_word(spark):
    texts = made_up_texts(60, seed=3)
    items = [(1, texts[5].upper().replace("É", "é").replace("Ñ", "ñ")), (2, "one"), (None, texts[20]), (3, None), (4, "")]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    want = []
    for i, text in enumerate(texts):
        words, hit, named = find(text), set(), set()
        for item, passage in items:
            passage = find(passage)
            size = min(10, len(passage))
            for start in range(len(passage) - size + 1 if passage else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == passage[start : start + size]:
                        hit.update(range(at, at + size))
                        named |= {str(item)} - {"None"}
        want.append((i, len(words), sorted(hit), sorted(named)))
    found = find_benchmark_text(corpus(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == want


def test_word_by_word_ids_equal_whole_texts():
    rnd = random.Random(4)
    texts = ["".join(rnd.choice("ab  \n\n\t\xa0é!1's$.ß 中_×\x1c") for _ in range(rnd.randint(0, 30)))
             for _ in range(3000)] + ["a <|endoftext|> b", "<|endoftext|>", "a<|endoftext|>\n b <|endoftext| >"]
    found = word_encoder(byte_bpe_file()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == exact_ids(texts)
    assert np.frombuffer(found[3000], "<u4").tolist() == [64, 220, 50256, 275]


def test_words_are_looked_up_once_for_all_texts_together():
    encoder, asked = WordEncoder(byte_bpe_file()), []

    class Asked(dict):
        parts = {}

        def __missing__(self, word):
            asked.append(word)
            return b"\1\0\0\0"

    encoder._words = Asked()
    found = encoder.encode(pa.array(["a word, a word", None, "one word,"]))
    assert len(asked) == len(set(asked)) and [len(ids) // 4 for ids in found] == [4, 0, 2]


def test_remembered_words_stay_within_their_limit():
    encoder = WordEncoder(byte_bpe_file(), most_words=1000)
    for start in range(0, 20_000, 100):
        encoder.encode([f"a {n:05d}" for n in range(start, start + 100)])
        assert len(encoder._words) + len(encoder._words.parts) + len(encoder._words._earlier) <= 1300


def test_token_files_give_back_all_ids_in_order(spark, scratch_dir):
    texts = made_up_texts(50, seed=5)
    write_token_files(corpus(spark, texts), f"{scratch_dir}/tokens", byte_bpe_file())
    stored = {row.doc_id: row for row in read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    start = 0
    for i, ids in enumerate(exact_ids(texts)):
        assert (stored[i].start, stored[i].tokens) == (start, [*ids, 2])
        start += len(ids) + 1


def test_packed_pieces_rebuild_the_documents(spark):
    texts = [*made_up_texts(50, seed=6), "word " * 2500]
    pieces, places = defaultdict(list), defaultdict(list)
    for row in pack_documents(corpus(spark, texts), byte_bpe_file()).collect():
        pieces[row.doc_id].append(row)
        places[row.sequence_id].append((row.offset, row.length))
    for i, ids in enumerate(exact_ids(texts)):
        ids, at = [*ids, 2], 0
        for row in sorted(pieces[i], key=lambda row: row.piece):
            part = np.array(ids[at : at + row.length], "<u4")
            assert (row.start, row.ids_crc32) == (at, zlib.crc32(part.tobytes()))
            at += row.length
        assert at == len(ids) and len(pieces[i]) == -(-len(ids) // 1024)
    for used in places.values():
        end = 0
        for offset, length in sorted(used):
            assert offset == end
            end += length
        assert end <= 1024


def test_fillings_keep_every_capacity():
    rnd = random.Random(7)
    counts = {length: rnd.randint(1, 50) for length in rnd.sample(range(1, 101), 40)}
    capacity = Capacity(tokens=100, documents=3, attention=10_000)
    left = dict(counts)
    for lengths, repeats in plan_fillings(counts, capacity):
        assert sum(lengths) <= 100 and len(lengths) <= 3 and sum(n * n for n in lengths) <= 10_000
        for length in lengths:
            left[length] -= repeats
    assert not any(left.values())


def test_piece_counts_equal_the_greedy_split(spark):
    def greedy(word, pieces):
        count = 0
        while word:
            size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
            if not size:
                return 1
            word, count = word[size:], count + 1
        return count

    rnd = random.Random(8)
    some = lambda most: bytes(rnd.choice(b"abc") for _ in range(rnd.randint(1, most)))
    for _ in range(200):
        pieces = {some(5) for _ in range(6)}
        counter = PieceCounter(pieces)
        for word in [some(12) for _ in range(30)]:
            assert counter.count(word) == greedy(word, pieces)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = {row.doc_id: row.n_words for row in count_tokens(corpus(spark, [None, "", "It's 12!"]), vocabulary).collect()}
    assert found == {0: 0, 1: 0, 2: 5}


def test_languages_and_their_spans(spark):
    english = "the house and the garden with some other things that were there"
    german = "das haus und der garten mit einigen anderen dingen die dort waren"
    model = learn_languages(corpus(spark, [english] * 3).union(
        corpus(spark, [german] * 3, [7, 8, None]).withColumn("lang", F.lit("de"))))
    texts = [english, german, f"{english} {german}", None, "12 !", "дом"]
    found = {row.doc_id: row for row in identify_languages(corpus(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 3, 4)] == ["en", "de", "und", "und"]
    assert [span.lang for span in found[2].spans] == ["en", "de"] and found[2].spans[1].first == 12
    assert found[5].lang_pred in ("en", "de")


def test_texts_in_no_learned_language_score_low(spark):
    english = "the house and the garden with some other things that were there"
    german = "das haus und der garten mit einigen anderen dingen die dort waren"
    docs = corpus(spark, [f"{english} " * 40] * 6).union(
        corpus(spark, [f"{german} " * 40] * 6, range(6, 12)).withColumn("lang", F.lit("de")))
    # Letter junk made up for the test.
    texts = [english, "дом и сад", "το σπίτι", "房子 和 花园", "xkqj zvwp qqzx jkvb wxyz", f"{english} дом", "then"]
    found = {row.doc_id: row for row in identify_languages(corpus(spark, texts), learn_languages(docs)).collect()}
    assert [found[i].score for i in (0, 1, 2, 3, 4, 6)] == [1, 0, 0, 0, 0, 1]
    assert found[5].lang_pred == "en" and 0.9 < found[5].score < 1
    mixed = docs.union(corpus(spark, texts[1:5], range(20, 24)).withColumn("lang", F.lit(None).cast("string")))
    kept = keep_known_languages(spark, mixed, "").collect()
    assert sorted(row.doc_id for row in kept) == list(range(12))


def test_word_labels_are_the_best_path():
    rnd = np.random.default_rng(9)
    for _ in range(200):
        scores, penalty = rnd.normal(size=(6, 3)) * 3, rnd.uniform(0, 4)
        value = lambda path: scores[range(6), path].sum() - penalty * np.count_nonzero(np.diff(path))
        best = max(value(np.array(path)) for path in np.ndindex(*[3] * 6))
        assert value(label_words(scores, penalty)) == pytest.approx(best)


def test_documents_like_the_targets_are_drawn(spark):
    good, poor = "clear prose about the house and its garden", "buy now !!! cheap $$$ click here"
    docs = corpus(spark, [good, poor] * 100 + [None, ""])
    targets = docs.where("doc_id % 2 = 0 AND doc_id < 100")
    drawn = resample(importance_weights(docs, gram_counts(docs, targets))).collect()
    chosen = [row.doc_id for row in drawn if row.selected]
    assert len(drawn) == 202 and len(chosen) == 101
    assert sum(i % 2 == 0 for i in chosen) > 75


def test_threshold_is_the_exact_kth_value(spark, monkeypatch):
    monkeypatch.setattr("shopstar.llm.importance.BOUNDARY_ROWS", 3)
    rnd = random.Random(10)
    values = [rnd.gauss(0, 5) for _ in range(500)] + [1.5] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 100, 220, 550):
        assert top_threshold(df, "v", k) == sorted(values, reverse=True)[k - 1]
