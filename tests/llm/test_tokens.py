import os
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlens.llm import packing, piece_counts, token_store
from orderlens.llm.tokens import TextEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
END = 2


TOKENIZER = Tokenizer.from_file(PATH)


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [END]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def encoders():
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return [(TextEncoder(p), Tokenizer.from_file(p)) for p in (PATH, other)]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("aAbcİΣσ'ts19 .,!\n\t́ \x1c<|>é")), max_size=4))
def test_encoding_by_word_equals_encoding_whole_texts(encoders, texts):
    for ours, theirs in encoders:
        for text, got in zip(texts, ours.encode(texts)):
            assert np.frombuffer(got, "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_accented_words_are_cut_by_the_model_alone(monkeypatch):
    encoder = TextEncoder(PATH)
    texts = [" Ça été où, GROSS groß... Ÿ ", "", "Été\tété!"]
    want = [TOKENIZER.encode(t, add_special_tokens=False).ids for t in texts]
    seen = []
    joined = encoder._joined_ids
    monkeypatch.setattr(encoder, "_joined_ids", lambda words: seen.extend(w for w in words if w) or joined(words))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
    assert seen == []
    # A caron that joins the small letter only, and a capital that is two characters in lower case.
    odd = ["J\u030c j\u030c \u0130 \u0130a"]
    assert np.frombuffer(encoder.encode(odd)[0], "<u4").tolist() == TOKENIZER.encode(odd[0], add_special_tokens=False).ids


def test_a_known_word_is_not_cut_again_for_its_case_or_punctuation(monkeypatch):
    encoder = TextEncoder(PATH)
    encoder.encode(["Gestrandet, Été!"])
    monkeypatch.setattr(encoder, "_letters", lambda word: pytest.fail(f"{word} was cut again"))
    text = "GESTRANDET gestrandet... été"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 2000), min_size=1, max_size=1500))
def test_levels_round_trip_and_give_single_tokens(ids):
    levels = token_store.encode_levels(np.array(ids, np.uint32))
    assert token_store.decode_levels(levels, len(ids)).tolist() == ids
    for i in {0, len(ids) // 2, len(ids) - 1}:
        assert token_store.token_at(levels, i) == ids[i]


def test_store_holds_all_documents_in_order(spark, docs, documents):
    path = tempfile.mkdtemp(prefix="tokens-") + "/store"
    token_store.write_token_store(docs, path, PATH, END)
    segments = token_store.read_segments(spark, path)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.document_checksums(segments).collect()}
    stream, want = [], {}
    for row in sorted(documents):
        ids = ids_of(row[1])
        want[row[0]] = (len(stream), len(ids), crc(ids))
        stream += ids
    assert got == want
    places = [0, 777, len(stream) - 1, len(stream)]
    assert token_store.read_tokens(segments, places) == {p: stream[p] for p in places[:-1]}


def test_store_with_odd_and_no_rows(spark, odd_docs, no_docs):
    root = tempfile.mkdtemp(prefix="tokens-")
    token_store.write_token_store(odd_docs, f"{root}/odd", PATH, END)
    assert token_store.document_checksums(token_store.read_segments(spark, f"{root}/odd")).count() == odd_docs.count()
    token_store.write_token_store(no_docs, f"{root}/none", PATH, END)
    assert token_store.document_checksums(token_store.read_segments(spark, f"{root}/none")).count() == 0


def check_packing(rows, texts, length):
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc_id, own in pieces.items():
        ids, at = ids_of(texts[doc_id]), 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == crc(ids[at:at + r.length])
            at += r.length
        assert at == len(ids)
    assert sorted(windows) == list(range(len(windows)))
    for sequence, own in windows.items():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == length or sequence == len(windows) - 1 and at < length


def test_packing_holds_every_token_once(docs, documents):
    check_packing(packing.pack(docs, PATH, END, length=512, quantum=64).collect(), {r[0]: r[1] for r in documents}, 512)


def test_packed_sequences_hold_the_target_mixture(spark):
    rows = [(i, "word " * 299, ["a", "b", "c"][min(i % 10 // 5 + i % 10 // 8, 2)]) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    source = {r[0]: r[2] for r in rows}
    mixes = defaultdict(lambda: defaultdict(int))
    for r in packing.pack(df, PATH, END, length=4000, quantum=100).collect():
        mixes[r.sequence_id][source[r.doc_id]] += r.length
    for sequence in list(mixes)[:12]:
        if sequence < 13:
            for name, share in (("a", 0.5), ("b", 0.3), ("c", 0.2)):
                assert abs(mixes[sequence][name] / 4000 - share) <= 0.05
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0)], "source string, weight double")
    first = defaultdict(int)
    for r in packing.pack(df, PATH, END, length=4000, quantum=100, weights=weights).where("sequence_id = 0").collect():
        first[source[r.doc_id]] += r.length
    assert abs(first["c"] - 2000) <= 200


def test_ends_of_many_partitions_hold_the_target_mixture(spark):
    # No partition has a full quantum, and each has one source only.
    rows = [(i, "word " * 29, "a" if i < 20 else "b") for i in range(40)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 40), "doc_id long, text string, source string")
    packed = packing.pack(df, PATH, END, length=400, quantum=50).collect()
    check_packing(packed, {r[0]: r[1] for r in rows}, 400)
    of_a = defaultdict(int)
    for r in packed:
        of_a[r.sequence_id] += r.length * (r.doc_id < 20)
    assert len(of_a) > 2 and all(abs(of_a[s] - 200) <= 50 for s in range(len(of_a) - 1))


def test_packing_with_odd_and_no_rows(odd_docs, no_docs):
    rows = packing.pack(odd_docs, PATH, END, length=512, quantum=64)
    total = rows.groupBy().sum("length").first()[0]
    assert total == sum(len(ids_of(r.text)) for r in odd_docs.collect())
    assert packing.pack(no_docs, PATH, END).count() == 0


def greedy_pieces(word, vocabulary):
    rest, n = b" " + word, 0
    while rest:
        size = next(k for k in range(len(rest), 0, -1) if k == 1 or rest[:k] in vocabulary)
        rest, n = rest[size:], n + 1
    return n


def test_piece_counts_equal_building_the_pieces(docs, odd_docs, no_docs, documents):
    pieces = piece_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = set(pieces)
    got = {r.doc_id: (r.n_words, r.n_pieces) for r in piece_counts.piece_counts(docs, pieces).collect()}
    for row in documents:
        words = (row[1] or "").encode().split()
        assert got[row[0]] == (len(words), sum(greedy_pieces(w, known) for w in words))
    assert piece_counts.piece_counts(odd_docs, pieces).count() == odd_docs.count()
    assert piece_counts.piece_counts(no_docs, pieces).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.sets(st.binary(min_size=2, max_size=6).map(lambda b: bytes(x % 3 + 97 for x in b)), max_size=12),
       st.lists(st.binary(min_size=1, max_size=12).map(lambda b: bytes(x % 3 + 97 for x in b)), min_size=1, max_size=5))
def test_automaton_equals_greedy_cutting(vocabulary, words):
    counter = piece_counts.PieceCounter(vocabulary)
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    got = counter.count(np.frombuffer(b"".join(words), np.uint8), starts, ends)
    assert got.tolist() == [greedy_pieces(w, vocabulary) for w in words]


def test_sequences_carry_their_ids_and_a_source_without_weight_comes_last(spark):
    rows = [(i, f"word{i} " * 40, "ab"[i % 2]) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "source string, weight double")
    got = packing.pack(df, PATH, END, length=400, quantum=50, weights=weights, with_ids=True).collect()
    check_packing(got, {r[0]: r[1] for r in rows}, 400)
    assert all(crc(np.frombuffer(r.ids, "<u4").tolist()) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in got)
    last_a = max(r.sequence_id for r in got if r.doc_id % 2 == 0 and r.length == 50)
    assert all(r.sequence_id >= last_a for r in got if r.doc_id % 2 and r.length == 50)
