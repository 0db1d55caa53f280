import hashlib
import random
from collections import defaultdict

import numpy as np
import xxhash

from orderlens.llm import fingerprints, repeated_spans, simhash


def expected_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints, distance):
    group = {i: i for i in prints}
    for i in sorted(prints):
        for j in sorted(prints):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicate_groups(docs, documents):
    prints = {r[0]: expected_fingerprint(r[1]) for r in documents}
    groups = expected_groups(prints, 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_links_are_complete_for_clustered_fingerprints(spark):
    rng = random.Random(3)
    # Bits 0-15 move together, so their part is a poor one to search by.
    values = {(rng.getrandbits(46) << 16) | rng.choice([0, 65535]) for _ in range(150)}
    for v in list(values)[:80]:
        for _ in range(4):
            flipped = v
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                flipped ^= 1 << bit
            values.add(flipped)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in signed], "bits long")
    for distance in (1, 3, 5):
        want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:]
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        assert {(r.a, r.b) for r in simhash.fingerprint_links(df, distance).collect()} == want


def test_search_thresholds_follow_the_generalised_pigeonhole():
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for total in (1_000, 10_000_000_000):
        plan = simhash.search_plan(both * total / 1000, total, 3)
        parts = len(simhash.correlated_parts(both, 1000, 2))
        assert parts == 2 and plan
        # Any three differing bits leave one searched part within its threshold.
        assert sum(t + 1 for _, t in plan) == 4


def test_empty_table_gets_a_small_search():
    assert [t for _, t in simhash.search_plan(np.zeros((64, 64)), 0, 3)] == [0, 0, 0, 0]


def test_one_document_per_group_stays(docs, documents, odd_docs, no_docs):
    groups = expected_groups({r[0]: expected_fingerprint(r[1]) for r in documents}, 3)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    odd = [r.doc_id for r in simhash.keep_one_per_group(odd_docs).collect()]
    # Both rows without an id are copies; two different texts share id 4; three equal rows have id 10.
    assert odd.count(None) == 0 and odd.count(4) == 2 and odd.count(10) == 1
    assert simhash.near_duplicate_groups(odd_docs).count() == odd_docs.count()
    assert simhash.keep_one_per_group(no_docs).count() == 0


def test_texts_sharing_an_id_or_having_none_all_stay(spark):
    rows = [(i, f"text number {t} " * 3 + "xyz"[t % 3] * 40 * t, {"a": t}, "r") for t, i in enumerate([1, 1, None, None, 2])]
    df = spark.createDataFrame(rows + rows[:3], "id long, body string, text map<string,int>, row string")
    kept = simhash.keep_one_per_group(df, id_col="id", text_col="body")
    assert kept.columns == df.columns
    assert sorted((r.body for r in kept.collect())) == sorted(r[1] for r in rows)


def expected_kept(rows, size):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][s:s + size]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for s in range(len(own) - size + 1):
            if first[tuple(own[s:s + size])] < i:
                gone.update(range(s, s + size))
        out[i] = [w for k, w in enumerate(own) if k not in gone]
    return words, out


def test_repeated_passages(docs, documents):
    for size in (50, 3):
        words, kept = expected_kept([(r[0], r[1]) for r in documents], size)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_spans.repeated_word_counts(docs, size).collect()}
        assert got == {i: (len(w), len(w) - len(kept[i]), hashlib.sha256(b" ".join(kept[i])).hexdigest()) for i, w in words.items()}


def test_cut_texts_keep_the_other_words(docs, documents, odd_docs, no_docs):
    words, kept = expected_kept([(r[0], r[1]) for r in documents], 50)
    texts = {r[0]: r[1] for r in documents}
    got = {r.doc_id: r.text for r in repeated_spans.remove_repeated_spans(docs).collect()}
    for i in words:
        if len(kept[i]) == len(words[i]):
            assert got[i] == texts[i]
        elif kept[i]:
            assert got[i].encode().split() == kept[i]
        else:
            assert i not in got
    # Rows that share an id do not cost each other words.
    assert repeated_spans.repeated_word_counts(odd_docs).count() == odd_docs.count()
    assert repeated_spans.repeated_word_counts(no_docs).count() == 0


def test_passages_repeated_inside_a_later_document_are_all_cut(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"a b {passage} c"), (2, f"{passage} d e {passage} f {passage}"), (3, "la " * 40), (4, "la " * 30 + "x"),
            # Two texts under one id.
            (5, f"{passage} g"), (5, f"h {passage}")]
    words, kept = expected_kept(rows[:4], 10)
    want = [(i, len(w), len(w) - len(kept[i])) for i, w in words.items()] + [(5, 13, 12)] * 2
    apart = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    for docs in (apart, apart.where("doc_id = 1").union(apart.where("doc_id > 1").coalesce(1)), apart.coalesce(1)):
        got = repeated_spans.repeated_word_counts(docs, 10).collect()
        assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == want


def expected_sketch(text):
    words = (text or "").encode().split()
    shingles = {b" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    hashes = {h - (1 << 64) if h >> 63 else h for h in (xxhash.xxh64_intdigest(s, 42) for s in shingles)}
    low = {h for h in hashes if h < 0}
    return low or set(sorted(hashes)[:1])


def expected_likeness(a, b):
    return len(a & b) / min(len(a), len(b)) if a and b else float(len(a) == len(b))


def test_fingerprints_of_edited_texts(docs, documents):
    order = sorted(documents, key=lambda r: -r[0])
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(documents)
    for row, following in zip(order, order[1:] + order[:1]):
        text, other = row[1] or "", following[1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        r, own = got[row[0]], expected_sketch(text)
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == "".join(f"{h & (2**64 - 1):016X}" for h in sorted(own))
        assert abs(r.near_edited - expected_likeness(own, expected_sketch(edited))) < 1e-9
        assert abs(r.near_next - expected_likeness(own, expected_sketch(other))) < 1e-9


def test_edits_are_the_same_at_any_number_of_partitions(spark, docs):
    few = sorted(map(tuple, fingerprints.compare_with_edits(docs).collect()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        many = fingerprints.compare_with_edits(docs)
        assert sorted(map(tuple, many.collect())) == few
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_passages_keep_columns_of_any_name(spark, docs):
    renamed = docs.withColumnsRenamed({"size": "_id", "part": "_tag", "rank": "_spans", "lang": "row"})
    got = repeated_spans.remove_repeated_spans(renamed)
    assert got.columns == renamed.columns
    assert sorted(r.text or "" for r in got.collect()) == sorted(r.text or "" for r in repeated_spans.remove_repeated_spans(docs).collect())


def test_short_texts_are_found_in_longer_ones(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(200):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        rows.append((" ".join(words[50:66]), " ".join(words)))
    df = spark.createDataFrame(rows, "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    assert df.where(fingerprints.containment(df.fa, df.fb) < 1).count() == 0


def test_fingerprints_merge_and_take_odd_rows(spark, odd_docs, no_docs):
    texts = [("a b c d e f g h i j k l m n o p q r s t", "k v k v k v w x y z a b c d e f g h i j"), ("u v w x y z", "one")]
    df = spark.createDataFrame(texts, "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    for row in df.withColumn("m", fingerprints.merged_fingerprint(df.fa, df.fb)).collect():
        union = expected_sketch(row.a) | expected_sketch(row.b)
        low = {h for h in union if h < 0}
        assert set(row.m) == (low or {min(union)})
    by_id = defaultdict(int)
    for r in fingerprints.compare_with_edits(odd_docs).collect():
        by_id[r.doc_id] += 1
    assert by_id[None] == 2 and sum(by_id.values()) == odd_docs.count()
    assert fingerprints.compare_with_edits(no_docs).count() == 0
