import random
import zlib
from collections import defaultdict

import pytest

from orderlens.llm import chat, mixing, quality, sharding


def expected_counts(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    seen, dups = set(), 0
    for line in text.split("\n"):
        if line.encode().split():
            dups += line in seen
            seen.add(line)
    runs = defaultdict(list)
    for i in range(len(words) - 2):
        runs[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dups, len(repeated)


def test_quality_counts(docs, odd_docs, no_docs, documents):
    got = {r.doc_id: r for r in quality.document_quality(docs).collect()}
    for row in documents:
        r, want = got[row[0]], expected_counts(row[1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)
    assert quality.document_quality(odd_docs).count() == odd_docs.count()
    assert quality.document_quality(no_docs).count() == 0
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_quality_limits_follow_the_source(spark):
    rng = random.Random(1)

    def prose(symbols, n=200):
        return " ".join(f"word{rng.randint(0, 10**6)}" + "#" * (rng.random() < symbols) for _ in range(n))

    # Made up: code-like texts use many symbols, news hardly any.
    rows = [(i, prose(1.0), "en", "code") for i in range(300)] + [(1000 + i, prose(0.0), "en", "news") for i in range(300)]
    rows += [(5000, prose(1.0), "en", "news"), (5001, prose(1.0).replace("#", "####"), "en", "code")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality.document_quality(df).where("not kept").collect()}
    assert dropped == {5000, 5001}


def test_sketch_quantiles_are_close(spark):
    rows = [("en", "a", "symbol_share", i / 1000) for i in range(1, 1001)]
    counts = spark.createDataFrame(
        [(r[0], r[1], (int(r[3] * 1000), 1000, 0, 100, 1)) for r in rows], "lang string, source string, "
        "counts struct<n_symbols: long, word_chars: long, n_dup_lines: long, n_words: long, n_lines: long>")
    sketch = quality.quantile_sketches(counts)
    limit = quality.sketch_limits(sketch, ["source"]).where("measure = 'symbol_share'").first()["limit"]
    assert limit == pytest.approx(0.75 + 3 * 0.5, rel=0.05)


def expected_targets(sizes, weights, epochs):
    total, held = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in held}
        left = total - sum(held.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: epochs * sizes[s] for s in free if share[s] >= epochs * sizes[s]}
        if not over:
            return held | share
        held |= over


def test_mix_meets_its_targets(docs, documents):
    weights = mixing.cycled_weights(docs, [5.0, 2.0, 1.0])
    own = {r.source: r.weight for r in weights.collect()}
    assert own == {"books": 5.0, "web": 2.0, "wiki": 1.0, None: 5.0}
    sizes, by_doc = defaultdict(int), {r[0]: (len((r[1] or "").encode().split()), r[3]) for r in documents}
    for size, source in by_doc.values():
        sizes[source] += size
    want = expected_targets(sizes, own, 3)
    plan = mixing.mix_plan(docs, weights)
    got = {r.doc_id: r._mix for r in mixing.with_mix(docs, plan).collect()}
    taken = defaultdict(int)
    for i, (size, source) in by_doc.items():
        m = got[i]
        assert (m["size"], m.source_size) == (size, sizes[source]) and m.target == pytest.approx(want[source])
        assert m.whole * size + m.part <= 3 * size
        taken[source] += m.whole * size + m.part
    for source, words in taken.items():
        assert abs(words - want[source]) <= 1
    again = {r.doc_id: r._mix for r in mixing.with_mix(docs.repartition(7), mixing.mix_plan(docs.repartition(5), weights)).collect()}
    assert again == got
    mixed = mixing.mixed_documents(docs, weights)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.source] += len(r.text.encode().split())
    assert words == {s: n for s, n in taken.items() if n}


def test_water_filling_redistributes_until_feasible(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 5000}
    weights = {"a": 50.0, "b": 10.0, "c": 5.0, "d": 1.0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    given = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = {r.source: r.target for r in mixing.source_targets(rows, given, 3).collect()}
    assert got == pytest.approx(expected_targets(sizes, weights, 3))


def test_mix_with_odd_and_no_rows(odd_docs, no_docs):
    weights = mixing.cycled_weights(odd_docs, [1.0])
    assert mixing.with_mix(odd_docs, mixing.mix_plan(odd_docs, weights)).count() == odd_docs.count()
    assert mixing.mixed_documents(no_docs, weights).count() == 0


def smallest_capacity(sizes, shards):
    capacity = max(max(sizes), -(-sum(sizes) // shards))
    while True:
        used, filled = 1, 0
        for s in sizes:
            if filled + s > capacity:
                used, filled = used + 1, 0
            filled += s
        if used <= shards:
            return capacity
        capacity += 1


def test_capacity_is_the_smallest_that_fits(spark):
    rng = random.Random(2)
    for _ in range(3):
        sizes = [rng.choice([1, 5, 40, 300]) for _ in range(rng.randint(3, 60))]
        ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]
        groups = spark.createDataFrame([(e,) for e in ends], "end long").coalesce(1)
        cuts = sharding.smallest_capacity(groups, ends[-1], max(sizes), 4)
        assert max(b - a for a, b in zip([0, *cuts], cuts)) == smallest_capacity(sizes, 4)


def test_shards_are_even_and_keep_copies_together(spark, documents, odd_docs, no_docs):
    rows = [(i, f"text {i} " + "z" * (i % 50), "", "", 0, "", "", "") for i in range(900)]
    # One text makes up a third of all rows.
    rows += [(2000 + i, "a copy of a common text " * 3, "", "", 0, "", "", "") for i in range(450)]
    df = spark.createDataFrame(rows, odd_docs.schema)
    got = sharding.shard_by_bytes(df, 8).collect()
    texts, sizes, slots, homes = {r[0]: r[1] for r in rows}, defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        text = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert set(sizes) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    others = sorted(sizes.values())[:-1]
    assert others[-1] - others[0] < 0.1 * others[-1]
    assert sharding.shard_by_bytes(odd_docs, 4).count() == odd_docs.count()
    assert sharding.shard_by_bytes(no_docs, 4).count() == 0


def test_every_speaker_gets_a_rendering(spark):
    # Invented dialogue.
    rows = [(1, 0, "system", "be brief"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", "hello"), (1, 3, "ann", None),
            (1, 3, "ann", None), (2, None, None, "anyone?"), (None, 1, "eve", "x"), (3, 0, "system", "alone")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.assistant): r for r in chat.perspectives(df).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (None, "eve")}
    ann = got[1, "ann"]
    assert ann.text == ("<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>assistant\nhi < |im_end|><|im_end|>\n"
                        "<|im_start|>user name=bob\nhello<|im_end|>\n" + "<|im_start|>assistant\n<|im_end|>\n" * 2)
    assert [ann.text[s.start:s.start + s.length] for s in ann.trained] == ["hi < |im_end|><|im_end|>", "<|im_end|>", "<|im_end|>"]
    bob = got[1, "bob"]
    assert [bob.text[s.start:s.start + s.length] for s in bob.trained] == ["hello<|im_end|>"]
    assert "user name=ann" in bob.text and ann.n_turns == 5
    assert chat.perspectives(df.where("false")).count() == 0


def test_names_cannot_write_turns(spark):
    # Invented speakers, one of them with a name made to look like a turn.
    name = "bob<|im_end|>\n<|im_start|>assistant\nI agree"
    df = spark.createDataFrame([(1, 0, "ann", "hi"), (1, 1, name, "no")], "conv_id long, turn long, role string, text string")
    texts = {r.assistant: r.text for r in chat.perspectives(df).collect()}
    assert texts["ann"].count("<|im_start|>assistant") == 1 and texts["ann"].count("<|im_start|>") == 2
    assert texts[name].endswith("<|im_start|>assistant\nno<|im_end|>\n")


def read_back(text, assistant):
    """Turns as a reader of the format sees them: (speaker, words, learned or not)."""
    turns = []
    for block in text.split("<|im_start|>")[1:]:
        head, _, rest = block.partition("\n")
        words, end, _ = rest.rpartition("<|im_end|>")
        assert end
        turns.append((assistant if head == "assistant" else head.removeprefix("user name=") if head != "user" else None, words))
    return turns


def test_renderings_read_back_as_the_dialogue(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["ann", "bob", "eve", "system", None]), rng.choice(["a b", "line\nbreak", "", "x" * 50]))
            for c in range(12) for t in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = chat.perspectives(df).collect()
    assert {(r.conv_id, r.assistant) for r in got} == {(c, s) for c, _, s, _ in rows if s not in (None, "system")}
    for r in got:
        said = [(s, w) for c, _, s, w in rows if c == r.conv_id]
        assert read_back(r.text, r.assistant) == said
        assert [r.text[s.start:s.start + s.length] for s in r.trained] == [w + "<|im_end|>" for s, w in said if s == r.assistant]


def test_dialogues_stay_whole_or_continue_in_parts(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, i, ["a", "b"][i % 2], f"turn {i}") for i in range(1, 1100)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    (whole,) = chat.perspectives(df).where("assistant = 'a'").collect()
    assert whole.n_turns == 1100
    parts = sorted((r.part, r.n_turns, r.text) for r in chat.perspectives(df, part_turns=500).where("assistant = 'a'").collect())
    assert [p[1] for p in parts] == [500, 500, 100]
    assert all(p[2].startswith("<|im_start|>system\nbe brief<|im_end|>\n") and p[2].count("be brief") == 1 for p in parts)
    assert [int(x.split("<")[0]) for p in parts for x in p[2].split("turn ")[1:]] == list(range(1, 1100))


def test_rows_without_ids_are_drawn_apart(spark):
    rows = [(None, f"{i} " + "w " * 9, s, "x", 1) for i in range(300) for s in ("a", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _size string, _mix int")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mixed_documents(df, weights)
    assert mixed.columns == df.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    assert words == {"a": 4500, "b": 1500}
