import hashlib
import os
from bisect import bisect_left
from collections import Counter

import pytest

from orderlens.llm.alignment import ByteTokens, align_tokens, byte_alphabet, is_unusual

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(texts):
    """The same facts found token by token and pair by pair."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    whole, pieces = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    whole.encode_special_tokens = True
    letters = byte_alphabet()
    found, counts = [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in whole.id_to_token(i))) for i in whole.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([i - 3]) if 3 <= i < 259 else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
        if not text or b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            found.append(((0, 0, 0, ""), []))
            continue
        spans = []
        for tokens in (a, b):
            end, out = 0, []
            for i, token in tokens:
                out.append((i, end, end + len(token)))
                end += len(token)
            spans.append(out)
        common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        members = [([], []) for _ in common]
        for side, tokens in enumerate(spans):
            for i, _, e in tokens:
                members[bisect_left(common, e)][side].append(str(i))
        groups = [",".join(x) + "|" + ",".join(y) for x, y in members]
        links, first = [], 0
        for i, s, e in spans[0]:
            while spans[1][first][2] <= s:
                first += 1
            k = first
            while k < len(spans[1]) and spans[1][k][1] < e:
                links.append((i, spans[1][k][0]))
                k += 1
        counts.update(links)
        found.append(((len(a), len(b), len(common), ";".join(groups)), links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (*facts, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for facts, links in found
    ]


ODD_TEXTS = ["日本語のテキスト and more", "two  spaces \t tab\n\nlines ", "naïve café ﬁ ½ é", "emoji 👩‍👩‍👧 🏳️‍🌈", "\x00 zero", "a" * 3000,
             "<|endoftext|> </s> <s> <0x41> ▁", " " * 2500 + "x", "…“quoted” — dash", "  \x85 breaks"]


def test_equals_token_by_token_comparison(spark, odd_docs):
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    docs = odd_docs.unionByName(extra, allowMissingColumns=True)
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    want = [(i, *x) for (i, _), x in zip(texts, plain_alignment([t for _, t in texts]))]
    got = align_tokens(docs, BYTE_FILE, PIECE_FILE).select(
        "doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_digest_is_of_the_groups(docs):
    texts = align_tokens(docs, BYTE_FILE, PIECE_FILE).select("doc_id", "groups").collect()
    digests = dict(align_tokens(docs, BYTE_FILE, PIECE_FILE, digest=True).select("doc_id", "groups").collect())
    assert digests == {r.doc_id: r.groups and hashlib.sha256(r.groups.encode()).hexdigest() for r in texts}


def test_clashing_columns_and_empty_tables(spark, no_docs):
    assert align_tokens(no_docs, BYTE_FILE, PIECE_FILE).collect() == []
    odd = spark.createDataFrame([("k", "some text", 1, 2)], "slice string, text string, id long, links int")
    row = align_tokens(odd, BYTE_FILE, PIECE_FILE, id_column="slice").collect()[0]
    assert row["slice"] == "k" and row.n_groups == 2


@pytest.mark.parametrize("around", ["a{0}b {0} 1{0}{0}2 ", "{0}{0} {0}x'{0}s"])
def test_fast_encoder_gives_the_files_own_ids(around):
    tokens = ByteTokens(BYTE_FILE)
    texts = [around.format(chr(c)) for c in range(0x2060)]
    usual = [t for t in texts if not is_unusual(t)]
    assert len(usual) > 600
    own = [e.ids for e in tokens.whole.encode_batch(usual, add_special_tokens=False)]
    assert [x.tolist() for x in tokens.encode(usual)] == own
