"""Token ids of whole texts, encoded word by word through a cache."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words remembered per Python worker before the least recently used half goes.
CACHED_WORDS = 1 << 18
# Text encoded at a time: words that repeat within it are looked up once.
ENCODED_BYTES = 8 << 20
# Stands between words that are encoded together.
SEPARATOR = "\x01"
WORDS_PER_TEXT = 2000
# Latin letters that keep their form when normalized and are one letter in lower case.
PLAIN_WORD = "[A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+"
IS_PLAIN = re.compile(PLAIN_WORD).fullmatch
# Byte-level tokenizers write the bytes that are no visible Latin-1 character as characters from U+0100 on, in order.
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens around them.

    Ids come as little-endian unsigned 32-bit integers in one bytes object per
    text.  A tokenizer that drops white space and treats each word alone is run
    once per distinct word; any other is run on whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        whole, parts = self._ids(["the cat\n sat"])[0], self._ids(["the", "cat", "sat"])
        self._separator = self._ids([SEPARATOR])[0]
        self._by_word = whole == b"".join(parts) and len(self._separator) == 4
        # Whether case is folded and a word of plain letters goes to the model as it stands.
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self._plain = self._ids(["The \u00c0\u00c9\u00ed.,"])[0] == b"".join([*map(self._letters, ("the", "\u00e0\u00e9\u00ed")), *self._ids([".,"])])

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.asarray(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _letters(self, word: str) -> bytes:
        """The ids of a lower-case word of letters, whose bytes the model sees as characters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return b"".join([self._id_bytes[t.id] for t in self.tokenizer.model.tokenize(word)])

    def _new_ids(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word; plain ones in lower case are cut by the model alone, the others many to a text."""
        plain = [w for w in words if IS_PLAIN(w)] if self._plain else []
        found = dict(zip(plain, map(self._letters, plain)))
        return found | self._joined_ids([w for w in words if w not in found])

    def _known_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word, from the cache if it has them."""
        distinct = words.dictionary_encode()
        keys = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._recent) > CACHED_WORDS:
            self._recent, self._older = {}, self._recent
        recent, older = self._recent, self._older
        new = [w for w in keys if w not in recent]
        recent.update((w, older[w]) for w in new if w in older)
        recent.update(self._new_ids([w for w in new if w not in older]))
        return pa.array(map(recent.__getitem__, keys), pa.large_binary(), size=len(keys)).take(distinct.indices)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word; a plain word shares those of its lower-case form, whatever punctuation follows it."""
        if not self._plain:
            return self._known_ids(words)
        letters = pc.utf8_rtrim(words, characters=string.punctuation)
        plain = pc.match_substring_regex(letters, f"^{PLAIN_WORD}$")
        ids = self._known_ids(pc.if_else(plain, pc.utf8_lower(letters), words))
        followed = pc.and_(plain, pc.not_equal(pc.binary_length(letters), pc.binary_length(words)))
        marks = pc.replace_substring_regex(words.filter(followed), f"^{PLAIN_WORD}", "").dictionary_encode()
        mark_ids = pa.array(self._ids(marks.dictionary.to_pylist()), pa.large_binary()).take(marks.indices)
        none = pa.scalar(b"", pa.large_binary())
        return pc.binary_join_element_wise(ids, pc.replace_with_mask(pa.repeat(none, len(words)), followed, mark_ids), none)

    def _joined_ids(self, words: list[str]) -> dict[str, bytes]:
        separator = np.frombuffer(self._separator, "<u4")[0]
        alone = [w for w in words if SEPARATOR in w]
        found = dict(zip(alone, self._ids(alone)))
        words = [w for w in words if w not in found] if alone else words
        groups = [words[i:i + WORDS_PER_TEXT] for i in range(0, len(words), WORDS_PER_TEXT)]
        for group, ids in zip(groups, self._ids([f" {SEPARATOR} ".join(g) for g in groups])):
            ends = (np.flatnonzero(np.frombuffer(ids, "<u4") == separator) * 4).tolist()
            found.update(zip(group, (ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(ids)]))))
        return found

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if not self._by_word:
            return self._ids(texts)
        # Only ASCII white space separates words here.
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        places = split.flatten().dictionary_encode()
        # Taking the ids of each word in turn lays them end to end.
        taken = self._word_ids(places.dictionary).take(places.indices)
        starts = np.frombuffer(taken.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        ids = memoryview(taken.buffers()[2] or b"")
        return [bytes(ids[a:b]) for a, b in zip(starts, starts[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker, on the worker's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)
