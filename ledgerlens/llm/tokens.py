"""Fast batch tokenisation for Arrow text columns inside Spark tasks.

Running prose repeats its words, so a tokenizer that never merges across
white space needs to see each distinct word only once. ``TextEncoder`` finds
the distinct words of a batch with Arrow's dictionary encoding, looks them up
in a bounded memo, hands only unseen ones to the ``tokenizers`` library and
puts the ids of every text together with numpy. The ids equal those of
encoding each whole text directly. Tokenizers for which white space matters,
and texts holding a special token's string, are encoded directly.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_WORDS = 1_000_000
WORDS_PER_CALL = 100

# ASCII capitals in lower case, and every ASCII white-space byte as a blank.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32

_encoders: dict[tuple[str, int], "TextEncoder"] = {}


def encoder(path: str) -> "TextEncoder":
    """The worker process's encoder for a vocabulary file, kept between tasks."""
    key = (path, os.getpid())
    if key not in _encoders:
        _encoders[key] = TextEncoder(path)
    return _encoders[key]


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after the other, and the index of each text's first word (and of the end).

    ASCII capitals are put in lower case. A word keeps the white space behind
    it, as blanks; a stop or comma that ends a word of letters is a word of
    its own. ``texts`` is a large string array without nulls.
    """
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    offsets = offsets - (first := int(offsets[0]))
    size = int(offsets[-1])
    if size == 0:
        return pa.array([], pa.large_string()), np.zeros(len(offsets), dtype=np.int64)
    data = _PLAIN[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:first + size]]
    space = data == 32
    starts = np.zeros(size + 1, dtype=bool)
    starts[1:size] = space[:-1] & ~space[1:]
    stops = np.flatnonzero((data[1:-1] == 46) | (data[1:-1] == 44)) + 1
    starts[stops[space[stops + 1] & (data[stops - 1] >= 97) & (data[stops - 1] <= 122)]] = True
    starts[offsets] = True
    bounds = np.flatnonzero(starts)
    words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return words, np.searchsorted(bounds, offsets)


def _drops_white_space(config: dict) -> bool:
    """True when the vocabulary file collapses white space and never lets a token hold any."""
    norm = config.get("normalizer") or {}
    steps = norm.get("normalizers", [norm])
    pre = config.get("pre_tokenizer") or {}
    splits = pre.get("pretokenizers", [pre])
    collapses = any(s.get("type") == "Replace" and s.get("content") == " "
                    and s.get("pattern", {}).get("Regex") == r"\s+" for s in steps)
    lowers = any(s.get("type") == "Lowercase" for s in steps)
    removes = bool(splits) and splits[0].get("type") == "Split" and splits[0].get("invert") is True \
        and splits[0].get("behavior") == "Removed"
    return collapses and lowers and removes and not config.get("post_processor")


class TextEncoder:
    """Token ids of whole texts, without special tokens added."""

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.special = [t["content"] for t in config.get("added_tokens", [])]
        suffix = config["model"].get("end_of_word_suffix")
        self.by_word = _drops_white_space(config) and bool(suffix)
        if self.by_word:
            vocab = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self.memo_words = memo_words
        self._reset()

    def _reset(self) -> None:
        self.memo: dict[str, int] = {}
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.lengths = np.zeros(1 << 16, dtype=np.int64)
        self.pool = np.zeros(1 << 18, dtype=np.uint32)
        self.used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text. Null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            return self._direct(texts.to_pylist())
        odd = np.zeros(len(texts), dtype=bool)
        for s in self.special:
            odd |= pc.match_substring(texts, s, ignore_case=True).to_numpy(zero_copy_only=False)
        if not odd.any():
            return self._by_word(texts)
        ids, counts = self._by_word(pc.if_else(pa.array(odd), "", texts))
        odd_ids, odd_counts = self._direct(texts.filter(pa.array(odd)).to_pylist())
        both = counts.copy()
        both[odd] = odd_counts
        starts = np.cumsum(counts) - counts
        starts[odd] = len(ids) + np.cumsum(odd_counts) - odd_counts
        return np.concatenate([ids, odd_ids])[flat_ranges(starts, both)], both

    def _direct(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(x) for x in found], dtype=np.int64)
        return np.array([i for x in found for i in x], dtype=np.uint32), counts

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A letter and the stop or comma that ends its word never share a
        # token, so parting them only makes the distinct words fewer.
        words, first = split_words(texts)
        if not len(words):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        coded = pc.dictionary_encode(words)
        rows = self._rows(pc.utf8_rtrim(coded.dictionary, " ").to_pylist())[coded.indices.to_numpy()]
        lengths = self.lengths[rows]
        ids = self.pool[flat_ranges(self.starts[rows], lengths)]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(upto[first])

    def _rows(self, words: list[str]) -> np.ndarray:
        """The memo row of each word; unseen words are encoded first."""
        if len(self.memo) > self.memo_words:
            self._reset()
        memo = self.memo
        new = [w for w in dict.fromkeys(words) if w not in memo]
        plain = [w for w in new if w.isalpha()]
        for at in range(0, len(plain), WORDS_PER_CALL * 100):
            some = plain[at:at + WORDS_PER_CALL * 100]
            calls = [some[i:i + WORDS_PER_CALL] for i in range(0, len(some), WORDS_PER_CALL)]
            ids, _ = self._direct([" ".join(c) for c in calls])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                self._add(some, ids, np.diff(ends, prepend=0))
            else:  # a letter that lower-cases to more than letters
                self._add(some, *self._direct(some))
        rest = [w for w in new if not w.isalpha()]
        for at in range(0, len(rest), 10_000):
            self._add(rest[at:at + 10_000], *self._direct(rest[at:at + 10_000]))
        return np.fromiter(map(memo.__getitem__, words), dtype=np.int64, count=len(words))

    def _add(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        n = len(self.memo)
        while n + len(words) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(ids)] = ids
        self.starts[n:n + len(words)] = self.used + np.cumsum(counts) - counts
        self.lengths[n:n + len(words)] = counts
        self.used += len(ids)
        self.memo.update(zip(words, range(n, n + len(words)), strict=True))
