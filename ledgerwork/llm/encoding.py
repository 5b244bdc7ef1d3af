"""Byte-level BPE encoding of whole text columns through a cache of word units.

A byte-level BPE tokenizer with the usual word pattern never merges across the
start of a run of white space, so a text's ids are those of its units (a run of
white space and the word after it) one after another. Units repeat, so each
worker encodes a unit once and reads it from a cache from then on. Special
strings inside texts become their special token, as the tokenizers library
does by default.

Vocabulary and merges come from a tokenizers JSON file. New units are encoded
with tiktoken, which gives the same ids for byte-level vocabularies whose
merges are numbered in order (this is checked) and is several times faster.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from ledgerwork.llm.hashtable import HashTable
from ledgerwork.llm.words import SPACE, span_hashes

# Units a worker remembers; about 100 MB with their ids. Beyond it, it starts over.
CACHED_UNITS = 1_500_000

# The usual word pattern of byte-level tokenizers.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space characters of three UTF-8 bytes.
_WIDE_SPACES = [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# The word pattern backtracks through a run of white space, which very long runs don't
# allow. Runs of this many characters are cut by the pattern's rule without it.
LONG_RUN = 10_000
_SPACES = "\\t-\\r \\x85\\xa0" + "".join(map(chr, _WIDE_SPACES))
_LONG_RUNS = re.compile(f"(?<![{_SPACES}])[{_SPACES}]{{{LONG_RUN},}}")


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, checked to be one that units suit."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    split = spec.get("pre_tokenizer") or {}
    plain = spec.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    odd = [t for t in spec["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or any(c.isspace() for c in t["content"])]
    if not plain or odd:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    model = spec["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged) or model.get("ignore_merges"):
        raise ValueError(f"{path} does not number its merges in order")
    return text


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    visible = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def vocabulary(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of a tokenizer's byte strings, and those of its special strings."""
    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    return {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}, special


def split_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the units of texts, and per text the number of units before it."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = SPACE[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    # White space beyond ASCII right before it belongs to the same run.
    at = np.flatnonzero(begins)
    at = at[data[at - 1] >= 0x80]
    at = at[at >= 3]
    code = (data[at - 3].astype(np.int64) & 15) << 12 | (data[at - 2].astype(np.int64) & 63) << 6 | (data[at - 1] & 63)
    wide = (data[at - 3] >= 0xE0) & np.isin(code, _WIDE_SPACES)
    two = (data[at - 2] == 0xC2) & np.isin(data[at - 1], (0x85, 0xA0))
    begins[at[wide | two]] = False
    if len(data) > 2 and data[0] == 0xC2 and data[1] in (0x85, 0xA0):
        begins[2] = False
    begins[offsets] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


class UnitEncoder:
    """Encodes texts unit by unit, each distinct unit once."""

    def __init__(self, tokenizer_json: str, capacity: int = CACHED_UNITS):
        ranks, special = vocabulary(tokenizer_json)
        self.bpe = tiktoken.Encoding("units", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.whole = tiktoken.Encoding("runs", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.special = tuple(special)
        self.capacity = capacity
        self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for word, i in [*ranks.items(), *((text.encode(), i) for text, i in special.items())]:
            self.widths[i] = len(word)
        self._start_over()

    def _start_over(self) -> None:
        self.table = HashTable(self.capacity)
        self.lengths = np.zeros(1 << 12, dtype=np.int32)
        self.firsts = np.zeros(1 << 12, dtype=np.int64)
        self.pool = np.zeros(1 << 14, dtype=np.uint32)
        self.pooled = 0

    def encode(self, text: bytes) -> np.ndarray:
        rest, ids, at = text.decode(), [], 0
        for run in _LONG_RUNS.finditer(rest) if len(rest) >= LONG_RUN else ():
            # The last character of a run belongs to the word after it, if there is one.
            end = run.end() - (run.end() < len(rest) and not rest.startswith(self.special, run.end()))
            ids += self.bpe.encode(rest[at : run.start()], allowed_special="all") + self.whole.encode(rest[run.start() : end])
            at = end
        return np.array(ids + self.bpe.encode(rest[at:], allowed_special="all"), dtype=np.uint32)

    def entries(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each unit its entry number in lengths and firsts."""
        found = self.table.lookup(hashes)
        missing = np.flatnonzero(found < 0)
        if not len(missing):
            return found
        new, where, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
        if self.table.count + len(new) > self.capacity:
            self.capacity = max(self.capacity, len(hashes))
            self._start_over()
            return self.entries(hashes, data, starts, ends)
        numbers = np.arange(self.table.count, self.table.count + len(new), dtype=np.int32)
        new_starts, new_ends = starts[missing[where]], ends[missing[where]]
        # Units that begin with white space and end with a visible ASCII
        # character make up one text when joined, and split again in the same places.
        last = data[new_ends - 1]
        joins = SPACE[data[new_starts]] & ~SPACE[last] & (last < 0x80)
        lengths, firsts = np.zeros(len(new), np.int32), np.zeros(len(new), np.int64)
        regular = np.flatnonzero(joins)
        for low in range(0, len(regular), 5_000):
            part = regular[low : low + 5_000]
            sizes = new_ends[part] - new_starts[part]
            cuts = np.cumsum(sizes)
            text = data[np.repeat(new_starts[part] - (cuts - sizes), sizes) + np.arange(cuts[-1])]
            ids = self.encode(text.tobytes())
            upto = np.searchsorted(np.cumsum(self.widths[ids]), cuts) + 1
            lengths[part] = np.diff(upto, prepend=0)
            firsts[part] = self._pool(ids) + upto - lengths[part]
        for i in np.flatnonzero(~joins):
            ids = self.encode(data[new_starts[i] : new_ends[i]].tobytes())
            lengths[i], firsts[i] = len(ids), self._pool(ids)
        while numbers[-1] >= len(self.lengths):
            self.lengths, self.firsts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.lengths, self.firsts))
        self.lengths[numbers], self.firsts[numbers] = lengths, firsts
        self.table.insert(new, numbers)
        found[missing] = numbers[back]
        return found

    def _pool(self, ids: np.ndarray) -> int:
        """Keep ids in the pool; returns where they begin."""
        at = self.pooled
        while at + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[at : at + len(ids)] = ids
        self.pooled += len(ids)
        return at

    def count_each(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each unit its number of ids."""
        entries = self.entries(hashes, data, starts, ends)
        return self.lengths[entries]

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's number of ids."""
        starts, ends, first = split_units(data, offsets)
        entries = self.entries(span_hashes(data, starts, ends, fold_case=False), data, starts, ends)
        lengths = self.lengths[entries].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.firsts[entries] - before[:-1], lengths) + np.arange(before[-1])
        return self.pool[at], np.diff(before[first])


_encoders: dict[str, UnitEncoder] = {}


def worker_encoder(tokenizer_json: str) -> UnitEncoder:
    """This worker process's encoder, kept from task to task."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = UnitEncoder(tokenizer_json)
    return _encoders[tokenizer_json]
