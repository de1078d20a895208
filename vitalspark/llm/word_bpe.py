"""Byte-pair encoding and decoding of whole texts in batched merge rounds.

The symbols of many words lie in one flat array. Each round finds the rank of
every neighbouring pair by binary search over the sorted pair keys, takes the
lowest rank of each word, and merges its places in all words at once; words
without a known pair leave the array. Very long words would need many rounds, so
each of them is merged by itself. Only strings that a task has not met
before are merged, texts are then put together from the known ones.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalspark.llm.common import slices, texts_of

KNOWN = 200_000  # strings whose ids a task remembers before it starts anew; it bounds memory only
NONE = 2**62
LONG = 2_000  # letters of a word that is merged by itself


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    letters |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)}
    return [letters[b] for b in range(256)]


class _Codes(dict):
    """Numbers strings in the order they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = code = len(self)
        return code


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions starts[i], starts[i] + 1, ... of sizes[i] each, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class WordBpe:
    """Encoder and decoder for a lower-casing vocabulary with word-end marks, from its JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (vocab | self.special).items()}
        self.normal = Tokenizer.from_file(path).normalizer.normalize_str
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                                        if p["type"] == "Split"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.ids, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, given the ascending word number of each symbol."""
        done = []
        while len(symbols):
            pairs = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[at] == pairs) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], NONE), NONE)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            over = lowest == NONE
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, lowest = symbols[~over], word[~over], rank[~over], lowest[~over]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == lowest)
            # In a run of one symbol the pairs overlap: the first, third, ... of them merge.
            first = np.append(True, np.diff(hits) != 1)
            run = np.flatnonzero(first)[np.cumsum(first) - 1]
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            left = np.ones(len(symbols), bool)
            left[hits + 1] = False
            symbols, word = symbols[left], word[left]
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the symbols of one long word; a merge looks only at the pairs beside it."""
        at, after = symbols.tolist(), [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]

        def found(pairs: np.ndarray) -> np.ndarray:
            place = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            return np.where(self.keys[place] == pairs, self.ranks[place], NONE)

        waiting = [(rank, i, at[i], at[i + 1]) for i, rank in enumerate(found(symbols[:-1] << 32 | symbols[1:]).tolist()) if rank != NONE]
        heapq.heapify(waiting)
        ranks = {}  # of the pairs that merges have made
        while waiting:
            rank, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if at[i] != left or j < 0 or at[j] != right:
                continue  # one of the two has merged since
            at[i], at[j], after[i] = int(self.merged[rank]), None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0:
                    pair = at[k], at[after[k]]
                    if pair not in ranks:
                        ranks[pair] = int(found(np.array([pair[0] << 32 | pair[1]]))[0])
                    if ranks[pair] != NONE:
                        heapq.heappush(waiting, (ranks[pair], k, *pair))
        return np.array([s for s in at if s is not None], np.int64)

    def _learn(self, chunks: list[str]) -> None:
        """Encode strings without white space and remember their ids in the order given."""
        words, owner = [], []
        special = {}
        for i, chunk in enumerate(chunks):
            if chunk[0] == " ":  # a special token; other strings hold no space
                special[i] = self.special[chunk[1:]]
                words.append(b"\0")
                owner.append(i)
                continue
            plain = chunk.lower() if chunk.isascii() else self.normal(chunk)
            found = [w.encode() for w in self.words.findall(plain)]
            words += found
            owner += [i] * len(found)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        long = sizes > LONG
        rest = ~np.repeat(long, sizes)
        parts = [(self.merge_long(symbols[ends[i] + 1 - sizes[i]:ends[i] + 1]), i) for i in np.flatnonzero(long)]
        symbols, word = self.merge(symbols[rest], word[rest])
        if parts:
            symbols = np.concatenate([symbols, *[s for s, _ in parts]])
            word = np.concatenate([word, *[np.full(len(s), i) for s, i in parts]])
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        chunk = np.array(owner, np.int64)[word]
        for i, token in special.items():
            symbols[np.searchsorted(chunk, i)] = token
        self.ids = np.concatenate((self.ids, symbols))
        self.sizes = np.concatenate((self.sizes, np.bincount(chunk, minlength=len(chunks))))

    def chunks(self, text: str) -> list[str]:
        """The text cut at white space; special tokens stand alone, marked by a leading space."""
        if "<|" in text and self.specials.search(text):
            parts = self.specials.split(text)
            return [c for i, p in enumerate(parts) for c in ([" " + p] if i % 2 else self.chunks(p))]
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split() alone would cut here
            return [c for c in regex.split(r"\s+", text) if c]
        return text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.codes) > KNOWN:
            self._forget()
        before = len(self.codes)
        coded = [np.fromiter(map(self.codes.__getitem__, c), np.int64, len(c)) for c in map(self.chunks, texts)]
        if len(self.codes) > before:
            self._learn([*self.codes][before:])
        starts = np.cumsum(self.sizes) - self.sizes
        return [self.ids[_spread(starts[c], self.sizes[c])] for c in coded]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names with a space between them, as for vocabularies that define no decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def encode_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ids (little-endian unsigned 32-bit numbers, binary) and decoded text.

    ``tokenizer`` is the path of the vocabulary file on every machine. A null
    text is an empty one, which has no ids and decodes to an empty text. An
    empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = bpe.encode(texts_of(part, "text"))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    pa.array([bpe.decode(x) for x in ids], pa.string())], ["id", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, ids binary, decoded string")
