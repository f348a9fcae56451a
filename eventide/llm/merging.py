"""Byte-pair merges of many words at once, on arrays.

The symbols of all words lie one after another.  In each round every word takes
the best of its possible merges, so there are about as many rounds as merges in
the longest word, each a few array operations.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from eventide.llm.vocabulary import load_vocabulary
from eventide.llm.words import mix

_NONE = np.iinfo(np.int64).max
_SLOTS_LOG2 = 19


class Merges(NamedTuple):
    """Symbols of a vocabulary, and a hash table of the pairs that can be merged.

    ``of_char`` gives a character's symbol.  Symbols 0 to 3 are characters that
    no piece holds, by their UTF-8 size less 1.  ``tokens`` is what a symbol
    costs, ``piece`` its id or -1 when it is spelled in bytes.
    """

    of_char: np.ndarray
    tokens: np.ndarray
    piece: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray


def _slot(pair: np.ndarray) -> np.ndarray:
    return (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - _SLOTS_LOG2)).astype(np.int64)


@lru_cache(maxsize=4)
def load_merges(model_file: str) -> Merges:
    """Every pair of symbols whose joined text is a piece can be merged."""
    vocabulary = load_vocabulary(model_file)
    ids, ranks = vocabulary.ids, vocabulary.ranks
    symbols = {s: i for i, s in enumerate([*{c for p in ids for c in p}, *ranks], start=4)}
    of_char = np.digitize(np.arange(0x110000), [0x80, 0x800, 0x10000]).astype(np.int64)
    for s, i in symbols.items():
        if len(s) == 1:
            of_char[ord(s)] = i
    found = [(symbols[p[:i]] * (len(symbols) + 4) + symbols[p[i:]], rank, symbols[p])
             for p, rank in ranks.items() for i in range(1, len(p))
             if p[:i] in symbols and p[i:] in symbols]
    table = np.full((3, (1 << _SLOTS_LOG2) + len(found)), -1)  # the tail takes overflow
    for slot, entry in zip(_slot(np.array([f[0] for f in found])).tolist(), found):
        while table[0, slot] >= 0:
            slot += 1
        table[:, slot] = entry
    table[1, table[0] < 0] = _NONE
    return Merges(of_char, np.array([1, 2, 3, 4, *(1 if s in ids else len(s.encode())
                                                   for s in symbols)]),
                  np.array([-1] * 4 + [ids.get(s, -1) for s in symbols]), *table)


def _find(merges: Merges, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Where each pair stands in the table; an empty place if it cannot be merged."""
    pair = left * len(merges.tokens) + right
    slot = _slot(pair)
    open_ = np.flatnonzero((merges.pairs[slot] != pair) & (merges.pairs[slot] >= 0))
    while len(open_):
        slot[open_] += 1
        at = merges.pairs[slot[open_]]
        open_ = open_[(at != pair[open_]) & (at >= 0)]
    return slot


def skipped(keys: np.ndarray, merge: np.ndarray, dropout: float) -> np.ndarray:
    """Whether dropout skips each merge in the word with the given key."""
    return mix(keys + merge.astype(np.uint64)) >> np.uint64(32) < dropout * 2**32


def merge_words(words: list[str], merges: Merges, keys: np.ndarray | None = None,
                dropout: float = 0.0, log: list | None = None) -> tuple[np.ndarray, ...]:
    """Merge each word's pairs, lowest rank first and leftmost among equals.

    With ``dropout``, a merge that comes up is skipped when a hash of the word's
    key, the merge's place and its two symbols falls below it; it comes up
    again only if one of its sides changes.  Returns the words' numbers in some
    order, how many symbols each has, and for all these symbols their codes and
    first characters (counted over all words).  ``log`` takes the word and the
    merge, as :func:`skipped` knows it, of all merges.
    """
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbol = merges.of_char[chars]
    size = np.fromiter(map(len, words), np.int64, len(words))
    word, char = np.arange(len(words)), np.arange(len(symbol))
    first = np.cumsum(size) - size
    entry = _find(merges, symbol, np.append(symbol[1:], 0))
    rank = merges.ranks[entry]
    rank[first + size - 1] = _NONE  # no pairs across words
    done = []
    while len(word):
        begin = np.cumsum(size) - size
        places = np.arange(len(symbol))
        best = np.minimum.reduceat(np.where(rank == _NONE, _NONE, rank * len(symbol) + places), begin)
        going = best != _NONE
        if not going.all():
            ended = np.repeat(~going, size)
            done.append((word[~going], size[~going], symbol[ended], char[ended]))
        place, keep = best[going] % len(symbol), np.repeat(going, size)
        merging = np.ones(len(place), bool)
        if dropout or log is not None:
            merge = (char[place] - first[word[going]] << 32) + entry[place]
            if log is not None:
                log.append((word[going], merge))
        if dropout:
            merging = ~skipped(keys[word[going]], merge, dropout)
            rank[place[~merging]] = _NONE
            place = place[merging]
        symbol[place] = merges.merged[entry[place]]
        rank[place] = rank[place + 1]
        keep[place + 1] = False
        now = (np.cumsum(keep) - 1)[place]
        size, word = size[going], word[going]
        size[merging] -= 1
        symbol, char, rank, entry = symbol[keep], char[keep], rank[keep], entry[keep]
        begin = np.cumsum(size) - size
        last = begin + size - 1
        left = now[now > begin[merging]] - 1
        right = now[now < last[merging]]
        changed = np.concatenate([left, right])
        entry[changed] = _find(merges, symbol[changed], symbol[changed + 1])
        rank[changed] = merges.ranks[entry[changed]]
        rank[last] = _NONE
    return tuple(np.concatenate(x) for x in zip(*done)) if done else (word, size, symbol, char)
