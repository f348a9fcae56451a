"""Sentence-piece encoding with merge dropout, and decoding.

Words are built up from characters by an agenda of possible merges, best first.
With dropout, each merge taken from the agenda is skipped with a given chance,
which leaves other, often shorter pieces: a model sees many spellings of a
word.  Whether a merge is skipped is a hash of the seed, the document, the
word's place in it and the merge, so every occurrence of a word is drawn anew,
and the same seed always gives the same pieces, on any machine.

The agendas of all words of a block are worked off together.  Most occurrences
skip none of the merges that lead to the word's usual pieces, and take these;
only the others are merged one by one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.merging import load_merges, merge_words, skipped
from eventide.llm.vocabulary import default_model, load_vocabulary
from eventide.llm.words import mix, ranges, read_rows, struct_array, text_function

DROPOUT = 0.1


class Segmented(NamedTuple):
    """Piece ids of several words: those of word ``i`` are ``ids[first[i]:first[i] + count[i]]``."""

    ids: np.ndarray
    first: np.ndarray
    count: np.ndarray


def segment(words: list[str], model_file: str, keys: np.ndarray | None = None,
            dropout: float = 0.0, log: list | None = None) -> Segmented:
    """Piece ids of each (non-empty) word; unknown characters become bytes.

    ``keys`` and ``log`` are those of :func:`~eventide.llm.merging.merge_words`.
    """
    merges, byte_ids = load_merges(model_file), np.array(load_vocabulary(model_file).byte_ids)
    word, size, symbol, char = merge_words(words, merges, keys, dropout, log)
    ids, spelled = merges.piece[symbol], merges.piece[symbol] < 0
    length = np.where(spelled, merges.tokens[symbol], 1)
    if spelled.any():
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)[char[spelled]]
        raw = np.frombuffer(text.tobytes().decode("utf-32-le").encode(), np.uint8)
        ids = np.repeat(ids, length)
        ids[ids < 0] = byte_ids[raw]
    first, count = np.zeros((2, len(words)), np.int64)
    ends, last = np.append(0, np.cumsum(length)), np.cumsum(size)
    first[word], count[word] = ends[last - size], ends[last] - ends[last - size]
    return Segmented(ids.astype(np.int32), first, count)


def encode(texts: list[bytes | None], keys: np.ndarray, model_file: str,
           dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in turn, and where each text's begin; ``keys`` are for dropout."""
    find = load_vocabulary(model_file).word.findall
    cut = [find(f" {t.decode()}") if t else [] for t in texts]
    words = [w for c in cut for w in c]
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    code = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    log: list | None = [] if dropout else None
    made = segment(list(number), model_file, log=log)
    first, count, ids = made.first[code], made.count[code], made.ids
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    if log:
        key = mix(np.repeat(mix(keys), sizes) + ranges(np.zeros(len(cut), np.int64), sizes).astype(np.uint64))
        owner, merge = (np.concatenate(x) for x in zip(*log))
        merge = merge[np.argsort(owner, kind="stable")]
        merges = np.bincount(owner, minlength=len(number))
        held = merges[code]
        place = np.repeat(np.arange(len(code)), held)
        skips = skipped(key[place], merge[ranges((np.cumsum(merges) - merges)[code], held)], dropout)
        varied = np.unique(place[skips])
        other = segment([words[i] for i in varied], model_file, key[varied], dropout)
        first[varied], count[varied] = other.first + len(ids), other.count
        ids = np.append(ids, other.ids)
    total = np.append(0, np.cumsum(count))
    return ids[ranges(first, count)], total[np.append(0, np.cumsum(sizes))]


def decode(ids: np.ndarray, model_file: str) -> bytes:
    """The text that piece ids spell, without the space that encoding puts ahead."""
    return b"".join(map(load_vocabulary(model_file).spelled.__getitem__, ids.tolist()))[1:]


def with_pieces(docs: DataFrame, id_col: str, text_col: str = "text", name: str = "pieces",
                model_file: str | None = None, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """Add a struct of the text's piece ``ids`` and whether they are ``lossless``.

    ``lossless`` says that the ids were decoded again and gave the text.  Null
    and empty texts have no pieces.  With ``dropout`` 0 the ids are those the
    sentence-piece library gives, but that a text's own space marks
    (``U+2581``) stay apart from spaces.
    """
    path = model_file or default_model()

    def compute(texts: list[bytes | None], keys: pa.Array) -> pa.Array:
        ids, offsets = encode(texts, keys.to_numpy().view(np.uint64), path, dropout)
        same = [decode(ids[a:b], path) == (t or b"") for t, a, b in zip(texts, offsets, offsets[1:])]
        return struct_array(ids=pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                            lossless=np.array(same, bool))

    key = F.xxhash64(id_col, F.lit(seed))
    return (docs.select("*", key.alias("_piece_key")).withColumn(name, text_function(
        compute, "struct<ids:array<int>,lossless:boolean>", text_col, "_piece_key")).drop("_piece_key"))


def with_decoded(docs: DataFrame, pieces_col: str, name: str = "decoded",
                 model_file: str | None = None) -> DataFrame:
    """Add the text that an array of piece ids spells; null for null."""
    path = model_file or default_model()

    @F.arrow_udf("string")
    def decoded(pieces: pa.Array) -> pa.Array:
        texts = [decode(p.values.to_numpy(zero_copy_only=False), path) if p.is_valid else None
                 for p in pieces]
        return pa.array(texts, pa.binary()).cast(pa.string())

    return docs.withColumn(name, decoded(pieces_col))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document under dropout, and whether they decode to its text."""
    docs = read_rows(spark, root, "documents").select("doc_id", "text")
    return with_pieces(docs, "doc_id").select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"),
        F.col("pieces.lossless").alias("lossless"), F.col("pieces.ids").alias("piece_ids"))
