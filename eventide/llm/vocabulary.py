"""The vocabulary of a sentence-piece BPE model file, and how texts are cut for it."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

import sentencepiece

#: Stands for a space inside pieces.
SPACE_MARK = "▁"
#: Words are segmented once and remembered, up to this many in a task.
REMEMBERED_WORDS = 600_000


class Vocabulary(NamedTuple):
    """Pieces with real spaces: ``ids`` and merge ``ranks`` by text, bytes by id."""

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    spelled: list[bytes]
    word: re.Pattern


def default_model() -> str:
    """The model ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=4)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a BPE model with byte fallback; every machine needs the file at this path.

    A text is cut before each run of spaces, and around line breaks where no
    piece holds one: pieces never reach across such places, so the parts can
    be segmented alone.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spelled, ids, byte_ids = [], {}, [-1] * 256
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte = int(piece[3:5], 16)
            byte_ids[byte] = i
            spelled.append(bytes([byte]))
        elif model.is_control(i) or model.is_unknown(i):
            spelled.append(b"")
        else:
            ids[piece.replace(SPACE_MARK, " ")] = i
            spelled.append(piece.replace(SPACE_MARK, " ").encode())
    if min(byte_ids) < 0 or any(" " in p.lstrip(" ") for p in ids):
        raise ValueError(f"{model_file} has no byte pieces, or pieces with a space inside")
    order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in ids.values()},
                                               reverse=True))}
    ranks = {p: order[model.get_score(i)] for p, i in ids.items() if len(p) > 1}
    breaks = "" if any("\n" in p for p in ids) else "\n"
    return Vocabulary(ids, ranks, byte_ids, spelled,
                      re.compile(f" *[^ {breaks}]+| +|{breaks or ' '}"))
