"""Vocabulary of a SentencePiece model, read for best-path segmentation.

The piece scores are taken as log probabilities of a unigram model, whatever
the model was trained as: a text's encoding is the sequence of pieces with the
highest sum of scores.  As in the SentencePiece library, among equal sums the
piece that starts first wins at each end, a character that is no piece costs
ten less than the lowest score, and it is written as its UTF-8 bytes where the
model has byte pieces.  Scores are added in double precision.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

SPACE = "▁"
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6
_RUNS = re.compile(" +[^ ]*")


@dataclass(frozen=True)
class Pieces:
    """``scores`` and ``ids`` by piece; ``byte_ids`` has 256 entries, or none without byte pieces."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: tuple[int, ...]
    unknown_id: int
    unknown_score: float
    longest: int


def default_model() -> str:
    """Model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(model_file: str) -> Pieces:
    """Reads a model file on the machine that calls it.

    Only models without text normalisation, with a space put before the text and
    with pieces that hold spaces at their beginning alone are taken: they let
    words be encoded one by one with the same result.
    """
    from sentencepiece import sentencepiece_model_pb2 as format_

    model = format_.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    spec = model.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
        raise ValueError(f"{model_file}: only models that leave texts as they are can be used")
    normal = [p.score for p in model.pieces if p.type == _NORMAL]
    scores, ids, of_byte, unknown = {}, {}, {}, 0
    for i, p in enumerate(model.pieces):
        if p.type == _BYTE:
            of_byte[int(p.piece[3:5], 16)] = i
        elif p.type == _UNKNOWN:
            unknown = i
        elif p.type in (_NORMAL, _USER):
            if SPACE in p.piece.lstrip(SPACE):
                raise ValueError(f"{model_file}: piece {p.piece!r} spans words")
            ids[p.piece] = i
            scores[p.piece] = p.score if p.type == _NORMAL else len(p.piece.encode()) * max(normal) - 0.1
    by_byte = tuple(of_byte[b] for b in range(256)) if len(of_byte) == 256 else ()
    return Pieces(scores, ids, by_byte, unknown, min(normal) - 10.0, max(map(len, ids)))


def words_of(text: str) -> list[str]:
    """Parts of a text that are encoded on their own, each without the one space before it.

    Joining them with single spaces gives the text back.  A part that follows
    several spaces keeps all but one of them.
    """
    text = text.replace(SPACE, " ") if SPACE in text else text
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [run[1:] for run in _RUNS.findall(" " + text)]
    return text.split(" ")
