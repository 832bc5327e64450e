"""Encoding of texts into subword pieces and back.

Each different word of a batch is encoded once.  Words of equal length advance
together, one character at a time: rolling hashes of the substrings that end
there are looked up in the sorted hashes of the pieces, and the best of all
starts is kept as a backpointer.  Texts are then put together from their words'
pieces by array operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from weblake.llm.pieces import SPACE, Pieces, default_model, read_pieces, words_of
from weblake.llm.texts import in_slices
from weblake.plans.common import read_table

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Characters of equally long words that are looked up at once.
BLOCK_CHARS = 1 << 16


def _flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + lengths[i] - 1`` for all i, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Encoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        names = list(pieces.scores)
        keys = np.array([self._hash(p) for p in names], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same hash")
        self.scores = np.array([pieces.scores[p] for p in names])[order]
        self.ids = np.array([pieces.ids[p] for p in names], np.int32)[order]
        self.to_bytes = {i: p.replace(SPACE, " ").encode() for p, i in pieces.ids.items()}
        self.to_bytes |= {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
        self.to_bytes.setdefault(pieces.unknown_id, " ⁇ ".encode())
        size = max(self.to_bytes) + 1
        self.piece_lengths = np.array([len(self.to_bytes.get(i, b"")) for i in range(size)], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_body = np.frombuffer(b"".join(self.to_bytes.get(i, b"") for i in range(size)), np.uint8)

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return h

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words one after the other, and how many each word has."""
        by_length = defaultdict(list)
        for i, w in enumerate(words):
            by_length[len(w)].append(i)
        found, counts = [], np.zeros(len(words), np.int64)
        order = []
        for length, members in by_length.items():
            step = max(1, BLOCK_CHARS // (length + 1))
            for a in range(0, len(members), step):
                block = members[a : a + step]
                ids, n = self._equal_length([SPACE + words[i].replace(" ", SPACE) for i in block])
                counts[block] = n
                found.append(ids)
                order += block
        if not found:
            return np.zeros(0, np.int32), counts
        flat, n = np.concatenate(found), counts[order]
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(n) - n
        return flat[_flat_ranges(starts, counts)], counts

    def _equal_length(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi search over words of one length at once."""
        n, length, most = len(words), len(words[0]), self.pieces.longest
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, length)
        best = np.zeros((n, length + 1))
        start = np.zeros((n, length + 1), np.int32)
        piece = np.zeros((n, length + 1), np.int32)  # -1: a character that is no piece
        rolling = np.zeros((n, 0), np.uint64)  # hashes of the substrings from the last starts to here
        rows = np.arange(n)
        for end in range(1, length + 1):
            rolling = np.concatenate([rolling[:, -(most - 1) :] if most > 1 else rolling[:, :0], np.zeros((n, 1), np.uint64)], axis=1)
            rolling = rolling * _BASE + (chars[:, end - 1 : end].astype(np.uint64) + np.uint64(1))
            first = end - rolling.shape[1]
            at = np.searchsorted(self.keys, rolling)
            at[at == len(self.keys)] = 0
            known = self.keys[at] == rolling
            total = np.where(known, self.scores[at] + best[:, first:end], -np.inf)
            lone = ~known[:, -1]
            total[lone, -1] = best[lone, end - 1] + self.pieces.unknown_score
            pick = total.argmax(axis=1)  # the first of equals
            best[:, end] = total[rows, pick]
            start[:, end] = first + pick
            piece[:, end] = np.where(lone & (pick == end - first - 1), -1, self.ids[at[rows, pick]])
        return self._follow(chars, start, piece)

    def _follow(self, chars: np.ndarray, start: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walks the backpointers of all words; characters that are no piece become byte pieces."""
        n, length = chars.shape
        on_path = np.zeros((n, length + 1), bool)
        at, live = np.full(n, length), np.arange(n)
        while len(live):
            on_path[live, at[live]] = True
            at[live] = start[live, at[live]]
            live = live[at[live] > 0]
        word, end = np.nonzero(on_path)
        ids = piece[word, end]
        if (ids >= 0).all():
            return ids, np.bincount(word, minlength=n)
        out, owner = [], []
        for w, e, i in zip(word.tolist(), end.tolist(), ids.tolist()):
            if i >= 0:
                more = [i]
            elif self.pieces.byte_ids:
                more = [self.pieces.byte_ids[b] for b in chr(chars[w, e - 1]).encode("utf-8", "surrogatepass")]
            else:
                more = [self.pieces.unknown_id]
            out += more
            owner += [w] * len(more)
        return np.array(out, np.int32), np.bincount(owner, minlength=n)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after the other, and where each text begins (one more entry than texts)."""
        number: dict[str, int] = {}
        used, words_in = [], []
        for t in texts:
            words = words_of(t)
            words_in.append(len(words))
            used += [number.setdefault(w, len(number)) for w in words]
        flat, counts = self.encode_words(list(number))
        word_starts = np.cumsum(counts) - counts
        which = np.array(used, np.int64)
        ids = flat[_flat_ranges(word_starts[which], counts[which])] if len(which) else flat
        upto = np.concatenate([[0], np.cumsum(counts[which])]).astype(np.int64)
        return ids, upto[np.concatenate([[0], np.cumsum(words_in)]).astype(np.int64)]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The texts behind runs of piece ids; the inverse of ``encode``."""
        lengths = self.piece_lengths[ids]
        body = self.piece_body[_flat_ranges(self.piece_starts[ids], lengths)]
        at = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)[starts]
        keep = np.ones(len(body), bool)
        keep[at[:-1][np.diff(at) > 0]] = False  # the space put before each text
        at = np.concatenate([[0], np.cumsum(keep)]).astype(np.int64)[at]
        return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(at.tobytes()), pa.py_buffer(body[keep].tobytes())])


@lru_cache(maxsize=1)
def _encoder_in_worker(shared: Broadcast) -> Encoder:
    """Kept from task to task of one Python worker."""
    return Encoder(shared.value)


def encode_documents(docs: DataFrame, pieces: Pieces, decode: bool = False) -> DataFrame:
    """``doc_id``, the piece ids ``ids`` and their number ``n_tokens`` of every row.

    With ``decode``, ids are turned back into text as well, and ``unchanged`` tells
    whether that is the text they came from.

    A null text stays null and has 0 tokens, an empty one has no ids.  Repeated
    rows give repeated results; columns other than ``doc_id`` and ``text`` are
    left aside.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # as large as the vocabulary

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_in_worker(shared)
        for batch in in_slices(batches, size=12 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            ids, starts = encoder.encode(texts.to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()), mask=pc.is_null(batch.column("text")))
            columns = {"doc_id": batch.column("doc_id"), "ids": lists, "n_tokens": pa.array(np.diff(starts), pa.int64())}
            if decode:
                columns["unchanged"] = pc.equal(encoder.decode(ids, starts), texts.cast(pa.large_string()).cast(pa.large_binary()))
            yield pa.record_batch(list(columns.values()), list(columns))

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>, n_tokens long" + (", unchanged boolean" if decode else ""))


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids``; null ids give a null text.

    Gives back the encoded texts exactly, but for characters that the model
    itself cannot tell apart (a literal U+2581 and the space it stands for).
    """
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_in_worker(shared)
        for batch in batches:
            lists = batch.column("ids")
            starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            texts = encoder.decode(lists.flatten().to_numpy(zero_copy_only=False), starts).cast(pa.large_string()).cast(pa.string())
            yield pa.record_batch([batch.column("doc_id"), pc.if_else(pc.is_null(lists), None, texts)], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as subword piece ids, and whether they give back its text."""
    return encode_documents(read_table(spark, data_dir, "documents"), read_pieces(default_model()), decode=True)
