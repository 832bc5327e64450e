"""Token counts without encoding: how many pieces each text would take.

An Aho-Corasick automaton lists every vocabulary piece in a word in one pass.
Dynamic programming over the ends of these matches carries the best score and
the number of pieces behind it, and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from weblake.llm.pieces import SPACE, Pieces, default_model, read_pieces, words_of
from weblake.llm.texts import in_slices, strings
from weblake.plans.common import read_table

#: Words whose counts one Python worker remembers, about 60 MB.
REMEMBERED = 400_000


class PieceCounts(dict):
    """Number of pieces by word, worked out at the first look."""

    def __init__(self, pieces: Pieces):
        import ahocorasick

        super().__init__()
        self.pieces = pieces
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self.count(SPACE + word.replace(" ", SPACE))
        if len(word) < 100:
            self[word] = n
        return n

    def count(self, chars: str) -> int:
        single, no_piece = self.pieces.scores, self.pieces.unknown_score
        best: list[float | None] = [0.0] + [None] * len(chars)
        used = [0] * (len(chars) + 1)
        done = 0

        def unknown(end: int) -> None:
            """Ends up to ``end`` may also be reached by a character that is no piece."""
            for e in range(done + 1, end + 1):
                c = chars[e - 1]
                if c not in single:
                    score = best[e - 1] + no_piece
                    if best[e] is None or score > best[e]:
                        best[e] = score
                        used[e] = used[e - 1] + (len(c.encode("utf-8", "surrogatepass")) if self.pieces.byte_ids else 1)

        for last, (length, score) in self.automaton.iter(chars):  # the longest first at each end
            end = last + 1
            if end - 1 > done:
                unknown(end - 1)
                done = end - 1
            start = end - length
            score += best[start]
            if best[end] is None or score > best[end]:
                best[end] = score
                used[end] = used[start] + 1
        unknown(len(chars))
        return used[-1]


@lru_cache(maxsize=1)
def _counts_in_worker(shared: Broadcast) -> PieceCounts:
    """Kept from task to task of one Python worker."""
    return PieceCounts(shared.value)


def count_tokens(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``.

    A null or empty text has 0 tokens.  Repeated rows give repeated results;
    columns other than ``doc_id`` and ``text`` are left aside.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # as large as the vocabulary

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts_in_worker(shared)
        for batch in in_slices(batches):
            n = [sum(map(counts.__getitem__, words_of(t))) for t in strings(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of subword tokens in every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_pieces(default_model()))
