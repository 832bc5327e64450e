"""Piece ids and token counts against an established unigram tokenizer."""

from __future__ import annotations

import pytest

from weblake.llm.pieces import default_model, read_pieces, words_of
from weblake.llm.subwords import Encoder, decode_documents, encode_documents
from weblake.llm.token_counts import PieceCounts, count_tokens

TEXTS = [
    "", " ", "  ", "a", "Hello world", "  two  spaces   inside ", "tab\tand\nline\r\n", "über façade 漢字 😀 　x",
    "the the the thing things", "\x00nul \x7f", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "Zürich 1999-12-31, 3.5 km!", "ééé 𝔘𝔫𝔦 <0x41> <s>",
    "x" * 5000, "word " * 3000,
]


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(default_model())


@pytest.fixture(scope="module")
def expected(pieces):
    from tokenizers import Tokenizer, models

    order = sorted(pieces.ids, key=pieces.ids.get)
    vocab = [("<unk>", 0.0)] + [(p, pieces.scores[p]) for p in order]
    model = Tokenizer(models.Unigram(vocab, unk_id=0, byte_fallback=False))

    def encode(text):
        if not text:
            return []
        out = []
        # the model joins neighbouring unknown characters; they are told apart by their offsets
        whole = "▁" + text.replace(" ", "▁")
        e = model.encode(whole)
        for i, (a, b) in zip(e.ids, e.offsets):
            out += [pieces.byte_ids[x] for x in whole[a:b].encode()] if i == 0 else [pieces.ids[order[i - 1]]]
        return out

    return encode


def test_words_join_to_the_text():
    for t in TEXTS:
        assert " ".join(words_of(t)) == t


def test_ids_and_counts_match_the_reference_tokenizer(pieces, expected):
    encoder, counts = Encoder(pieces), PieceCounts(pieces)
    ids, starts = encoder.encode(TEXTS)
    for k, t in enumerate(TEXTS):
        want = expected(t)
        assert ids[starts[k] : starts[k + 1]].tolist() == want, t[:40]
        assert sum(counts[w] for w in words_of(t)) == len(want), t[:40]
    assert encoder.decode(ids, starts).to_pylist() == [t.encode() for t in TEXTS]


def test_documents_keep_nulls_repeats_and_ignore_other_columns(spark, pieces):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, "x  y", 6), (3, None, 7), (4, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    encoded = encode_documents(docs, pieces)
    both = encode_documents(docs, pieces, decode=True)
    assert both.where("unchanged").drop("unchanged").exceptAll(encoded).isEmpty() and both.where("unchanged").count() == 5
    assert sorted(map(str, decode_documents(encoded, pieces).collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    counted = sorted((str(r.doc_id), r.n_tokens) for r in count_tokens(docs, pieces).collect())
    assert counted == sorted((str(r.doc_id), r.n_tokens) for r in encoded.collect())
    assert encode_documents(docs.limit(0), pieces).count() == 0 == count_tokens(docs.limit(0), pieces).count()


def test_real_documents_round_trip(spark, sf0001, pieces):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    back = decode_documents(encode_documents(docs, pieces), pieces).withColumnRenamed("text", "back")
    assert docs.join(back, "doc_id").where("NOT text <=> back").count() == 0
    assert docs.count() == back.count() == encode_documents(docs, pieces, decode=True).where("unchanged").count()
