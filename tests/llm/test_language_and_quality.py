"""Language mixtures, character models and quality rules."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from weblake.llm import char_model, language_mix, quality_rules, trusted_text

ODD = ["", " ", "\n\n", "one", "a b c a b c a b c", "x\ny\nx\n \n \nx", "#a *b\x0b$c\x1cd\x85e é漢 %&|<>", "A\tB\rC\x0cD", "w " * 200, "line one\nline one\nline two\r\n"]


def brute(text: str | None) -> tuple[int, ...]:
    """The rules' statistics, read off one text directly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside)


def test_statistics_match_brute_force(spark, sf0001):
    rows = [(i, "en", t) for i, t in enumerate([*ODD, None])]
    rows += [(1000 + r.doc_id, r.lang, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, kept int")
    got = {r.doc_id: r for r in quality_rules.judge_by_rules(docs).collect()}
    assert len(got) == len(rows)
    for i, _, text in rows:
        want = brute(text)
        assert tuple(got[i])[1:6] == want, i
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[i].base_failed and got[i].kept)
    fine = [r for r in got.values() if not r.base_failed]
    assert sum(r.kept for r in fine) > 0.9 * len(fine)


def test_perplexity_rejects_junk_that_passes_the_other_rules(spark, sf01):
    got = quality_rules.documents_by_rules(spark, sf01).where("NOT base_failed").select("doc_id", "kept")
    kept = dict(got.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[0] < 0.25 and kept[1] > 0.97


def learned_counts(docs):
    """Counts of texts that all teach the models they are judged by."""
    counts = char_model.gram_counts(docs.select(F.col("lang").alias("model"), "text", F.lit(1).alias("part")))
    return counts.select("model", "gram", "key", "n", F.col("n").alias("learned"))


def test_smoothed_probabilities_add_up_and_both_stores_agree(spark):
    docs = spark.createDataFrame([("en", "the cat sat on the mat, the end 42"), ("en", "then the man ran"), ("de", "äöü ß")], "lang string, text string")
    counts = learned_counts(docs).cache()
    assert counts.agg(F.sum("n")).first()[0] == 34 + 1 + 16 + 1 + 5 + 1
    learned = counts.toPandas()
    seen, asked = {(r.model, bytes(r.gram)) for r in learned.itertuples()}, []
    for model in ("en", "de"):
        letters = {bytes(g)[-4:] for g in learned[learned.model == model].gram} | {"Ω".encode("utf-32-le")}  # one that was never seen
        contexts = {bytes(g)[:-4] for g in learned[learned.model == model].gram}
        asked += [(model, bytearray(c + x), 0, 1, 0) for c in contexts for x in letters if (model, c + x) not in seen]
    model = char_model.kneser_ney(counts.unionAll(spark.createDataFrame(asked, counts.schema))).toPandas()
    gram = model["gram"].map(bytes)
    model["context"], model["letter"] = gram.str[:-4], gram.str[-4:].map(lambda x: x.decode("utf-32-le"))
    others = char_model.SYMBOLS - model.groupby("model")["letter"].transform("nunique") + 1
    share = model["p"] * np.where(model["letter"] == "Ω", others, 1)
    assert np.allclose(share.groupby([model["model"], model["context"]]).sum(), 1, atol=1e-9)

    texts = spark.createDataFrame([(1, "en", "the mat"), (2, "en", ""), (3, "en", "zzz"), (4, "en", "the mat"), (5, "xx", "the")], "doc_id long, lang string, text string")
    served = learned_counts(docs.unionByName(texts.select("lang", "text"))).join(counts.select("model", "key", F.col("n").alias("known")), ["model", "key"], "left")
    served = served.select("model", "gram", "key", "n", F.coalesce("known", F.lit(0)).alias("learned"))
    held, joined, mixed = ({r.doc_id: r.perplexity for r in trusted_text.score_texts(texts, char_model.Models(served, common)).collect()} for common in (1000, 0, 12))
    assert held[1] < held[3] and held[1] == held[4] and held[2] is None and held[5] is None
    for other in (joined, mixed):
        assert other[2] is None and other[5] is None and np.allclose([other[i] for i in (1, 3, 4)], [held[i] for i in (1, 3, 4)], rtol=1e-5)


def russian_and_shuffled(n: int, junk: int) -> list[tuple[int, str, str]]:
    """Made-up sentences of Russian words, then as many letters in any order."""
    rng = np.random.default_rng(2)
    vocabulary = ["река", "камень", "утро", "светлый", "дорога", "под", "домом", "тихо"]
    texts = [" ".join(rng.choice(vocabulary, 80)) for _ in range(n + junk)]
    texts[n:] = ["".join(rng.permutation(list(t))) for t in texts[n:]]
    return [(i, "ru", t) for i, t in enumerate(texts)]


def test_trusted_text_tells_letters_of_every_script_apart(spark):
    docs = spark.createDataFrame(russian_and_shuffled(60, 5), "doc_id long, lang string, text string")
    got = trusted_text.judge_by_trusted_text(docs, docs.where("doc_id < 40").select("doc_id")).collect()
    assert {r.doc_id for r in got if not r.kept} == {60, 61, 62, 63, 64}


def test_rules_tell_letters_of_every_script_apart(spark):
    docs = spark.createDataFrame(russian_and_shuffled(100, 4), "doc_id long, lang string, text string")
    got = quality_rules.judge_by_rules(docs, min_words=1, reach=4).where("doc_id >= 100").collect()
    ordinary = quality_rules.judge_by_rules(docs, min_words=1, reach=4).where("doc_id < 100").agg(F.max("perplexity")).first()[0]
    assert len(got) == 4 and all(r.perplexity > 2 * ordinary for r in got)


def test_texts_are_marked_as_trusted_without_a_shuffle(spark):
    docs = spark.createDataFrame([(i % 900, f"text {i}") for i in range(1000)] + [(None, "no id")], "doc_id long, text string").repartition(3).checkpoint()
    ids = spark.createDataFrame([(i,) for i in [*range(0, 1200, 3), 0, None]], "doc_id long")
    want = sorted((f"text {i}", int(i % 900 % 3 == 0)) for i in range(1000))
    for slots in (trusted_text.SLOTS, 2000, 1):
        known, unsure = trusted_text.told_apart(docs, ids, slots)
        assert "hashpartitioning" not in known._jdf.queryExecution().executedPlan().toString()
        rows = [[(r.text, r.part) for r in table.collect()] for table in (known, unsure)]
        assert sorted(rows[0] + rows[1]) == [("no id", 0), *want]
        assert len(rows[1]) == {trusted_text.SLOTS: 0, 1: 1001}.get(slots, len(rows[1])) and (slots != 2000 or all(rows))


def test_trusted_text_rejects_noise(spark):
    rng = np.random.default_rng(1)
    vocabulary = ["river", "stone", "walking", "under", "the", "bright", "morning", "light"]
    rows = [(i, "en", " ".join(rng.choice(vocabulary, 60)), 0) for i in range(80)]
    noise = [(100 + i, "en", "".join(map(chr, rng.integers(97, 123, 300))), 0) for i in range(5)]
    other = [(200, None, "no language", 0), (201, "en", None, 0), (202, "en", "", 0), (203, "xx", "?", 0), (0, "en", rows[0][2], 0)]
    docs = spark.createDataFrame(rows + noise + other, "doc_id long, lang string, text string, limit int")
    trusted = spark.createDataFrame([(i, 1) for i in range(60)] + [(0, 1), (None, 1)], "doc_id long, quality int")
    got = trusted_text.judge_by_trusted_text(docs, trusted).collect()
    assert len(got) == len(rows + noise + other)
    assert {r.doc_id for r in got if not r.kept} == {100, 101, 102, 103, 104, 201, 202}
    assert trusted_text.judge_by_trusted_text(docs.limit(0), trusted).count() == 0


@pytest.fixture(scope="module")
def models(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    return language_mix.language_models(language_mix.trigram_counts(docs))


def test_language_of_held_out_documents(spark, sf001):
    got = language_mix.document_languages(spark, sf001).toPandas()
    lang = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas()
    held = got[got["held_out"]].merge(lang, on="doc_id")
    assert 0.25 < len(held) / len(got) < 0.42
    assert (held["lang_pred"] == held["lang"]).mean() > 0.98
    assert got["score"].between(0, 1).all()


def test_mixed_and_odd_texts(spark, sf001, models):
    texts = {r.lang: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars > 2000").orderBy("doc_id").collect()}
    german, french = ([w for w in texts[k].split() if w.isalpha()][:n] for k, n in (("de", 200), ("fr", 100)))
    mixed = " ".join(german + french)
    rows = [(1, mixed, 1), (2, None, 1), (3, "", 1), (4, "12 34 !?", 1), (5, texts["es"], 1), (5, texts["es"], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = {r.doc_id: r for r in language_mix.identify_languages(docs, *models).collect()}
    assert got[1].langs == ["de", "fr"] and abs(got[1].shares[0] - 2 / 3) < 0.12
    assert [got[i].lang_pred for i in (2, 3, 4, 5)] == ["und", "und", "und", "es"]
    assert {r.lang_pred for r in language_mix.identify_languages(docs, [], np.zeros((language_mix.BUCKETS, 0), np.float32)).collect()} == {"und"}
    assert language_mix.identify_languages(docs.limit(0), *models).count() == 0


def test_a_related_language_does_not_hide_a_short_passage():
    words = np.zeros((1000, 3), np.float32)
    words[:, 1] = np.where(np.arange(1000) % 2, 0.3, -0.31)  # close to the main language: small gains on many words
    words[:, 2] = np.where(np.arange(1000) < 10, 12, -10)  # the passage
    share = language_mix.mixtures(words, np.array([0]), 4.0)[0]
    assert share[0] > 0.9 and share[1] == 0 and 0.005 < share[2] < 0.02


def test_an_empty_corpus_has_no_models(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert quality_rules.judge_by_rules(none).count() == 0
    langs, table = language_mix.language_models(language_mix.trigram_counts(none))
    assert langs == [] and table.shape == (language_mix.BUCKETS, 0)
