"""Documents that hold benchmark items, also with other numbers, names or units.

Texts are brought to templates: numbers, units and names become placeholders of
their kind, everything else lower-case words.  Windows of eight template words are
looked up among those of the benchmark.  The values behind the placeholders may
differ, but must be used alike: where the item repeats a value, so must the text,
however far apart.  A document holds an item if enough of the item's windows are
found in it.

Where a language writes all nouns with a capital, these look like names.  A copy of an
item may therefore have one other name for every four of its words that were found:
a question asked again with other people and places passes, a sentence of the same
build about something else does not.

An item of up to eight words is one window, which is also looked up word for word.
Windows of mostly placeholders say too little as templates and are only looked up
word for word.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.plans.common import read_table

WINDOW = 8
#: Words of a window that must not be placeholders.
LEAST_WORDS = 4
#: Share of an item's windows that a document has to hold.
SHARE = 0.5
#: Words found of an item for each name that may be another one.
WORDS_PER_NAME = 4
#: Words of the shortest item for which a document is dropped; shorter ones stand in too many clean texts.
LEAST_ITEM = 8
#: A benchmark of up to so many windows (about 50 MB) is sent to every task; a larger one is joined by shuffling.
SENT_WINDOWS = 400_000

_UNITS = "km|cm|mm|m|mi|ft|in|kg|g|mg|lb|lbs|oz|t|l|ml|gal|s|sec|min|h|hr|hrs|hours|minutes|seconds|days|weeks|months|years|meters|metres|miles|feet|inches|pounds|grams|liters|litres|dollars|euros|cents|percent|usd|eur"


def template_words(text: Column) -> Column:
    """Lower-case words; a slot is written as its kind (``0n`` number, ``0u`` unit, ``0w`` name) followed by its value.

    A name is a capitalised word after a lower-case word, a number, a comma or a
    semicolon, so that the first word of a sentence is none.
    """
    marked = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll}\p{Nd},;] \p{Lu})\p{L}*", " 0w$0 ")
    with_numbers = F.regexp_replace(marked, rf"(?i)(\d) ?({_UNITS})\b", "$1 0u$2 ")
    with_numbers = F.regexp_replace(with_numbers, r"\b\d+(?:[.,:/]\d+)*(?![\p{L}\d])", " 0n$0 ")
    marked = F.when(text.rlike("[0-9]"), with_numbers).otherwise(marked)
    return F.regexp_extract_all(F.lower(marked), F.lit(r"0[nuw]\S+|[a-z0-9\p{L}\p{N}]+"), 0)


def _code(word: Column) -> Column:
    """Hash of a word or of a slot's value, with the kind in the last two bits: 0 for a plain word, else 1, 2 or 3 for a slot."""
    kind = F.when(~word.startswith("0"), 0).when(word.startswith("0n"), 1).when(word.startswith("0u"), 2).when(word.startswith("0w"), 3).otherwise(0)
    value = F.when(word.rlike("^0[nuw]"), F.substring(word, 3, 1 << 30)).otherwise(word)
    return F.shiftleft(F.xxhash64(value), 2) + kind


def _kind(code: Column) -> Column:
    return code.bitwiseAND(F.lit(3))


def _value(code: Column) -> Column:
    return code.bitwiseAND(F.lit(~3))


def _template_hash(words: list[Column], slots: Column) -> Column:
    """Hash of a window's template and of a pattern that tells for each slot where its value stood first.

    Two windows have the same hash only if their values can be put in place of each
    other one to one.
    """
    template = F.transform(F.array(*words), lambda w: F.when(_kind(w) == 0, w).otherwise(_kind(w)))
    return F.xxhash64(template, F.transform(slots, lambda w: F.array_position(slots, w)))


def _short_windows(words: list[Column]) -> list[Column]:
    """The window of exactly these words, word for word and, with enough plain words, as a template."""
    n, slots = len(words), F.filter(F.array(*words), lambda w: _kind(w) > 0)
    no = F.lit(False)
    form = lambda window, values: F.struct(
        F.lit(n).alias("size"), window.alias("window"), values.alias("values"), no.alias("literal"), no.alias("name_first"), no.alias("name_last")
    )
    as_template = words[-1].isNotNull() & F.size(slots).between(1, n - LEAST_WORDS)
    return [
        F.when(words[-1].isNotNull(), form(F.xxhash64(*map(_value, words)), F.lit(None).cast("array<bigint>"))),
        F.when(as_template, form(_template_hash(words, slots), slots)),
    ]


def windows(rows: DataFrame, key: str, short: Collection[int] = ()) -> DataFrame:
    """Every window of ``text``, and those of the sizes in ``short`` besides.

    Columns: ``key``; ``row``, a hash of the text; ``words``, their number in the
    text; ``place`` and ``size`` of the window; its hash ``window``; ``values``
    behind its slots with their kinds, null without any; ``literal``, true for one of mostly slots,
    which is hashed with its values; ``name_first`` and ``name_last``, whether a
    template of full size has a name at that edge.
    """
    codes = rows.select(key, F.xxhash64("text").alias("row"), F.transform(template_words(F.col("text")), _code).alias("codes"))
    length = F.greatest(F.size("codes") - min([WINDOW, *short]) + 1, F.lit(0))
    names = [f"w{k}" for k in range(WINDOW)]
    words = [F.col(name) for name in names]
    # Eight shifted copies side by side give a row for each window; generated code does the rest.
    shifted = F.arrays_zip(*(F.slice("codes", F.lit(k + 1), length).alias(name) for k, name in enumerate(names)))
    spread = codes.select(key, "row", F.size("codes").alias("words"), F.posexplode_outer(shifted).alias("place", "w"))
    place = [key, "row", "words", "place"]
    spread = spread.select(*place, *(F.col("w")[name].alias(name) for name in names)).where("w0 IS NOT NULL")
    any_slot = _kind(reduce(Column.bitwiseOR, words)) > 0
    slots, templated = F.col("slots"), F.size("slots") <= WINDOW - LEAST_WORDS
    whole = spread.withColumn("slots", F.when(any_slot, F.filter(F.array(*words), lambda w: _kind(w) > 0))).select(
        *place, *names,
        F.lit(WINDOW).alias("size"),
        F.when(slots.isNull(), F.xxhash64(*words)).when(templated, _template_hash(words, slots)).otherwise(F.xxhash64(*map(_value, words))).alias("window"),
        F.when(slots.isNull(), None).when(templated, slots).otherwise(F.array(*words)).alias("values"),
        (slots.isNotNull() & F.coalesce(~templated, F.lit(False))).alias("literal"),
        (F.coalesce(_kind(words[0]) == 3, F.lit(False)) & F.coalesce(templated, F.lit(False))).alias("name_first"),
        (F.coalesce(_kind(words[-1]) == 3, F.lit(False)) & F.coalesce(templated, F.lit(False))).alias("name_last"),
    )
    columns = ["size", "window", "values", "literal", "name_first", "name_last"]
    if not short:
        return whole.select(*place, *columns)
    forms = [F.when(words[-1].isNotNull(), F.struct(*columns)), *(form for n in sorted(short) for form in _short_windows(words[:n]))]
    return whole.select(*place, F.inline_outer(F.array_compact(F.array(*forms)))).where("window IS NOT NULL")


def _agree(pairs: Column) -> Column:
    """Whether no value of the item stands for two values in the text; ``pairs`` are all different."""
    return F.size(F.array_distinct(F.transform(pairs, lambda p: p["values"]))) == F.size(pairs)


def _used_alike(parts: Column) -> Column:
    """Places of the item found with one use of values: those of the largest part, and of all others that agree with it."""

    def add(known: Column, part: Column) -> Column:
        pairs = F.array_union(known["pairs"], part["pairs"])
        both = F.struct(F.array_union(known["places"], part["places"]).alias("places"), pairs.alias("pairs"))
        return F.when(_agree(pairs), both).otherwise(known)

    largest_first = F.sort_array(parts, asc=False)
    first = F.struct(largest_first[0]["places"].alias("places"), largest_first[0]["pairs"].alias("pairs"))
    return F.aggregate(largest_first, first, add, lambda known: known["places"])


def find_items(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` of the item's windows, for every document that holds an item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are left aside.  Texts without words hold nothing and
    are held by nothing.  Rows that repeat a ``doc_id`` count as one document; of
    texts that share an ``item_id``, the one found best counts.  The share leaves
    out windows of mostly slots if it is larger without them, since they are not
    found with other values.
    """
    benchmark = benchmark.where("item_id IS NOT NULL")
    long_items = windows(benchmark, "item_id").where(F.col("words") > WINDOW)
    short_items = windows(benchmark, "item_id", range(1, WINDOW + 1)).where((F.col("words") == F.col("size")) & ~F.col("literal"))
    # At the edge of a window a name may be cut off, as "New" of "New York"; windows that hold all of it tell its value.
    cut_off = lambda i: (
        (F.col("name_first") & (F.col("place") > 0) & (i == 0))
        | (F.col("name_last") & (F.col("place") + F.col("size") < F.col("words")) & (i == F.size("values") - 1))
    )
    items = long_items.unionByName(short_items).select(
        "item_id", F.col("row").alias("item_row"), F.col("place").alias("item_place"), "words", "window",
        F.transform("values", lambda v, i: F.when(~cut_off(i), v)).alias("values"), "literal",
    ).distinct()
    key = ["item_id", "item_row"]
    sizes = items.groupBy(*key).agg(F.count_distinct("item_place").alias("of"), F.count_distinct(F.when(~F.col("literal"), F.col("item_place"))).alias("of_templates"))
    n, short = items.agg(F.count("*"), F.collect_set(F.when(F.col("words") <= WINDOW, F.col("words")))).first()
    items = items.drop("words")
    if n <= SENT_WINDOWS:
        items = F.broadcast(items)
    texts = windows(docs, "doc_id", short).select("doc_id", "row", "place", "window", F.col("values").alias("found"))
    zipped = F.filter(F.arrays_zip("values", "found"), lambda p: p["values"].isNotNull())
    pairs = F.transform(zipped, lambda p: F.struct(_value(p["values"]).alias("values"), _value(p["found"]).alias("found")))
    renamed = F.filter(zipped, lambda p: (_kind(p["values"]) == 3) & (_value(p["values"]) != _value(p["found"])))
    # Windows at one distance from the item's belong to one copy of it; a name of more words shifts the rest.
    copies = (
        texts.join(items, "window")
        .groupBy("doc_id", *key, "row", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(
            F.collect_set(F.struct("item_place", "literal")).alias("places"),
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
            F.size(F.array_distinct(F.flatten(F.collect_set(F.transform(renamed, lambda p: p["values"]))))).alias("renamed"),
        )
        .where(_agree(F.col("pairs")) & (F.col("renamed") * WORDS_PER_NAME <= F.size("places") + WINDOW - 1))
    )
    part = F.struct(F.size("places").alias("n"), "shift", "places", "pairs")
    found = copies.groupBy("doc_id", *key).agg(_used_alike(F.collect_list(part)).alias("places")).join(sizes, key)
    templates = F.size(F.filter("places", lambda p: ~p["literal"])) / F.nullif(F.col("of_templates"), F.lit(0))
    return (
        found.select("doc_id", "item_id", F.greatest(F.size("places") / F.col("of"), templates).alias("share"))
        .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))
        .where(F.col("share") >= share)
    )


def without_items(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_ITEM) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of at least ``least_words`` words, with all their columns."""
    long_enough = benchmark.where(F.size(template_words(F.col("text"))) >= least_words)
    found = find_items(docs, long_enough).select("doc_id").distinct()
    return docs.alias("d").join(found.alias("f"), F.expr("d.doc_id <=> f.doc_id"), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with a benchmark item in them, and the item."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
