"""Quality rules for documents with thresholds learned from the corpus.

A few rules hold everywhere: a text needs a minimum of words and must not
consist mostly of repeated phrases.  The others compare a document with its
peers.  For every language and source, quantile sketches of three measures give
the usual range, and documents far outside it are rejected.

A sketch counts values in buckets whose bounds grow by two percent, so
quantiles are within one percent and sketches of any split of the rows add up
to the same sketch.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import stored_table
from orderlens.llm.words import WHITE_SPACE, text_or_empty, words_of
from orderlens.sources.tables import materialize

SYMBOLS = "#*$%&|<>"
BUCKET_GROWTH = 1.02
# Values below this share one bucket.
LEAST_VALUE = 1e-3

# Measure: the least width its usual range is given, so that a corpus of very
# even texts does not reject small differences.
MEASURES = {"symbol_share": 0.02, "dup_line_share": 0.1, "word_length": 0.4}
# A value is an outlier this many range widths above the upper quartile.
OUTLIER_WIDTHS = 3.0
# A source with this many documents weighs as much as its whole language.
PRIOR_DOCUMENTS = 20.0


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it.

    Unlike a helper column, this holds when Spark moves the expression into a filter.
    """
    return F.transform(F.array(value), use)[0]


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    return bound(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words in a run of ``window`` words that is found twice or more in the text."""
    runs = F.when(F.size(words) >= window, F.transform(
        F.sequence(F.lit(1), F.size(words) - (window - 1)),
        lambda i: F.concat_ws(" ", *[F.element_at(words, i + k) for k in range(window)])))

    def covered(run: Column) -> Column:
        # Equal runs are neighbours once sorted.
        ordered = F.sort_array(F.transform(run, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
        places = bound(ordered, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(
            (F.get(s, i - 1)["run"] == x["run"]), F.lit(False)) | F.coalesce(F.get(s, i + 1)["run"] == x["run"], F.lit(False))),
            lambda x: x["at"])))
        # Each run adds its words up to the next one, at most all of them.
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")), lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(window), at - acc["last"])).alias("n"), at.alias("last")))["n"]

    # Texts without equal runs need no sorting.
    found = bound(runs, lambda run: F.when(F.size(F.array_distinct(run)) < F.size(run), covered(run)))
    return F.coalesce(found, F.lit(0))


def text_counts(text: Column, phrases: bool = True) -> Column:
    """What the rules look at, as one struct of longs; without ``phrases`` no repeated words."""
    def counts(words: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.translate(text, WHITE_SPACE, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            "n_dup_lines": repeated_lines(text),
            "n_lines": F.size(F.split(text, "\n")),
        } | ({"n_repeat_words": repeated_words(words)} if phrases else {})
        return F.struct(*[c.cast("long").alias(name) for name, c in found.items()])

    return bound(words_of(text), counts)


def measure_values(counts: Column) -> dict[str, Column]:
    """The measures compared within a language and source; NULL without words."""
    return {
        "symbol_share": F.try_divide(counts["n_symbols"], counts["word_chars"]),
        "dup_line_share": F.when(counts["n_words"] > 0, counts["n_dup_lines"] / counts["n_lines"]),
        "word_length": F.try_divide(counts["word_chars"], counts["n_words"]),
    }


def base_failure(counts: Column) -> Column:
    return (counts["n_words"] < 50) | (counts["n_repeat_words"] * 100 > counts["n_words"] * 50)


def verdict(counts: Column) -> Column:
    """Whether a text passes, given the limits of its language and source in the same row."""
    usual = ~base_failure(counts)
    for measure, value in measure_values(counts).items():
        usual = usual & F.coalesce(value <= F.col(f"{measure}_limit"), F.lit(True))
    return usual


def quantile_sketches(counts: DataFrame) -> DataFrame:
    """Documents per ``lang``, ``source``, ``measure`` and value ``bucket``."""
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measure_values(F.col("counts")).items()]))
    bucket = F.ceil(F.log(F.greatest("v.value", F.lit(LEAST_VALUE)) / LEAST_VALUE) / log(BUCKET_GROWTH)).cast("int")
    return counts.select("lang", "source", values.alias("v")).where(F.col("v.value").isNotNull()) \
        .groupBy("lang", "source", "v.measure", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def sketch_limits(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and measure the documents it holds and the greatest usual value."""
    order = Window.partitionBy(*groups, "measure")
    merged = sketches.groupBy(*groups, "measure", "bucket").agg(F.sum("n").alias("n")) \
        .withColumn("through", F.sum("n").over(order.orderBy("bucket"))).withColumn("documents", F.sum("n").over(order))

    def quantile(q: float) -> Column:
        bucket = F.min(F.when(F.col("through") >= q * F.col("documents"), F.col("bucket")))
        return F.when(bucket > 0, LEAST_VALUE * F.pow(F.lit(BUCKET_GROWTH), bucket)).otherwise(0.0)

    least_width = F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])[F.col("measure")]
    return merged.groupBy(*groups, "measure").agg(
        F.first("documents").alias("documents"), quantile(0.25).alias("low"), quantile(0.75).alias("high")
    ).withColumn("limit", F.col("high") + OUTLIER_WIDTHS * F.greatest(F.col("high") - F.col("low"), least_width)) \
        .select(*groups, "measure", "documents", "limit")


def learned_limits(counts: DataFrame) -> DataFrame:
    """One row per ``lang`` and ``source`` with the limit of every measure.

    A source's own limit and its language's are averaged, the source's weighing
    more the more documents it has, so small sources are judged by their
    language.
    """
    sketches = materialize(quantile_sketches(counts))
    wide = sketch_limits(sketches, ["lang"]).select(F.col("lang").alias("_lang"), F.col("measure").alias("_measure"),
                                                    F.col("limit").alias("wide"))
    own = sketch_limits(sketches, ["lang", "source"])
    weight = F.col("documents") / (F.col("documents") + PRIOR_DOCUMENTS)
    blended = own.join(wide, own.lang.eqNullSafe(wide["_lang"]) & (own.measure == wide["_measure"])) \
        .withColumn("limit", weight * F.col("limit") + (1 - weight) * F.col("wide"))
    return stored_table(blended.groupBy("lang", "source").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("limit"))).alias(f"{m}_limit") for m in MEASURES]), "quality-limits")


def _with_limits(rows: DataFrame, limits: DataFrame, lang: str, source: str) -> DataFrame:
    own = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[f"{m}_limit" for m in MEASURES])
    return rows.join(own, rows[lang].eqNullSafe(own["_lang"]) & rows[source].eqNullSafe(own["_source"]), "left")


def document_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts and verdict per row: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``.

    A NULL text has no words and fails.  NULL languages and sources are groups
    of their own.  Repeated rows are judged alike.  Other columns are ignored;
    an empty table gives no rows.
    """
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                                   text_counts(text_or_empty(F.col(text_col))).alias("counts")))
    counts = F.col("counts")
    return _with_limits(rows, learned_limits(rows), "lang", "source").select(
        "doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failure(counts).alias("base_failed"), verdict(counts).alias("kept"))


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, all columns kept.

    Limits are learned in a first pass over all rows; the second pass judges
    each row where it lies, so texts are not moved.
    """
    text = text_or_empty(F.col(text_col))
    learned = learned_limits(materialize(docs.select(
        F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), text_counts(text, phrases=False).alias("counts"))))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), text.alias("_text"), F.col(lang_col).alias("_own_lang"),
                       F.col(source_col).alias("_own_source"))
    return _with_limits(rows, learned, "_own_lang", "_own_source") \
        .where(bound(text_counts(F.col("_text")), verdict)).select("_row.*")
