"""Document fingerprints whose size follows the document.

A fingerprint keeps the hashes of word shingles that fall below a fixed share
of all hash values.  The same shingle is kept or dropped in every document, so
fingerprints of parts merge into the fingerprint of the whole, and the share of
a short text found in a very long one can be read off the two fingerprints.
The least hash is always kept, which gives short texts a fingerprint too.

Half of all hash values are kept.  A text of ``n`` distinct shingles has none
of them with chance ``2 ** -n``: 1 in 32 with five, 1 in 1,000 with ten.  Only
its least hash is left then, which a longer text that holds all of it will
mostly lack, so ``containment`` says 0.  Shares of texts with few shingles are
rough in any case, as few hashes are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import text_or_empty, words_of
from orderlens.sources.tables import materialize

SHINGLE_WORDS = 5
# One in this many shingle hashes is kept.
KEPT_ONE_IN = 2


def with_fingerprint(df: DataFrame, text_col: str, name: str, shingle_words: int = SHINGLE_WORDS,
                     kept_one_in: int = KEPT_ONE_IN) -> DataFrame:
    """Add the sorted distinct hashes kept from a text; a text without words has none.

    A text with fewer words than a shingle is one shingle.
    """
    words = F.col("_words")
    size = F.least(F.size(words), F.lit(shingle_words))
    shingles = F.when(F.size(words) > 0, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1),
        lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(words, i + (k - 1)) for k in range(shingle_words)]))))
    highest = -(1 << 63) + (1 << 64) // kept_one_in
    least = F.array_min("_hashes")
    kept = F.array_sort(F.array_distinct(F.filter("_hashes", lambda h: (h < F.lit(highest)))))
    return df.withColumn("_words", words_of(F.col(text_col))).withColumn("_hashes", shingles) \
        .withColumn(name, F.when(F.col("_hashes").isNull(), F.array().cast("array<bigint>"))
                    .when(least >= F.lit(highest), F.array(least)).otherwise(kept)).drop("_words", "_hashes")


def merged_fingerprint(a: Column, b: Column, kept_one_in: int = KEPT_ONE_IN) -> Column:
    """The fingerprint of two texts together, from their fingerprints."""
    highest = -(1 << 63) + (1 << 64) // kept_one_in
    both = F.sort_array(F.array_union(a, b))
    return F.filter(both, lambda h, i: (h < F.lit(highest)) | (i == 0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too, 0 to 1.

    Two texts without words are alike (1); one of them alone is unlike any other (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller) \
        .when(F.size(a) == F.size(b), F.lit(1.0)).otherwise(F.lit(0.0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits per hash."""
    return F.concat_ws("", F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")))


def with_following(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Spread rows over ranges of a long column and repeat each range's highest row in the range above.

    Adds ``_range`` and ``_ghost``.  Ordered by ``key`` descending within its
    range, every row but a ghost is followed by the row with the next lower
    key; after the lowest key of all comes the highest.
    """
    marks = [m / partitions for m in range(1, partitions)]
    found = df.agg(F.percentile_approx(key, marks or [0.5], 100 * partitions)).first()[0] or []
    bounds = sorted(set(found)) if marks else []
    # One literal for all bounds, searched by halving: planning and rows cost little at any number of ranges.
    sorted_bounds = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    range_of = F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        (below + step <= len(bounds)) & (F.get(sorted_bounds, below + step - 1) < F.col(key)), below + step).otherwise(below))
    ranged = df.withColumn("_range", F.coalesce(range_of, F.lit(0)) if bounds else F.lit(0))
    # One row per range, so these windows and the join are small.
    tops = ranged.groupBy("_range").agg(F.max(key).alias("_top")).where("_top IS NOT NULL")
    above = F.coalesce(F.lead("_range").over(Window.orderBy("_range")), F.min("_range").over(Window.partitionBy()))
    tops = materialize(tops.select("_top", above.alias("_above")))
    homes = F.array_compact(F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("ghost")),
        F.when(F.col("_above").isNotNull(), F.struct(F.col("_above").alias("range"), F.lit(True).alias("ghost")))))
    return ranged.join(F.broadcast(tops), ranged[key] == tops["_top"], "left").withColumn("_home", F.explode(homes)) \
        .withColumns({"_range": F.col("_home.range"), "_ghost": F.col("_home.ghost")}).drop("_home", "_top", "_above")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints see a partial edit, against an unrelated text, for every document.

    The edited text swaps a document's last third of characters for as many
    from the start of the document that follows by descending id (after the
    lowest comes the highest).  Columns: ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``; the last two are
    ``containment`` between the document's fingerprint and that of its edited
    text and of the following document.

    NULL texts count as empty.  Rows with a NULL id come after all others; rows
    sharing an id follow each other by text hash.  Other columns are ignored;
    an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(F.col(text_col)).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = Window.partitionBy("_range").orderBy("_ghost", F.col("doc_id").desc_nulls_last(), "_tie")
    following = with_following(rows, "doc_id", partitions).withColumn("_tie", F.xxhash64("text")) \
        .withColumn("_next", F.coalesce(F.lead("text").over(order), F.lit("")))
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = following.withColumn("n_chars", n_chars.cast("long")).withColumn(
        "_edited", F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("_next", F.lit(1), third))).drop("_next")
    marked = with_fingerprint(with_fingerprint(edited, "text", "_own").drop("text"), "_edited", "_changed") \
        .withColumn("edited_sha256", F.sha2("_edited", 256)).drop("_edited") \
        .withColumn("_other", F.lead("_own").over(order))
    return marked.where(~F.col("_ghost")).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_changed")).alias("edited_fingerprint"), containment(F.col("_own"), F.col("_changed")).alias("near_edited"),
        containment(F.col("_own"), F.coalesce("_other", F.array().cast("array<bigint>"))).alias("near_next"))
