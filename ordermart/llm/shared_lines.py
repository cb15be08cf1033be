"""Removal of lines that several documents share, such as menus, notices and licence headers.

Every long line of every document becomes a row with a 128-bit hash of its normalised text. The
documents of each hash are counted, and a hash found in enough of them loses its lines everywhere
but in one document. What is left of a document is joined again in the old order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import fresh_name, stored

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A hash with more than this part of all lines is joined by broadcast: so many are fewer than this.
COMMON = 1000


def lines_of(text: Column) -> Column:
    """The lines of a text without their breaks; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def text_key(text: Column) -> Column:
    """With the document's id this names a row: equal rows share their fate."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row (doc, key, place, h, g) for each line of ``min_chars`` or more, without outer blanks."""
    lines = docs.select(F.col("doc_id").alias("doc"), text_key(F.col("text")).alias("key"),
                        F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= min_chars)
    lower = F.translate("line", UPPER, LOWER)
    return trimmed.select("doc", "key", "place", F.xxhash64(lower).alias("h"), F.xxhash64(F.lit(1), lower).alias("g"))


def lines_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """Those of ``lines`` whose hash lies in ``min_documents`` or more, but for its largest document."""
    holders = lines.groupBy("h", "g", "doc").agg(F.count(F.lit(1)).alias("n")).groupBy("h", "g").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").alias("n"), F.max("doc").alias("keeper"))
    shared = stored(holders.where(F.col("documents") >= min_documents).drop("documents"))
    common = F.col("n") * COMMON > lines.count()
    often = F.broadcast(shared.where(common))
    parts = [lines.join(often, ["h", "g"]),
             lines.join(often, ["h", "g"], "left_anti").join(shared.where(~common), ["h", "g"])]
    return reduce(DataFrame.union, [p.where(~F.col("doc").eqNullSafe(F.col("keeper"))).select("doc", "key", "place") for p in parts])


def without_shared_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the lines that documents share.

    Lines are equal if they are so without outer white space and with A-Z in lower case. A line
    of ``min_chars`` or more characters found in ``min_documents`` or more documents stays only in
    the one with the largest doc_id, there as often as it occurs. Two columns are added: n_lines
    (before dropping) and n_dropped; an underscore is added to a name that is taken.

    A NULL text stays NULL and counts as one empty line, as an empty text does. Rows with equal
    doc_id are one document but stay separate rows; rows with a NULL doc_id are one document,
    which never keeps a shared line that another one holds.
    """
    dropped = lines_to_drop(stored(long_lines(docs, min_chars)), min_documents)
    places = dropped.groupBy("doc", "key").agg(F.collect_set("place").alias("_places"))
    n_lines, n_dropped = fresh_name(docs, "n_lines"), fresh_name(docs, "n_dropped")
    inner = F.struct(*docs.columns).alias("row")
    # Split below the join: above it, the lambda would split the text again for each line.
    rows = docs.select(inner, lines_of(F.col("text")).alias("_lines"), text_key(F.col("text")).alias("_key"))
    joined = rows.join(places, F.col("row.doc_id").eqNullSafe(F.col("doc")) & (F.col("_key") == F.col("key")), "left")
    gone = F.coalesce("_places", F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone)
    text = F.when(F.col("row.text").isNotNull(), F.array_join(F.transform(left, lambda at: F.get("_lines", at)), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
                         F.size("_lines").cast("long").alias(n_lines), F.size(gone).cast("long").alias(n_dropped))
