"""Removing lines that many documents share, with built-in functions only.

Only hashes and positions are sorted. The decisions come back as run-length keep bitmaps, a few
integers per document, which can be stored and applied to the texts later.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.llm.columns import let, run_boundaries
from gridframe.llm.tables import (
    crowded_keys,
    stage_for_join,
    staged,
    text_hash,
    join_verdicts,
)

_WHITESPACE = " \t\n\x0b\x0c\r"
_KEY_COLUMNS = ("high", "low")
_SALT_ROWS = 1000


def keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    largest_id_keeps: bool = True,
) -> DataFrame:
    """`doc_id`, `text_hash` and `runs` of every document that loses a line.

    Texts are split at newlines. A line's key is the line without ASCII blanks at its ends and with
    A-Z lower-cased; keys are compared by a 128-bit hash. A key of `min_chars` code points or more
    that `min_documents` or more documents hold stays only in the first of them, in every place.

    `runs` is the document's bitmap as alternating counts of kept and dropped lines. It starts with
    kept lines, and all lines after it stay: [0, 2, 5, 1] drops lines 0, 1 and 7.

    Rows that share a `doc_id` count as one document, so repeated rows never make a line common.
    So do all rows without an id, which rank last. A null or empty text is one empty line, and a
    text of any length is read whole. Other columns are ignored, and no rows give no bitmaps.
    """
    order = (
        F.desc_nulls_last("doc_id") if largest_id_keeps else F.asc_nulls_last("doc_id")
    )
    lines = staged(_hashed_lines(docs, min_chars), "line-hashes")
    contenders, outranked = _prune_skewed_keys(lines, order, min_documents)

    holders = F.max("rank").over(Window.partitionBy(*_KEY_COLUMNS))
    repeats = (
        _rank_lines(contenders, _KEY_COLUMNS, order)
        .withColumn("holders", holders)
        .filter((F.col("rank") > 1) & (F.col("holders") >= min_documents))
    )
    bitmaps = (
        repeats.select(lines.columns)
        .unionByName(outranked)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
        .select("doc_id", "text_hash", _run_lengths(F.col("dropped")).alias("runs"))
    )
    return stage_for_join(bitmaps, "keep-bitmaps", 4 * F.size("runs"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row and column of `docs`, with the dropped lines taken out of `text`.

    A document that loses all its lines stays, with an empty text. A null text stays null.
    """
    rows, bitmap, helpers = join_verdicts(docs, bitmaps)
    return rows.withColumn(
        "text", filter_text_lines(F.col("text"), bitmap["runs"])
    ).drop(*helpers)


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one, which is empty."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def decode_keep_mask(runs: Column) -> Column:
    """A run-length bitmap as one boolean per line, up to the last dropped line."""
    return F.flatten(
        F.transform(runs, lambda length, i: F.array_repeat(i % 2 == 0, length))
    )


def filter_text_lines(text: Column, runs: Column) -> Column:
    """The lines of `text` that its bitmap keeps. Without a bitmap, that is the text itself."""

    def kept_lines(bits: Column) -> Column:
        return F.filter(
            split_lines(text), lambda _, i: F.coalesce(F.get(bits, i), F.lit(True))
        )

    shortened = F.array_join(let(decode_keep_mask(runs), kept_lines), "\n")
    return F.when(runs.isNull(), text).otherwise(shortened)


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    line = F.col("line")
    # `lower` also folds letters beyond A-Z, so it only serves as the fast way for ASCII lines.
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    place = ("doc_id", "text_hash", "position")
    return (
        docs.select("doc_id", text_hash(), "text")
        .select("*", F.posexplode(split_lines(F.col("text"))).alias("position", "line"))
        .select(*place, F.btrim(line, F.lit(_WHITESPACE)).alias("line"))
        .filter(F.length(line) >= min_chars)
        .select(*place, key.alias("key"))
        .select(
            *place,
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low")
        )
    )


def _rank_lines(lines: DataFrame, keys: tuple[str, ...], order: Column) -> DataFrame:
    """Stream each key's lines by document and position; `rank` 1 marks the first document's."""
    return (
        lines.repartitionByRange(*keys)
        .sortWithinPartitions(*keys, order, "position")
        .withColumn(
            "rank", F.dense_rank().over(Window.partitionBy(*keys).orderBy(order))
        )
    )


def _prune_skewed_keys(
    lines: DataFrame, order: Column, min_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Split `lines` into those that may still be first, and those that are certainly dropped.

    A crowded key is ranked in salted parts. Only each part's first `min_documents` documents go
    on, which are enough to find the key's first document and to show that the key is common. With
    sqrt(n) parts for n lines, neither the parts nor their leaders make a large group.
    """
    crowded = crowded_keys(lines, "high", _SALT_ROWS)
    if crowded.isEmpty():
        return lines, lines.limit(0)
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.sqrt("crowd")))
    salted = lines.join(crowded, "high").withColumn("salt", salt)
    ranked = _rank_lines(salted, (*_KEY_COLUMNS, "salt"), order).select(
        *lines.columns, "rank"
    )
    ranked = staged(ranked, "crowded-lines")
    leads = F.col("rank") <= min_documents
    others = lines.join(crowded, "high", "left_anti")
    return others.unionByName(ranked.filter(leads).drop("rank")), ranked.filter(
        ~leads
    ).drop("rank")


def _run_lengths(dropped: Column) -> Column:
    def lengths(edges: Column) -> Column:
        return F.transform(
            edges, lambda edge, i: edge - F.coalesce(F.get(edges, i - 1), F.lit(0))
        )

    return let(run_boundaries(dropped), lengths)
