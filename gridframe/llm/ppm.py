"""A pretrained byte-level model using prediction by partial matching (PPMC; Moffat 1990).

Each symbol is coded in the longest context seen during training. A context with `total`
occurrences of `distinct` symbols assigns probability n / (total + distinct) to a symbol seen n
times, and reserves distinct / (total + distinct) for an escape to the next shorter context. After
an escape, symbols seen in the longer context are excluded. The empty context backs off to a uniform
distribution over the remaining symbols.

The trie is stored as a table with one row per context and symbol. A context's symbols are always a
subset of its parent's, so the escape and its exclusions reduce to one factor per context.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.llm.tables import staged
from gridframe.llm.text_scoring import TextModel, count_keys
from gridframe.llm.texts import TextBatch

MAX_ORDER = 6

# A symbol is a byte value plus one; 0 marks both end of text and left padding. A key packs the
# symbol into its lowest bits and the context into the higher bits, most recent symbol first.
_SYMBOLS = 257
_SYMBOL_BITS = 9
_ESCAPE = -1
_ENTRY_KEY = ["depth", "context", "symbol"]
# Entries up to this depth are broadcast: there are at most 258 * 258, and they are hot join keys.
_SHALLOW_DEPTH = 1


def train_ppm(docs: DataFrame, order: int = 4) -> TextModel:
    """Train a model for `score_texts` on all bytes of `docs`, with contexts up to `order` bytes.

    A text's score is the log10 probability of its UTF-8 bytes (with A-Z lowercased) followed by
    the end-of-text symbol. Null texts are treated as empty, and duplicate rows count each time.
    With empty input, every symbol has probability 1 / 257.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    key_fn = partial(_context_symbol_keys, order=order)
    trie = staged(
        _with_estimates(_trie_counts(count_keys(docs, key_fn), order)), "ppm-trie"
    )
    key = (F.shiftleft("context", _SYMBOL_BITS) + F.col("symbol")).alias("key")
    seen = trie.filter(F.col("depth") == order).select(key, "n", "log10_p")
    return TextModel(
        key_fn, seen, partial(_lookup_probabilities, seen=seen, trie=trie, order=order)
    )


def _context_symbol_keys(texts: TextBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    symbols = texts.bytes + np.int64(1)
    symbols[texts.bounds[1:] - 1] = 0
    keys = symbols.copy()
    for lag in range(1, order + 1):
        symbols <<= _SYMBOL_BITS
        keys[lag:] |= symbols[:-lag]
    for offset in range(order):
        positions = texts.bounds[:-1] + offset
        keys[positions[positions < texts.bounds[1:]]] &= (
            1 << _SYMBOL_BITS * (offset + 1)
        ) - 1
    return keys, texts.bounds


def _last_symbols(context: Column, depth: Column) -> Column:
    one = F.lit(1).cast("long")
    return context.bitwiseAND(
        F.call_function("shiftleft", one, depth * _SYMBOL_BITS) - 1
    )


def _paths(keys: DataFrame, order: int) -> DataFrame:
    """Explode each key into its trie path: one row per `depth`, with `context` and `symbol`."""
    context = _last_symbols(F.shiftright("key", _SYMBOL_BITS), F.col("depth"))
    symbol = (F.col("key") % (1 << _SYMBOL_BITS)).cast("int")
    exploded = keys.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumns({"context": context, "symbol": symbol})


def _trie_counts(key_counts: DataFrame, order: int) -> DataFrame:
    """Compute each entry's count `n` and its context's `mass`.

    `mass` is the context's total count plus one escape count per distinct symbol.
    """
    mass = F.sum(F.col("n") + 1).over(Window.partitionBy("depth", "context"))
    counts = _paths(key_counts, order).groupBy(_ENTRY_KEY).agg(F.sum("n").alias("n"))
    return staged(counts.withColumn("mass", mass), "ppm-counts")


def _with_estimates(counts: DataFrame) -> DataFrame:
    """Add each entry's `log10_p`, its context's `escape` factor, and its `gain` over escaping.

    A context has at most 257 symbols and 257 children, so the join and window are not skewed.
    """
    parents = counts.selectExpr(
        "depth + 1 AS depth",
        "context AS parent",
        "symbol",
        "n AS parent_n",
        "mass AS parent_mass",
    )
    n, mass, parent_n, parent_mass = map(
        F.col, ("n", "mass", "parent_n", "parent_mass")
    )
    context_window = Window.partitionBy("depth", "context")
    escape = F.count("*").over(context_window) / mass
    exclusion = parent_mass / (parent_mass - F.sum(parent_n).over(context_window))
    return (
        counts.withColumn("parent", _last_symbols(F.col("context"), F.col("depth") - 1))
        .join(parents, ["depth", "parent", "symbol"], "left")
        .fillna({"parent_n": 1, "parent_mass": _SYMBOLS})
        .select(
            *_ENTRY_KEY,
            n,
            F.log10(n / mass).alias("log10_p"),
            F.log10(parent_n / parent_mass).alias("parent_log10_p"),
            F.log10(escape * exclusion).alias("escape"),
            (F.col("symbol") == F.min("symbol").over(context_window)).alias("first"),
        )
        .withColumn("gain", F.expr("log10_p - parent_log10_p - escape"))
        .drop("parent_log10_p")
    )


def _lookup_probabilities(
    keys: DataFrame, seen: DataFrame, trie: DataFrame, order: int
) -> DataFrame:
    """Look up each key's log probability, backing off only for keys not seen in training."""
    unseen = keys.select("key").distinct().join(seen, "key", "left_anti")
    backoff_probs = staged(
        _backoff_probabilities(unseen, trie, order), "ppm-unseen-keys"
    )
    seen_probs = seen.select("key", "log10_p", F.lit(True).alias("known"))
    return keys.join(
        seen_probs.unionByName(backoff_probs.withColumn("known", F.lit(False))), "key"
    )


def _backoff_probabilities(keys: DataFrame, trie: DataFrame, order: int) -> DataFrame:
    """Compute each key's backoff log probability.

    This is the uniform log probability plus the `escape` of each matching context and the `gain`
    of each matching entry.
    """
    escapes = trie.filter("first").select("depth", "context", F.lit(_ESCAPE), "escape")
    terms = trie.select(*_ENTRY_KEY, F.col("gain").alias("term")).union(escapes)
    paths = _paths(keys, order).withColumn(
        "symbol", F.explode(F.array("symbol", F.lit(_ESCAPE)))
    )
    is_shallow = F.col("depth") <= _SHALLOW_DEPTH
    shallow = paths.filter(is_shallow).join(
        F.broadcast(terms.filter(is_shallow)), _ENTRY_KEY, "left"
    )
    deep = paths.filter(~is_shallow).join(terms.filter(~is_shallow), _ENTRY_KEY)
    log10_p = F.coalesce(F.sum("term"), F.lit(0.0)) - math.log10(_SYMBOLS)
    return shallow.unionByName(deep).groupBy("key").agg(log10_p.alias("log10_p"))
