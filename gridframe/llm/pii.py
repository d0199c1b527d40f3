"""PII detection by bootstrapping from seeds (Agichtein and Gravano 2000).

Well-formed identifiers serve as seeds, and their surrounding words as lexical patterns. Patterns
and identifier-like strings form a bipartite graph. Bootstrapping alternates between two steps:
trust a pattern for a PII kind if most of its distinct instances are of that kind, then accept the
instances that match a trusted pattern. For example, `call me at _` can be learned and then used to
detect phone numbers in formats not covered by the seeds.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridframe.llm.columns import sort_spans, valid_text
from gridframe.llm.pii_mentions import PII_KINDS, PREFILTER_PATTERN, find_mentions
from gridframe.llm.tables import staged, stage_with_row_ids
from gridframe.llm.texts import map_texts
from gridframe.operators.joins import join_lookup

# `instance` is a hash of the identifier, so the graph does not store raw identifier values.
_MENTIONS_SCHEMA = (
    "mentions array<struct<start:int,end:int,instance:long,is_seed:boolean,kinds:array<string>,"
    "patterns:array<string>>>"
)
# The 99.5% quantile of the standard normal distribution.
_Z_SCORE = 2.576


class PiiExtraction(NamedTuple):
    """Detected PII spans and the context patterns learned during bootstrapping.

    `documents` has `doc_id` and `spans`, an array of (start, end, kind, confidence, is_seed).
    `patterns` has every trusted `pattern`, with its `kind`, `n_instances` and `confidence`.
    """

    documents: DataFrame
    patterns: DataFrame


def extract_personal_data(
    docs: DataFrame, min_confidence: float = 0.6, max_iterations: int = 5
) -> PiiExtraction:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each row of `docs`.

    A pattern's confidence is a lower confidence bound on its precision over distinct instances,
    which guards against small samples and heavily duplicated documents. Iteration stops when no
    new instances are found, or after `max_iterations` to limit semantic drift from the seeds.

    Offsets are in code points with exclusive ends, and spans are sorted by start, then by kind.
    Ties between kinds resolve to the alphabetically last kind. Null or empty texts have no spans,
    and texts are never truncated. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    scanned = map_texts(docs.select("doc_id", valid_text()), _scan, _MENTIONS_SCHEMA)
    scanned = stage_with_row_ids(scanned, "mentions")
    mentions = scanned.select("row", F.inline("mentions"))
    patterns, discovered = _bootstrap(mentions, min_confidence, max_iterations)

    span = F.struct("start", "end", "kind", "confidence", "is_seed")
    discovered_spans = (
        mentions.filter(~F.col("is_seed"))
        .join(discovered, "instance")
        .groupBy("row")
        .agg(F.collect_list(span).alias("added"))
    )
    seed_spans = F.transform(
        F.filter("mentions", lambda mention: mention["is_seed"]), _seed_span
    )
    spans = F.concat(seed_spans, F.coalesce("added", F.array()))
    documents = scanned.join(discovered_spans, "row", "left").select(
        "doc_id", sort_spans(spans, [kind.name for kind in PII_KINDS]).alias("spans")
    )
    return PiiExtraction(documents, patterns)


def _scan(texts: pa.Array) -> Sequence[list]:
    mentions_by_row = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        mentions_by_row[row] = [
            mention._replace(value=xxh64_intdigest(mention.value.encode()) - (1 << 63))
            for mention in find_mentions(texts[row].as_py())
        ]
    return [mentions_by_row]


def _bootstrap(
    mentions: DataFrame, min_confidence: float, max_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns, and the `kind` and `confidence` of each discovered instance."""
    if max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance", "is_seed", "kinds"
    )
    edges = staged(edges.distinct(), "pattern-graph")
    counts = edges.groupBy("pattern").agg(F.count("*").alias("n_instances"))
    has_support = (
        _wilson_lower_bound(F.col("n_instances"), F.col("n_instances"))
        >= min_confidence
    )
    edges = staged(
        join_lookup(edges, counts.filter(has_support), ["pattern"]), "supported-graph"
    )

    candidates = edges.filter(~F.col("is_seed"))
    labelled_edges = seed_edges = edges.filter("is_seed").withColumns(
        {"kind": F.col("kinds")[0], "confidence": F.lit(1.0)}
    )
    n_discovered = 0
    for _ in range(max_iterations):
        patterns = staged(
            _trusted_patterns(labelled_edges, min_confidence), "trusted-patterns"
        )
        discovered = staged(_score_instances(candidates, patterns), "discovered")
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
        labelled_edges = seed_edges.unionByName(candidates.join(discovered, "instance"))
    return patterns, discovered


def _trusted_patterns(labelled_edges: DataFrame, min_confidence: float) -> DataFrame:
    confidence = _wilson_lower_bound(F.sum("confidence"), F.col("n_instances")).alias(
        "confidence"
    )
    scored = labelled_edges.groupBy("pattern", "kind", "n_instances").agg(confidence)
    return scored.filter(F.col("confidence") >= min_confidence)


def _score_instances(candidates: DataFrame, patterns: DataFrame) -> DataFrame:
    """Score each instance by its highest-confidence pattern.

    A mention's patterns overlap, so they cannot be combined as independent evidence.
    """
    return (
        candidates.join(patterns, "pattern")
        .filter(F.array_contains("kinds", F.col("kind")))
        .groupBy("instance")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("instance", "best.kind", "best.confidence")
    )


def _wilson_lower_bound(successes: Column, n: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = _Z_SCORE * F.sqrt(successes * (1 - successes / n) + _Z_SCORE**2 / 4)
    return (successes + _Z_SCORE**2 / 2 - margin) / (n + _Z_SCORE**2)


def _seed_span(mention: Column) -> Column:
    return F.struct(
        mention["start"].alias("start"),
        mention["end"].alias("end"),
        mention["kinds"][0].alias("kind"),
        F.lit(1.0).alias("confidence"),
        mention["is_seed"].alias("is_seed"),
    )
