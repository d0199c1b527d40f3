"""Quality rules with statistically calibrated cutoffs (Learn then Test; Angelopoulos et al. 2021).

Labelled texts are split in two. The smaller split is used to propose a cutoff for each rule. On the
holdout split, each stratum tests progressively tighter multiples of these cutoffs with an exact
binomial test of the rules' combined false rejection rate. Fixed-sequence testing needs no correction
within a stratum, and the significance level is divided among the strata (Bonferroni correction).
"""

import itertools
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.binomial import binomial_cdf, upper_bound
from gridframe.llm.quality_signals import SIGNALS, with_signals
from gridframe.llm.tables import stage_for_join, staged, text_hash

# Each rule thresholds a ratio from 0 to 1, defined as a SQL expression over the signals.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "stutters": "n_stutters / greatest(n_words, 1)",
}
# Documents that fail this fixed rule are always rejected and are not covered by the guarantee.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_GRID_SIZE = 1000
_SLACK_STEP = 1.05
_PROPOSAL_SPLIT_MODULUS = 4
# When proposing a cutoff, one false rejection offsets this many correctly rejected documents.
_GOOD_WEIGHT = 4


class QualityResult(NamedTuple):
    """Per-document quality results and the calibrated thresholds.

    `documents` has `doc_id`, `stratum`, the signals, `base_failed`, `failed_rules` and `kept`. A
    rule's threshold in a stratum is its entry in `cutoffs` times the stratum's `slack` in `strata`.
    `strata` also has the holdout counts `n_good` and `n_rejected`, and the exact `risk_bound`.
    """

    documents: DataFrame
    cutoffs: dict[str, float]
    strata: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
    rules: Mapping[str, str] = RULES,
) -> QualityResult:
    """Evaluate each row of `docs`, using `labels` with `doc_id` and `quality` (1 good, 0 bad).

    With confidence 1 - `alpha`, the rules' false rejection rate is at most `max_false_rejection`
    in all strata simultaneously. Strata with too few labels to establish this bound use only the
    base rule. All labels are used, but only their histograms are collected.

    Duplicate texts count once per stratum and are good if any of their labels is. Labels containing
    nulls are ignored, and null is treated as its own stratum. A ratio equal to its threshold passes.
    Null or empty texts fail the base rule, and texts are never truncated. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    stratum_col = F.col(stratum).cast("string").alias("stratum")
    texts = docs.select("doc_id", stratum_col, text_hash(), "text")
    signals = staged(
        with_signals(texts).withColumn("base_failed", F.expr(BASE_RULE)), "signals"
    )
    labelled = (
        signals.where(~F.col("base_failed"))
        .join(labels.select("doc_id", "quality").dropna().distinct(), "doc_id")
        .groupBy("stratum", "text_hash", *SIGNALS)
        .agg((F.max("quality") > 0).alias("good"))
    )
    labelled = staged(labelled, "labelled-signals")
    in_proposal_split = F.pmod("text_hash", F.lit(_PROPOSAL_SPLIT_MODULUS)) == 0
    cutoffs = _propose_cutoffs(labelled.where(in_proposal_split), rules)

    # The number of slack steps that a document needs to pass each rule, and to pass them all.
    steps_by_rule = {
        name: _slack_steps(F.expr(rules[name]), cutoff)
        for name, cutoff in cutoffs.items()
    }
    required_steps = F.array_max(F.array(F.lit(0), *steps_by_rule.values())).alias(
        "needed"
    )
    holdout = labelled.where(~in_proposal_split & F.col("good")).select(
        "stratum", required_steps
    )
    strata = _calibrate_strata(holdout, max_false_rejection, alpha)

    failures = [
        F.when(steps > F.col("steps"), F.lit(name))
        for name, steps in steps_by_rule.items()
    ]
    step_limits = strata.select(F.col("stratum").alias("certified"), "steps")
    documents = (
        signals.join(
            step_limits, F.col("stratum").eqNullSafe(F.col("certified")), "left"
        )
        .withColumn(
            "failed_rules", F.array_compact(F.array(*failures).cast("array<string>"))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("text_hash", *step_limits.columns)
    )
    slack = F.pow(F.lit(_SLACK_STEP), "steps")
    return QualityResult(
        documents, cutoffs, strata.withColumn("slack", slack).drop("steps")
    )


def _propose_cutoffs(labelled: DataFrame, rules: Mapping[str, str]) -> dict[str, float]:
    """Grid-search a cutoff for each rule with positive gain, taking the middle cutoff on ties."""
    bin_cols = [
        F.least(F.ceil(F.expr(ratio) * _GRID_SIZE), F.lit(_GRID_SIZE))
        for ratio in rules.values()
    ]
    histogram = (
        labelled.select(F.posexplode(F.array(*bin_cols)).alias("rule", "cell"), "good")
        .groupBy("rule", "cell")
        .agg(F.sum(F.when(F.col("good"), -_GOOD_WEIGHT).otherwise(1)))
    )
    weights = np.zeros((len(rules), _GRID_SIZE + 1), np.int64)
    for rule_idx, bin_idx, total in histogram.collect():
        weights[rule_idx, bin_idx] = total

    cutoffs = {}
    grid = np.arange(1, _GRID_SIZE + 1) / _GRID_SIZE
    for name, bin_weights in zip(rules, weights):
        gains = (bin_weights.sum() - bin_weights.cumsum())[1:]
        if gains.max() > 0:
            best_cutoffs = grid[gains == gains.max()]
            cutoffs[name] = float(best_cutoffs[len(best_cutoffs) // 2])
    return cutoffs


def _slack_steps(ratio: Column, cutoff: float) -> Column:
    return F.ceil(F.log(_SLACK_STEP, F.greatest(ratio / cutoff, F.lit(1.0))))


def _calibrate_strata(
    holdout: DataFrame, max_false_rejection: float, alpha: float
) -> DataFrame:
    histogram = staged(
        holdout.groupBy("stratum", "needed").count(), "holdout-histogram"
    )
    n_strata = histogram.select("stratum").distinct().count()

    def calibrate_stratum(counts: pd.DataFrame) -> pd.DataFrame:
        return _select_tightest_slack(counts, max_false_rejection, alpha / n_strata)

    strata = histogram.groupBy("stratum").applyInPandas(
        calibrate_stratum,
        "stratum string, steps long, n_good long, n_rejected long, risk_bound double",
    )
    return stage_for_join(
        strata, "certified-strata", F.coalesce(F.octet_length("stratum"), F.lit(0))
    )


def _select_tightest_slack(
    histogram: pd.DataFrame, max_risk: float, alpha: float
) -> pd.DataFrame:
    """Return a stratum's last slack before the first failed test, or no row if the loosest fails."""
    required_steps = histogram["needed"]
    counts = histogram["count"]
    n_good = int(counts.sum())
    tests = (
        (steps, int(counts[required_steps > steps].sum()))
        for steps in range(required_steps.max(), -1, -1)
    )
    passed = itertools.takewhile(
        lambda test: binomial_cdf(test[1], n_good, max_risk) <= alpha, tests
    )
    rows = [
        (
            histogram["stratum"].iloc[0],
            steps,
            n_good,
            n_rejected,
            upper_bound(n_rejected, n_good, alpha),
        )
        for steps, n_rejected in list(passed)[-1:]
    ]
    return pd.DataFrame(
        rows, columns=["stratum", "steps", "n_good", "n_rejected", "risk_bound"]
    )
