"""Entry points that run each corpus operator on the full `documents` table in a data directory.

They return compact reports with counts and digests instead of texts, spans and token ids. Trained
operators exclude one fifth of the documents from training and flag them as `held_out`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm import (
    decontamination,
    language_id,
    line_dedup,
    packing,
    pii,
    ppm,
    quality,
    secret_scan,
    simhash,
    text_scoring,
    tokenization,
    toxicity,
)
from gridframe.llm.tables import join_verdicts

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(fold: int) -> Column:
    """Flag rows in `fold` (of five) by CRC-32 of the `doc_id` string. Null ids are always held out."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % _FOLDS
    return F.coalesce(assigned_fold == fold, F.lit(True)).alias("held_out")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for known credential patterns and other high-entropy strings."""
    detections = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return _span_report(detections, kinds, lambda span: span["entropy"].isNull())


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: well-formed identifiers and others inferred from context."""
    detections = pii.extract_personal_data(
        read_table(spark, data_dir, "documents")
    ).documents
    return _span_report(
        detections, [kind.name for kind in pii.PII_KINDS], lambda span: span["is_seed"]
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a PPM byte model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.filter(~held_out(1))
    unigrams, train_tokens = text_scoring.train_unigrams(train_docs)
    scores = text_scoring.score_texts(
        docs, {"words": unigrams, "ppm": ppm.train_ppm(train_docs)}
    )
    return scores.select(
        "doc_id",
        held_out(1),
        F.col("words.n").alias("n_tokens"),
        "words.n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("ppm.log10_p").alias("score"),
        F.expr("-ppm.log10_p * log2(10) / ppm.n").alias("bits_per_byte"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against quality rules with a bounded false rejection rate per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    results = quality.evaluate_quality(docs, labels).documents
    return results.select("doc_id", *signal_cols, "base_failed", "kept", failed_rules)


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap `benchmark` passages, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from its nearest labelled neighbours."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out(0)))
    evidence = F.transform(
        "evidence",
        lambda match: F.format_string(
            "%d:%d:%.3f", match.doc_id, match.toxic, match.cosine
        ),
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out(0),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(evidence, ",").alias("evidence"),
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication: long lines in three or more documents are kept only in the newest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated, bitmap, _ = join_verdicts(docs, line_dedup.keep_bitmaps(docs))
    text = F.coalesce("text", F.lit(""))
    runs = bitmap["runs"]
    n_dropped = F.array_size(F.array_remove(line_dedup.decode_keep_mask(runs), True))
    return annotated.select(
        "doc_id",
        F.size(line_dedup.split_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(line_dedup.filter_text_lines(text, runs), 256).alias("kept_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes learned from the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.filter(~held_out(0)))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", held_out(0), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 1,024 tokens."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, replacing each chunk's token ids with their checksum."""
    tokenizer_file = tokenizer_file or tokenization.default_tokenizer_file()
    chunks = tokenization.tokenize_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def _span_report(
    detections: DataFrame, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    """Report counts and a digest of fixed-pattern spans, and list all spans as `kind:start:end`."""
    base_spans = F.filter("spans", is_base)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
