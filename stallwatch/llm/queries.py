"""Queries that run each corpus operator with its production settings, given a session and a data directory.

The directory must contain a `documents` table; some queries also need `labels` or `benchmark`. Large outputs such as
texts and token ids are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from stallwatch.llm.decontamination import find_contamination
from stallwatch.llm.documents import read_table, sanitized_text
from stallwatch.llm.exact_dedup import DigestIndex
from stallwatch.llm.learning import is_held_out, training_labels
from stallwatch.llm.near_dedup import NearDuplicateRule, find_near_duplicate_groups
from stallwatch.llm.packing import pack_documents
from stallwatch.llm.quality import QualityModel, train_quality_model
from stallwatch.llm.secret_scan import STRONG_PATTERNS, scan_secrets
from stallwatch.llm.sharding import shard_documents
from stallwatch.llm.substring_dedup import remove_duplicate_substrings
from stallwatch.llm.token_files import read_token_files, write_token_files
from stallwatch.llm.tokenizing import resolve_tokenizer_path
from stallwatch.llm.toxicity import train_toxicity_model, score_toxicity
from stallwatch.sources import scratch

EOS_TOKEN_ID = 2
FILE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
MAX_SEQUENCE_TOKENS = 1024
TOXICITY_THRESHOLD, QUALITY_THRESHOLD = 0.5, 0.3
NUM_SHARDS = 8


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentence spans. Held-out labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    spans = transform(
        "offences", lambda sentence: concat_ws(":", sentence.start, sentence.end)
    )
    toxic_spans = array_join(spans, ",").alias("offences")
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), toxic_spans
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files, then read them back and summarise each document."""
    path = scratch.new_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(FILE_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with the benchmark, plus a count and digest of matched items."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("bigint").alias("n_items")
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return matches.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Held-out labels are excluded from training."""
    scored = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a new digest index in two batches, and return the retained document id for each."""
    index = DigestIndex(spark, scratch.new_folder(spark, "digest-index"))
    results = index.add(read_table(spark, data_dir, "documents"), instalments=2)
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return per-document removal statistics."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, at 80% similarity of 4-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NearDuplicateRule(shingle_words=4)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token training sequences, and return each piece's sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        EOS_TOKEN_ID,
        MAX_SEQUENCE_TOKENS,
    ).drop("ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, counts per strong pattern, and a digest of unlinked spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(count_spans(pattern.name) for pattern in STRONG_PATTERNS),
        sha2(format_spans(F.filter("spans", lambda span: ~span.linked)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across eight shards balanced by byte size."""
    return shard_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(sanitized_text()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the documents in `data_dir`, excluding held-out labels."""
    labels = training_labels(read_table(spark, data_dir, "labels"), "quality")
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", is_held_out().alias("held_out"), "score", predicted]
