"""Turn raw documents into packed training sequences: filter by quality, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, regardless
of their names. Null text is treated as empty, and long texts are never truncated. From deduplication onwards, rows
with a null `doc_id` are dropped, and duplicate ids resolve to the row with the lexicographically greatest text. Every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.llm import queries
from stallwatch.llm.decontamination import find_contamination
from stallwatch.llm.documents import read_table, without, corpus_scratch_scope
from stallwatch.llm.exact_dedup import DigestIndex
from stallwatch.llm.near_dedup import find_near_duplicate_groups
from stallwatch.llm.packing import pack_documents
from stallwatch.llm.tokenizing import resolve_tokenizer_path
from stallwatch.sources import scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the documents and labels in `sf_dir`."""
    return queries.quality_model(spark, sf_dir).accepted(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    index = DigestIndex(spark, scratch.new_folder(spark, "digest-index"))
    return without(docs, index.add(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% similarity of 5-word shingles and keep the smallest id in each cluster."""
    return without(docs, find_near_duplicate_groups(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in `sf_dir`."""
    return without(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ids and assign each chunk a position in a training sequence."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        queries.EOS_TOKEN_ID,
        queries.MAX_SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with corpus_scratch_scope(spark) as persist_result:
            docs = persist_result(stage(spark, docs, sf_dir), name)
    return docs
