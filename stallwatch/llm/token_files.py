"""Store a tokenized corpus in seekable Zstandard files, with one frame per document.

The files cover consecutive `doc_id` ranges. Each file is self-contained: it ends with an index of document ids and
lengths, and with the seek table. A Parquet manifest lists the files in order.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_set, shiftright

from stallwatch.llm import arrays, tokenizing
from stallwatch.llm.documents import prepare_texts, corpus_scratch_scope
from stallwatch.llm.seekable import FrameReader, FrameWriter
from stallwatch.operators.ordered import with_running_total
from stallwatch.session import get_shuffle_partitions
from stallwatch.sources import files, published

_MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Approximate number of tokens per record batch when reading.
_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 28,
    level: int = 1,
) -> DataFrame:
    """Tokenize each text, append `end_id` and publish the tokens in `doc_id` order. Return the manifest.

    Token ids are stored little-endian, as 16-bit integers if the vocabulary fits and 32-bit otherwise. The writer
    rolls over to a new file at `file_tokens`. The path must be accessible to both Spark and PyArrow.

    Each task attempt writes uniquely named files, and only files from the attempt that Spark commits are added to
    the manifest. At worst, a lost executor leaves orphaned files that are never read.

    A null or empty text is encoded as just `end_id`, and each text is one frame regardless of length. Rows with a
    null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    get_encoder = tokenizing.broadcast_encoder(spark, tokenizer_path, end_id)

    def encode_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in arrays.split_batches(batches, tokenizing.CHUNK_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"])
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )

    with corpus_scratch_scope(spark), published.publish_version(
        spark, path, end_id=end_id
    ) as draft:
        folder = _frames_uri(spark, draft)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            documents = encode_documents(batches)
            for first_doc in documents:
                yield _write_file(
                    folder, chain([first_doc], documents), file_tokens, level
                )

        sorted_docs = (
            prepare_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        file_entries = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        manifest = with_running_total(
            file_entries, [], ["first_doc_id"], col("n_tokens"), "start"
        )
        manifest.withColumn("start", col("start") - col("n_tokens")).write.parquet(
            f"{draft.folder}/manifest"
        )
    return published.read_table(spark, path, "manifest")


def read_token_files(
    spark: SparkSession, path: str, ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those whose `doc_id` is in `ids_df`. Only matching frames are decompressed.

    Columns: `doc_id`, `start` (the document's token offset in the stored corpus), `n_tokens` and `ids` (packed
    little-endian uint32). Unknown and null ids are ignored, and duplicate ids return a single row. A frame
    checksum mismatch fails the job.
    """
    version = published.require_version(spark, path, "token files")
    folder = _frames_uri(spark, version)
    manifest = spark.read.parquet(f"{version.folder}/manifest")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(
                folder, entry["file"], entry["start"], entry.get("wanted")
            )

    if ids_df is not None:
        manifest = manifest.join(_group_ids_by_file(ids_df, manifest), "first_doc_id")
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _group_ids_by_file(ids_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Group the requested ids by the file whose range contains them. Only one id per file is broadcast."""
    lower_bounds = np.sort(
        manifest.select("first_doc_id").toArrow()["first_doc_id"].to_numpy()
    )
    bounds_bc = ids_df.sparkSession.sparkContext.broadcast(
        np.append(np.iinfo(np.int64).min, lower_bounds)
    )

    @arrow_udf("bigint")
    def find_lower_bound(ids: pa.Array) -> pa.Array:
        return pa.array(
            bounds_bc.value[
                np.searchsorted(bounds_bc.value, ids.fill_null(0).to_numpy(), "right")
                - 1
            ]
        )

    ids = (
        ids_df.select(col("doc_id").cast("bigint"))
        .dropna()
        .withColumn("first_doc_id", find_lower_bound("doc_id"))
    )
    # Also group by the high bits of the id to cap the list size, however many ids are requested.
    return ids.groupBy("first_doc_id", shiftright("doc_id", 20)).agg(
        collect_set("doc_id").alias("wanted")
    )


def _frames_uri(spark: SparkSession, version: published.Version) -> str:
    """Return the fully qualified URI of the frames folder, mapping Hadoop's `s3a://` to PyArrow's `s3://`."""
    fs, path = files.locate(spark, f"{version.folder}/frames")
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _write_file(
    folder: str, documents: Iterator[tuple[int, np.ndarray]], limit: int, level: int
) -> pa.RecordBatch:
    """Write documents to one file until it reaches `limit` or the input is exhausted. Return its manifest row."""
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(path)
    file_name = f"tokens-{uuid.uuid4().hex}.zst"
    index = []
    n_tokens = 0
    with fs.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=1 << 20
    ) as stream:
        writer = FrameWriter(stream, level)
        for doc_id, token_ids in documents:
            writer.add(token_ids.tobytes())
            index += doc_id, len(token_ids)
            n_tokens += len(token_ids)
            # Count the index towards the limit: one in-memory entry is as large as many tokens on disk.
            if n_tokens + 32 * len(index) >= limit:
                break
        writer.finish(np.array(index, "<i8").tobytes())
    return pa.RecordBatch.from_pylist(
        [
            {
                "file": file_name,
                "first_doc_id": index[0],
                "n_documents": len(index) // 2,
                "n_tokens": n_tokens,
            }
        ]
    )


def _read_file(
    folder: str, file_name: str, start: int, requested_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    read_ahead = 1 << 22 if requested_ids is None else 1 << 12
    with io.BufferedReader(
        fs.open_input_file(f"{path}/{file_name}"), read_ahead
    ) as stream:
        reader = FrameReader(stream, f"{folder}/{file_name}")
        doc_ids, lengths = np.frombuffer(reader.note(), "<i8").reshape(-1, 2).T
        starts = start + arrays.lengths_to_offsets(lengths)
        selected = (
            np.arange(len(doc_ids))
            if requested_ids is None
            else np.flatnonzero(np.isin(doc_ids, requested_ids))
        )
        batch_starts = np.flatnonzero(
            arrays.changes(np.cumsum(lengths[selected]) // _BATCH_TOKENS)
        )
        for frames in np.split(selected, batch_starts)[1:]:
            content, offsets = b"".join(
                map(reader.frame, frames.tolist())
            ), arrays.lengths_to_offsets(lengths[frames])
            token_ids = np.frombuffer(
                content, f"<u{len(content) // offsets[-1]}"
            ).astype("<u4")
            columns = [
                doc_ids[frames],
                starts[frames],
                lengths[frames],
                arrays.to_binary_array(token_ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
