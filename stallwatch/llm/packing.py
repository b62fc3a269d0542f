"""Pack documents into training sequences with little padding, splitting only those longer than a sequence."""

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stallwatch.llm import arrays, bin_packing, tokenizing
from stallwatch.llm.documents import prepare_texts
from stallwatch.sources.scratch import stage

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
_PLACEMENT_SCHEMA = "doc_id bigint, piece int, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 1024,
    group_pieces: int = 100_000,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `eos_id`. Documents longer than `capacity` are split into
    full-length pieces, with the remainder as the first piece. Columns: `doc_id`, `piece` (zero-based), `start` (token
    offset in the document), `length`, `ids_crc32` (of the ids as little-endian 32-bit integers), `sequence_id`,
    `offset` and `ids` (little-endian, 16-bit if the vocabulary fits, otherwise 32-bit). See
    `assign_pieces_to_sequences` for the algorithm.

    Null or empty text encodes to just `eos_id`. Rows with a null id are dropped, and duplicate ids resolve to the
    maximum text. Other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    get_encoder = tokenizing.broadcast_encoder(
        docs.sparkSession, tokenizer_path, eos_id
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, tokenizing.CHUNK_BYTES):
            yield _split_into_pieces(
                batch["doc_id"].to_numpy(),
                *get_encoder().encode(batch["text"]),
                capacity,
            )

    pieces = stage(
        prepare_texts(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA), "pieces"
    )
    packed = pieces.join(
        assign_pieces_to_sequences(pieces, capacity, group_pieces), ["doc_id", "piece"]
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, group_pieces: int
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each (`doc_id`, `piece`), based only on `length`.

    Pieces are hash-partitioned into groups of about `group_pieces`, so each group follows the corpus's length
    distribution even when it is skewed. Within a group, sequences that provably belong to an optimal packing are
    fixed first, and best-fit bin packing assigns the rest. Pieces of equal length are processed in id order.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = bin_packing.pack_bins(group["length"].to_numpy(), capacity)
        columns = [
            group["doc_id"],
            group["piece"],
            (group["group"][0].as_py() << 32) + bins,
            offsets,
        ]
        return pa.table(columns, ["doc_id", "piece", "sequence_id", "offset"])

    num_groups = max(1, math.ceil(pieces.count() / group_pieces))
    keyed = pieces.select(
        "doc_id",
        "piece",
        "length",
        pmod(xxhash64("doc_id", "piece"), num_groups).alias("group"),
    )
    return keyed.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _split_into_pieces(
    doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    token_counts = np.diff(offsets)
    piece_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    bounds = np.append(offsets[doc_idx] + starts, len(token_ids))
    checksums = [
        zlib.crc32(tokens) for tokens in np.split(token_ids.astype("<u4"), bounds[1:-1])
    ]
    columns = [
        doc_ids[doc_idx],
        piece_idx.astype(np.int32),
        starts,
        ends - starts,
        checksums,
        arrays.to_binary_array(token_ids, bounds),
    ]
    return pa.record_batch(
        columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    )
