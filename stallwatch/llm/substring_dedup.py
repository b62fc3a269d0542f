"""Deduplicate long byte substrings (Lee et al., 2022) with a partitioned suffix array, keeping first occurrences.

A corpus-wide suffix array does not fit on one machine, but only equal substrings need to be co-located. Suffixes are
therefore partitioned by the anchor (minimizer) of their leading substring, and adjacent suffixes with the same anchor
are shuffled together as one text segment:

1. Shuffle anchors without their text. An anchor that occurs once has no duplicates, so its text is never sent.
2. Extract the remaining segments. Identical segments are combined map-side, so duplicates cannot overload a task.
3. Split skewed anchors, which still have too many distinct segments, at the positions where the segments diverge.
4. Sort the suffixes of each task's segments by bucket-pointer refinement, and emit the first occurrences.
5. Remove every substring from step 2 that is not a first occurrence.

Hashes are used only for partitioning. Equality is determined by comparing bytes.
"""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stallwatch.llm import arrays, suffix_sorting
from stallwatch.llm.documents import prepare_texts, corpus_scratch_scope
from stallwatch.llm.suffix_sorting import Runs
from stallwatch.operators.skew import lookup_join
from stallwatch.session import override_conf
from stallwatch.sources.scratch import stage

Batches = Iterable[pa.RecordBatch]

_SEGMENT_SCHEMA = (
    "anchor bigint, periodic boolean, text binary, doc_id bigint, start bigint"
)
_CORPUS_ORDER = [("doc_id", "ascending"), ("start", "ascending")]
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
# There is one run per few dozen bytes, so its start, count and these two flags are bit-packed for the shuffle.
_PERIODIC, _SHARED = 1, 2
_START_SHIFT, _COUNT_SHIFT = 32, 8
# Anchor length as a percentage of substring length. Keeps chance matches rare while still producing long runs.
_ANCHOR_PERCENT = 32
# Skewed anchors are split using a sample one eighth the size of a bucket, with a fan-out of a few dozen per round.
_SAMPLE_DIVISOR, _MOST_DIVISIONS = 8, 6
# Adjacent segments overlap, and zstd compresses that redundancy far better than the default codec.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, max_bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id and then by offset. Substrings may overlap, never cross documents, and are
    matched against the original input. For each `doc_id`, returns its UTF-8 size (`n_bytes`), the maximal removed
    `spans` with `start` and exclusive `end`, and the `kept` bytes, which may begin or end mid-character.
    `max_bucket_bytes` limits how much text one anchor sends to a task; it does not affect the result.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Texts are scanned in full regardless
    of length. Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text. Other
    columns are ignored. Empty input returns no rows.
    """
    if length < suffix_sorting.QGRAM_BYTES:
        raise ValueError(
            f"repeats must be at least {suffix_sorting.QGRAM_BYTES} bytes long"
        )
    texts = prepare_texts(docs).withColumn("text", col("text").cast("binary"))
    anchor_length = max(suffix_sorting.QGRAM_BYTES, length * _ANCHOR_PERCENT // 100)
    with corpus_scratch_scope(docs.sparkSession) as persist_result, override_conf(
        docs.sparkSession, _COMPRESSION_CONF
    ):
        candidate_runs = stage(
            _find_candidate_runs(texts, length, anchor_length), "shared-runs"
        )
        segments = texts.join(candidate_runs, "doc_id").mapInArrow(
            functools.partial(_extract_segments, length=length), _SEGMENT_SCHEMA
        )
        # Staging the segments releases the texts' shuffle data before the segments are shuffled.
        buckets = _split_skewed_buckets(
            stage(segments, "cuttings"), length, anchor_length, max_bucket_bytes
        )
        first_runs = (
            buckets.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                functools.partial(_find_first_occurrence_runs, length=length),
                "doc_id bigint, run bigint",
            )
        )
        first_runs_by_doc = first_runs.groupBy("doc_id").agg(
            collect_list("run").alias("firsts")
        )
        runs = candidate_runs.join(first_runs_by_doc, "doc_id", "left")
        runs = persist_result(
            runs.select(
                "doc_id", concat("runs.run", coalesce("firsts", array())).alias("runs")
            ),
            "runs",
        )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    return texts.join(runs, "doc_id", "left").mapInArrow(
        functools.partial(_remove_duplicate_spans, length=length), schema
    )


def _pack_runs(
    start: np.ndarray, count: np.ndarray, flags: np.ndarray | int = 0
) -> np.ndarray:
    return start << _START_SHIFT | count.astype(np.int64) << _COUNT_SHIFT | flags


def _unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs >> _START_SHIFT, (runs & (1 << _START_SHIFT) - 1) >> _COUNT_SHIFT


def _find_candidate_runs(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return each document's `runs` whose anchor occurs more than once in the corpus, omitting documents with none."""

    def emit_anchor_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, 1 << 25):
            runs = suffix_sorting.find_anchor_runs(
                *arrays.flatten_bytes(batch["text"]), length, anchor_length
            )
            _, first_indices, group_ids, group_sizes = np.unique(
                runs.anchor, return_index=True, return_inverse=True, return_counts=True
            )
            flags = (
                runs.periodic * _PERIODIC
                | (runs.periodic | (group_sizes[group_ids] > 1)) * _SHARED
            )
            # In-batch repeats are already flagged: salt them to avoid skew, leaving one to match other batches.
            salt = np.arange(1, len(group_ids) + 1, dtype=np.int32)
            salt[first_indices] = 0
            columns = [
                runs.anchor,
                salt,
                batch["doc_id"].take(runs.text),
                _pack_runs(runs.start, runs.count, flags),
            ]
            yield pa.record_batch(columns, ["anchor", "salt", "doc_id", "run"])

    # Sort for determinism, so a retried task produces the same batches and therefore the same salts.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    runs = sorted_texts.mapInArrow(
        emit_anchor_runs, "anchor bigint, salt int, doc_id bigint, run bigint"
    )
    with_counts = runs.withColumn(
        "meetings", F.count("*").over(Window.partitionBy("anchor", "salt"))
    )
    candidates = with_counts.filter(f"meetings > 1 OR run & {_SHARED} > 0")
    return (
        candidates.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("anchor", "run")).alias("runs"))
    )


def _extract_segments(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        anchors, packed_runs = (
            column.to_numpy() for column in batch["runs"].flatten().flatten()
        )
        text_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["runs"])
        )
        yield _build_segment_batch(
            batch,
            Runs(
                text_indices,
                *_unpack_runs(packed_runs),
                anchors,
                packed_runs & _PERIODIC > 0,
            ),
            length,
            origins=0,
        )


def _build_segment_batch(
    batch: pa.RecordBatch, runs: Runs, length: int, origins: np.ndarray | int
) -> pa.RecordBatch:
    """Build a batch with one text segment per run. `origins` are the source texts' offsets in their documents."""
    data, offsets = arrays.flatten_bytes(batch["text"])
    content = data.tobytes()
    starts = offsets[runs.text] + runs.start
    texts = [
        content[start:end]
        for start, end in zip(
            starts.tolist(), (starts + runs.count + length - 1).tolist()
        )
    ]
    columns = [
        runs.anchor,
        runs.periodic,
        pa.array(texts, pa.binary()),
        batch["doc_id"].take(runs.text),
    ]
    return pa.record_batch(
        [*columns, origins + runs.start],
        ["anchor", "periodic", "text", "doc_id", "start"],
    )


def _split_skewed_buckets(
    segments: DataFrame, length: int, anchor_length: int, max_bucket_bytes: int
) -> DataFrame:
    """Return the first occurrence of each segment, with skewed anchors replaced by more selective ones.

    A skewed anchor's segments are hashed into groups. One sample is replicated to all of them so they choose anchors
    consistently. The last round has no sample, so each substring is its own anchor and its duplicates collapse to one.
    """

    def deduplicate_segments(df: DataFrame) -> DataFrame:
        distinct = df.groupBy("anchor", "periodic", "text").agg(
            F.min(struct("doc_id", "start")).alias("place")
        )
        return stage(
            distinct.select("*", "place.*", F.length("text").alias("size")).drop(
                "place"
            ),
            "segments",
        )

    def split_group(group: pa.Table) -> pa.Table:
        # The sample is hashed as one concatenated buffer, so its order must be the same in every group.
        group = group.sort_by(_CORPUS_ORDER)
        sample = arrays.flatten_bytes(
            group.filter(pc.field("sampled"))["text"].combine_chunks()
        )[0]
        members = group.filter(~pc.field("sampled"))
        members = pa.record_batch(
            {
                name: members[name].combine_chunks()
                for name in ("text", "doc_id", "start")
            }
        )
        runs = suffix_sorting.find_divergence_runs(
            *arrays.flatten_bytes(members["text"]), length, anchor_length, sample
        )
        subsegments = _build_segment_batch(
            members, runs, length, members["start"].to_numpy()[runs.text]
        )
        return pa.table(
            subsegments.take(
                pc.index_in(subsegments["text"].unique(), subsegments["text"])
            )
        )

    unskewed_dfs = []
    segments = deduplicate_segments(segments)
    for split_round in range(1, _MOST_DIVISIONS + 1):
        bucket_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("load"))
        skewed_anchors = stage(
            bucket_sizes.filter(col("load") > max_bucket_bytes), "crowded"
        )
        if skewed_anchors.count() == 0:
            break
        joined = lookup_join(segments, skewed_anchors, ["anchor"], "left")
        unskewed_dfs.append(joined.filter("load IS NULL").drop("load"))
        skewed_segments = joined.filter("load IS NOT NULL").withColumn(
            "groups", ceil(col("load") / max_bucket_bytes)
        )
        hash_bucket = pmod(xxhash64("text"), col("groups") * _SAMPLE_DIVISOR)
        sample = skewed_segments.filter(
            (hash_bucket == 0) & lit(split_round < _MOST_DIVISIONS)
        )
        sample = sample.selectExpr(
            "*", "explode(sequence(0, groups - 1)) AS group", "true AS sampled"
        )
        salted = skewed_segments.withColumns(
            {"group": hash_bucket % col("groups"), "sampled": lit(False)}
        ).unionByName(sample)
        segments = deduplicate_segments(
            salted.groupBy("anchor", "group").applyInArrow(split_group, _SEGMENT_SCHEMA)
        )
    return functools.reduce(DataFrame.unionByName, unskewed_dfs, segments)


def _find_first_occurrence_runs(
    batches: Batches, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of substrings that are first occurrences. Input segments must be sorted by anchor."""
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        is_bucket_start = arrays.changes(batch["anchor"].to_numpy())
        is_unique = (
            is_bucket_start
            & np.append(is_bucket_start[1:], True)
            & ~batch["periodic"].to_numpy(zero_copy_only=False)
        )
        unique_segments = batch.filter(is_unique)
        runs = _pack_runs(
            unique_segments["start"].to_numpy(),
            unique_segments["size"].to_numpy() - length + 1,
        )
        yield pa.record_batch([unique_segments["doc_id"], runs], ["doc_id", "run"])

        for candidates in arrays.rebatch_by_key(
            arrays.split_batches([batch.filter(~is_unique)], arrays.CHUNK_BYTES // 8),
            "anchor",
        ):
            candidates = candidates.sort_by(_CORPUS_ORDER)
            data, offsets = arrays.flatten_bytes(candidates["text"])
            is_first = suffix_sorting.mark_first_occurrences(data, offsets, length)
            starts, ends = (
                np.flatnonzero(np.diff(is_first, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            segment_indices = np.searchsorted(offsets, starts, "right") - 1
            runs = _pack_runs(
                candidates["start"].to_numpy()[segment_indices]
                + starts
                - offsets[segment_indices],
                ends - starts,
            )
            yield pa.record_batch(
                [candidates["doc_id"].take(segment_indices), runs], ["doc_id", "run"]
            )


def _find_duplicate_spans(runs: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Return the byte spans covered by substrings in a candidate run but not in a first-occurrence run.

    First-occurrence runs lie within candidate runs, so the sorted endpoints of all runs pair up into their difference.
    """
    starts, counts = _unpack_runs(runs)
    diff_starts, diff_ends = (
        np.sort(np.concatenate([starts, starts + counts])).reshape(-1, 2).T
    )
    starts = diff_starts[diff_starts < diff_ends]
    ends = diff_ends[diff_starts < diff_ends] + length - 1
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(zip([*starts[:1], *starts[gaps + 1]], [*ends[gaps], *ends[-1:]]))


def _remove_duplicate_spans(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        spans = [
            (
                _find_duplicate_spans(runs.values.to_numpy(), length)
                if runs.is_valid
                else []
            )
            for runs in batch["runs"]
        ]
        deduped_texts = []
        for text, doc_spans in zip(batch["text"].to_pylist(), spans):
            boundaries = [
                0,
                *(offset for span in doc_spans for offset in span),
                len(text),
            ]
            deduped_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        sizes = pc.binary_length(batch["text"]).cast(pa.int64())
        columns = [
            batch["doc_id"],
            sizes,
            pa.array(spans, pa.list_(_SPAN)),
            pa.array(deduped_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
