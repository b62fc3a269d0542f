import functools
import math
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from stallwatch.llm import bin_packing
from stallwatch.llm.packing import assemble_sequences, pack_documents
from stallwatch.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents,
    with_doc_ids,
    edge_case_rows,
    random_text,
    texts_by_id,
)

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")


@functools.cache
def min_bin_count(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    choices = {
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= sizes[0]
    }
    choices.add((*rooms, capacity - sizes[0]))
    return min(
        min_bin_count(sizes[1:], capacity, tuple(sorted(choice))) for choice in choices
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(3), set()
    for _ in range(1500):
        sizes = sorted(
            (
                rng.randint(rng.choice([2, 6]), rng.choice([12, 16, 30]))
                for _ in range(9)
            ),
            reverse=True,
        )
        counts = np.bincount(sizes, minlength=31)
        fixed_bins = bin_packing.fix_dominant_bins(counts, 30)
        remaining = np.repeat(np.arange(31), counts)[::-1].tolist()
        assert (
            sorted(
                [*remaining, *(size for bin_items in fixed_bins for size in bin_items)],
                reverse=True,
            )
            == sizes
        )
        assert all(sum(bin_items) <= 30 for bin_items in fixed_bins)
        assert len(fixed_bins) + min_bin_count(tuple(remaining), 30) == min_bin_count(
            tuple(sizes), 30
        )
        items_per_bin |= set(map(len, fixed_bins))
    assert items_per_bin == {1, 2, 3}


def test_dominance_reduction_uses_fewer_bins_than_best_fit_alone():
    sizes = np.array([5, 4, 3, 3, 3, 2])
    assert (
        len(bin_packing.best_fit_decreasing(np.bincount(sizes, minlength=11), 10)) == 3
    )
    assert len(set(bin_packing.pack_bins(sizes, 10)[0])) == 2


def test_packs_tightly_and_splits_only_oversized_documents(spark):
    rng, capacity = random.Random(4), 128
    rows = [
        *edge_case_rows(),
        *with_doc_ids(random_text(rng, rng.randrange(1, 50)) for _ in range(600)),
        (999, " a" * 255),
    ]
    packed = pack_documents(
        make_documents(spark, rows), TOKENIZER, 2, capacity, group_pieces=1500
    )
    pieces = packed.orderBy("doc_id", "piece").collect()

    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc_id, text in texts_by_id(rows).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
        for piece, (start, chunk) in enumerate(zip(starts, np.split(ids, starts[1:]))):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(chunk),
                    chunk.astype("<u2").tobytes(),
                )
            )
    assert [(*piece[:5], piece.ids) for piece in pieces] == expected

    sequences = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 2 * piece.offset == len(sequences.get(piece.sequence_id, b""))
        sequences[piece.sequence_id] = sequences.get(piece.sequence_id, b"") + piece.ids
    assert max(map(len, sequences.values())) == 2 * capacity
    assert len(sequences) <= 1.003 * math.ceil(
        sum(piece.length for piece in pieces) / capacity
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == sequences


def test_empty_input(spark):
    assert pack_documents(make_documents(spark, []), TOKENIZER, 2).isEmpty()
