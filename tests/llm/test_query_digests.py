"""Test the digest queries against reference implementations on a small table with edge-case rows."""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stallwatch.llm import queries
from stallwatch.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    with_doc_ids,
    edge_case_rows,
    random_text,
    texts_by_id,
)

# Secret kind -> (regex whose only capture group is the secret, minimum length of that group).
SECRETS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    passage = random_text(rng, 40)
    # Fake credentials, for testing only.
    credentials = [
        f"é Token = '{'0f' * 12}'",
        f"AKIA{'MADEUP01' * 2} pwd=guess",
        "passwd: short, apikey=long.enough",
    ]
    snippets = [passage, passage, *credentials] * 6
    return [
        *edge_case_rows(),
        *with_doc_ids(
            f"{random_text(rng, rng.randrange(200))} {snippet} {random_text(rng, 9)}"
            for snippet in snippets
        ),
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    make_documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    return path


def token_ids(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    texts = texts_by_id(rows)
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_stored_token_ids(spark, folder, rows):
    expected, start = {}, 0
    for doc_id, ids in token_ids(rows, "word_bpe_49k.json").items():
        expected[doc_id] = {
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum(ids),
        }
        start += len(ids)
    assert collect_by_id(queries.stored_token_ids(spark, folder)) == expected


def test_repeated_substrings(spark, folder, rows):
    expected, seen = {}, set()
    for doc_id, text in texts_by_id(rows).items():
        content = text.encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - 99):
            substring = content[start : start + 100]
            if substring in seen:
                removed_mask[start : start + 100] = True
            seen.add(substring)
        expected[doc_id] = {
            "n_bytes": len(content),
            "n_removed": removed_mask.sum(),
            "n_spans": sum(
                is_removed for is_removed, _ in itertools.groupby(removed_mask.tolist())
            ),
            "kept_sha256": hashlib.sha256(
                np.frombuffer(content, np.uint8)[~removed_mask]
            ).hexdigest(),
        }
    assert collect_by_id(queries.repeated_substrings(spark, folder)) == expected


def test_packed_sequences(spark, folder, rows):
    expected = []
    for doc_id, ids in token_ids(rows, "byte_bpe_50k.json").items():
        boundaries = [0, *reversed(range(len(ids), 0, -1024))]
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (doc_id, piece, start, end - start, checksum(ids[start:end]))
            )
    pieces = queries.packed_sequences(spark, folder).collect()
    assert sorted(piece[:5] for piece in pieces) == expected

    sequence_lengths = collections.Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) <= 1024
        and len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 1024) + 2
    )


def test_secret_spans(spark, folder, rows):
    actual = collect_by_id(queries.secret_spans(spark, folder))
    texts = texts_by_id(rows)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        matches = sorted(
            (match.start(), rank, match.end(), kind)
            for rank, (kind, (pattern, min_length)) in enumerate(SECRETS.items())
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        )
        base_spans = [f"{kind}:{start}:{end}" for start, _, end, kind in matches]
        linked_spans = [
            f"passphrase:{match.start()}:{match.end()}"
            for match in re.finditer("guess", text)
        ]
        assert actual[doc_id] == {
            **{
                f"n_{kind}": sum(span.startswith(kind) for span in base_spans)
                for kind in SECRETS
            },
            "base_sha256": hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
            "spans": ",".join(base_spans + linked_spans),
        }


def test_balanced_shards(spark, folder, rows):
    actual = queries.balanced_shards(spark, folder).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes", None)
        for doc_id, content in contents
    ]
    assert collections.Counter(
        (*row[:4], row.grown_shard) for row in actual
    ) == collections.Counter(expected)
    rows_per_shard = collections.Counter(row.shard for row in actual)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(rows_per_shard[shard])
    ]
    assert sorted((row.shard, row.slot) for row in actual) == expected_slots
