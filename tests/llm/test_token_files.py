import io
import json
import pathlib
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from stallwatch.llm import tokenizing
from stallwatch.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from stallwatch.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    with_doc_ids,
    edge_case_rows,
    random_text,
    texts_by_id,
)

WORD_TOKENIZER = tokenizing.resolve_tokenizer_path("word_bpe_49k.json")
BYTE_TOKENIZER = tokenizing.resolve_tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [
    *" " * 8,
    *"abs1.,|'\n\t\r\x1f\x85\xa0\u1680\u2003\u2028\u3000\u0301ΣİéЖ日\U0001f33e",
]
FRAGMENTS += ["'s", "<|endoftext|>"]


@pytest.mark.parametrize(
    ("path", "prefix_space"),
    [(WORD_TOKENIZER, False), (BYTE_TOKENIZER, False), (BYTE_TOKENIZER, True)],
)
def test_cached_word_encoding_matches_full_text_encoding(
    path, prefix_space, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MOST_WORDS", 3000)
    definition = json.loads(pathlib.Path(path).read_text())
    if prefix_space:
        definition["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    encoder = tokenizing.Encoder(json.dumps(definition), 2)
    rng = random.Random(1)
    for _ in range(5):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(800)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*encoding.ids, 2]
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    rng = random.Random(2)
    rows = [*edge_case_rows(), *with_doc_ids(random_text(rng, 60) for _ in range(60))]
    path = str(tmp_path / "token ids")
    manifest = (
        write_token_files(
            make_documents(spark, rows), path, WORD_TOKENIZER, 2, file_tokens=2000
        )
        .orderBy("start")
        .collect()
    )
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    expected = {}
    all_ids = []
    for doc_id, text in texts_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected[doc_id] = {
            "start": len(all_ids),
            "n_tokens": len(ids),
            "ids": np.array(ids, "<u4").tobytes(),
        }
        all_ids += ids
    assert (
        len(manifest) > 4 and collect_by_id(read_token_files(spark, path)) == expected
    )

    requested_df = make_documents(
        spark, [(doc_id, "") for doc_id in (7, 7, -6, 59, 1000, None)]
    )
    assert collect_by_id(read_token_files(spark, path, requested_df)) == {
        doc_id: expected[doc_id] for doc_id in (7, -6, 59)
    }

    compressed = b"".join(
        next(tmp_path.rglob(entry.file)).read_bytes() for entry in manifest
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == all_ids


def test_corrupt_frame_fails_only_when_read_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = with_doc_ids(["the first text", "the second text"])
    write_token_files(
        make_documents(spark, rows), str(tmp_path), WORD_TOKENIZER, end_id=70_000
    )
    (file,) = tmp_path.rglob("*.zst")
    content = bytearray(file.read_bytes())
    file.with_name("tokens-of-a-lost-attempt.zst").write_bytes(content)
    content[12] ^= 1
    file.write_bytes(content)
    (second_doc,) = read_token_files(
        spark, str(tmp_path), make_documents(spark, rows[1:])
    ).collect()
    assert np.frombuffer(second_doc.ids, "<u4")[-1] == 70_000
    with pytest.raises(PythonException, match="is corrupt: frame 0"):
        read_token_files(spark, str(tmp_path)).collect()


def test_truncated_file_is_rejected():
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=1)
    writer.add(b"content")
    writer.finish(b"note")
    reader = FrameReader(stream, "whole")
    assert (reader.frame(0), reader.note()) == (b"content", b"note")
    for truncated in (stream.getvalue()[:-1], stream.getvalue()[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated), "part")


def test_no_documents(spark, tmp_path):
    assert write_token_files(
        make_documents(spark, []), str(tmp_path), WORD_TOKENIZER, 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
