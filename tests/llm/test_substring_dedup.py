import random
import re

import numpy as np
import pyarrow as pa
import pytest

from stallwatch.llm import arrays, suffix_sorting
from stallwatch.llm.substring_dedup import remove_duplicate_substrings
from stallwatch.session import override_conf
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_words,
    with_doc_ids,
    edge_case_rows,
    random_text,
    texts_by_id,
)


def expected_substring_dedup(texts, length):
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        content = text.encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        expected[doc_id] = {
            "n_bytes": len(content),
            "spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", removed_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_removed in zip(content, removed_mask)
                if not is_removed
            ),
        }
    return expected


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0\0\0\1", b"abcdefgh"])
def test_suffixes_are_sorted_up_to_max_depth(alphabet, monkeypatch):
    monkeypatch.setattr(suffix_sorting, "_SLAB", 64)
    rng = random.Random(5)
    blocks = [bytes(rng.choices(alphabet, k=rng.randrange(1, 90))) for _ in range(6)]
    content = b"".join(rng.choices(blocks, k=60))
    suffix_array = suffix_sorting.sort_suffixes(np.frombuffer(content, np.uint8), 100)
    prefixes = [
        content[start : start + 100].ljust(100, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(content))) and prefixes == sorted(
        prefixes
    )


def test_divergence_runs_are_few_and_balanced_and_equal_substrings_share_anchor():
    rng = random.Random(5)
    common_prefix = random_text(rng, 30).encode()[:110]
    texts = [common_prefix + random_text(rng, 20).encode()[:58] for _ in range(400)]
    data, offsets = arrays.flatten_bytes(
        pa.array(texts + [text[7:] for text in texts[:50]])
    )
    runs = suffix_sorting.find_divergence_runs(
        data, offsets, 100, 32, sample=data[: offsets[100]]
    )
    anchors = {}
    for text_index, start, count, anchor, _ in zip(*runs):
        for position in range(
            offsets[text_index] + start, offsets[text_index] + start + count
        ):
            assert (
                anchors.setdefault(data[position : position + 100].tobytes(), anchor)
                == anchor
            )
    assert (
        runs.count.sum() == len(data) - 450 * 99
        and np.count_nonzero(runs.count > 1) == 450
    )
    assert np.unique(runs.anchor[runs.count > 1], return_counts=True)[1].max() < 25


def test_edge_cases_and_duplicates_at_min_length_boundary(spark):
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefghij", k=300))
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        passage[150:251],
        passage[:60],
        passage[60:120],
    ]
    texts += [
        "z" * 100,
        "y" * 101,
        f"{passage[:100]}{passage[200:]}",
        f"{passage[:100]}|{passage[200:]}",
    ]
    rows = [*edge_case_rows(), *with_doc_ids(texts)]
    assert collect_by_id(
        remove_duplicate_substrings(make_documents(spark, rows))
    ) == expected_substring_dedup(texts_by_id(rows), 100)


@pytest.mark.parametrize(("length", "bucket_bytes"), [(12, 48), (100, 3000)])
def test_splitting_hot_anchors_preserves_result(spark, length, bucket_bytes):
    rng = random.Random(7)
    line = random_text(rng, 7)
    passage = random_text(rng, 60)
    texts = [
        f"{random_text(rng, 20)} {rng.choice([line, replace_words(rng, passage, 1)])} {random_text(rng, 20)}"
        for _ in range(150)
    ]
    texts += ["".join(rng.choices("ab", weights=[30, 1], k=400)) for _ in range(20)] + [
        passage
    ] * 80
    rows = with_doc_ids(rng.sample(texts, len(texts)))
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_conf(spark, small_batch_conf):
        actual = collect_by_id(
            remove_duplicate_substrings(
                make_documents(spark, rows), length, bucket_bytes
            )
        )
    assert actual == expected_substring_dedup(texts_by_id(rows), length)


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).isEmpty()
