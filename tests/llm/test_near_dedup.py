import itertools
import random

import numpy as np
import pyarrow as pa

from stallwatch.llm import minmax_hashing
from stallwatch.llm.components import connected_components
from stallwatch.llm.near_dedup import NearDuplicateRule, find_near_duplicate_groups
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_words,
    with_doc_ids,
    edge_case_rows,
    random_text,
    texts_by_id,
)


def expected_components(
    texts, shingle_size, is_candidate_pair=lambda left, right: True
):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and 100 * overlap
            >= 80 * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            and is_candidate_pair(left, right)
        ):
            low, high = sorted([roots[left], roots[right]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in roots.items()
    }


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(
        1 << 64, size=(4000, 4), dtype=np.uint64
    )
    left, right = (
        minmax_hashing.compute_signatures(list(subsets), 16, seed=0)
        for subsets in (elements[:, :3], elements[:, 1:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        left.shape[1] == 32
        and abs(estimates.mean() - 0.5) < 0.005
        and estimates.var() < 0.8 * 0.25 / 32
    )


def test_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    rng = random.Random(8)
    chain = list(
        itertools.accumulate(
            range(8),
            lambda text, _: replace_words(rng, text, 2),
            initial=random_text(rng, 120),
        )
    )
    boundary_texts = [
        "a b c d e f g",
        "A b\tc d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "two words",
        "Two  Words",
        "words two",
    ]
    rows = [
        *edge_case_rows(),
        *with_doc_ids(rng.sample(chain, len(chain)) + boundary_texts),
    ]
    actual = collect_by_id(
        find_near_duplicate_groups(
            make_documents(spark, rows), NearDuplicateRule(shingle_words=4)
        )
    )
    assert actual == expected_components(texts_by_id(rows), 4)
    assert [actual[doc_id]["kept"] for doc_id in (10, 12, 14, 15)] == [
        False,
        True,
        False,
        True,
    ]


def test_oversized_buckets_do_not_drop_matches(spark):
    """With only three bands, most matching pairs share a single bucket, so a skipped comparison would be detected."""
    rng = random.Random(9)
    rule = NearDuplicateRule(bands=3, rows_per_band=2, block_documents=8)
    template = random_text(rng, 100)
    original = random_text(rng, 150)
    texts = [f"{template} {random_text(rng, rng.randrange(8, 40))}" for _ in range(60)]
    texts += [replace_words(rng, text, 2) for text in texts[:25]]
    texts += [replace_words(rng, original, rng.randrange(1, 4)) for _ in range(70)]
    rows = with_doc_ids(rng.sample(texts, len(texts)) + texts[:1] * 70)
    shingle_sets = minmax_hashing.build_shingle_sets(
        pa.array([text for _, text in rows]), 5
    )
    band_keys = minmax_hashing.compute_band_keys(
        minmax_hashing.compute_signatures(shingle_sets, 3, rule.seed), 3, 2
    )
    expected = expected_components(
        texts_by_id(rows),
        5,
        lambda left, right: (band_keys[left] == band_keys[right]).any(),
    )
    assert (
        collect_by_id(find_near_duplicate_groups(make_documents(spark, rows), rule))
        == expected
    )
    assert 20 < sum(result["kept"] for result in expected.values()) < 120


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(10).sample(range(24), 24)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "one bigint, other bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
