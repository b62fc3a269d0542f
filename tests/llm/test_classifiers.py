"""Classifier tests. All insults and low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stallwatch.llm import word_vectors
from stallwatch.llm.learning import sigmoid
from stallwatch.llm.quality import QualitySettings, fit_temperature, train_quality_model
from stallwatch.llm.toxicity import (
    ToxicitySettings,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    VOCABULARY,
    collect_by_id,
    make_documents,
    make_labels,
    with_doc_ids,
    edge_case_rows,
    random_text,
    texts_by_id,
)

INSULTS = ["grumpwit", "Snarkfeß", "blarg"]
EDGE_CASE_LABELS = [(-1, None), (None, 1), (-8, 0), (-8, 0), (123_456, 1)]


def test_toxicity_model_locates_toxic_sentences_from_document_labels(spark):
    rng, toxic_sentences = random.Random(16), {}

    def generate_text(doc_id):
        sentences = [
            " ".join(rng.choices(VOCABULARY, k=8)) + rng.choice(".!?")
            for _ in range(rng.randrange(2, 30))
        ]
        if doc_id % 5 == 0:
            toxic_sentences[doc_id] = (
                f"{rng.choice(VOCABULARY)},{rng.choice(INSULTS)} {sentences.pop()}"
            )
            sentences.insert(rng.randrange(len(sentences) + 1), toxic_sentences[doc_id])
        return rng.choice(" \n").join(sentences)

    rows = [*edge_case_rows(), *with_doc_ids(map(generate_text, range(600)))]
    docs = make_documents(spark, rows)
    labels = make_labels(
        spark,
        [
            *EDGE_CASE_LABELS,
            (-6, 0),
            *((doc_id, int(doc_id in toxic_sentences)) for doc_id in range(400)),
        ],
    )
    model = train_toxicity_model(
        docs, labels, ToxicitySettings(most_documents=380, most_words=35_000)
    )
    actual = collect_by_id(score_toxicity(docs, model))
    texts = texts_by_id(rows)
    assert actual.keys() == texts.keys() and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )
    assert {
        doc_id for doc_id, row in actual.items() if row["score"] >= 0.5
    } == toxic_sentences.keys()
    for doc_id, row in actual.items():
        flagged = [
            (offence["text"], texts[doc_id][offence["start"] : offence["end"]])
            for offence in row["offences"]
        ]
        assert flagged == (
            [(toxic_sentences[doc_id],) * 2] if doc_id in toxic_sentences else []
        )

    once, twice = collect_by_id(
        score_toxicity(
            make_documents(spark, with_doc_ids(["Blarg.", "Blarg. Blarg."])), model
        )
    ).values()
    assert 1 - twice["score"] == pytest.approx(
        (1 - once["score"]) * (1 - once["offences"][0]["score"])
    )


def test_quality_model_generalizes_and_scores_depend_only_on_text(spark):
    rng = random.Random(17)
    corruptions = [
        lambda words: " | ".join(words),
        lambda words: " ".join(f"{word}###" for word in words),
        lambda words: " ".join(word for word in words[:12] for _ in range(6)),
    ]
    texts = [random_text(rng, rng.randrange(30, 200)) for _ in range(600)]
    texts = [
        rng.choice(corruptions)(text.split()) if i % 4 == 0 else text
        for i, text in enumerate(texts)
    ]
    docs = make_documents(spark, [*edge_case_rows(), *with_doc_ids(texts)])
    labels = make_labels(
        spark,
        [*EDGE_CASE_LABELS, *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(400))],
    )
    model = train_quality_model(docs, labels, QualitySettings(most_documents=300))
    scored = model.score(docs).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    held_out = [row for row in scored if row.doc_id in range(400, 600)]
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 4 > 0) for row in held_out])
        >= 0.98
    )
    assert len({(row.text or "", round(row.score, 9)) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    accepted = model.accepted(docs, 0.3)
    assert accepted.schema == docs.schema and accepted.count() == sum(
        row.score >= 0.3 for row in scored
    )


def test_words_in_same_context_get_similar_vectors(spark):
    rng = random.Random(18)
    drinks = ["tea", "ale", "rum"]
    vehicles = ["bus", "cab"]
    texts = [
        f"we drink {rng.choice(drinks)} daily, they ride {rng.choice(vehicles)} home"
        for _ in range(60)
    ]
    vectors = word_vectors.train_word_vectors(
        make_documents(spark, with_doc_ids(texts)), seed=1
    )
    tea, ale, rum, bus, cab = vectors.pooled(pa.array(drinks + vehicles))[
        :, : word_vectors.DIMENSIONS
    ]
    assert (
        np.mean([tea @ ale, tea @ rum, ale @ rum, bus @ cab])
        > np.mean([tea @ bus, ale @ cab, rum @ bus]) + 0.25
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(19)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, (rng.random(20_000) < sigmoid(logits)).astype(int)
    ) == pytest.approx(3, rel=0.06)


def test_empty_documents_and_labels(spark):
    empty_docs = make_documents(spark, [])
    single_doc = make_documents(spark, [(1, "Some text.")])
    quality_model = train_quality_model(empty_docs, make_labels(spark, []))
    toxicity_model = train_toxicity_model(empty_docs, make_labels(spark, []))
    assert (
        quality_model.score(empty_docs).isEmpty()
        and score_toxicity(empty_docs, toxicity_model).isEmpty()
    )
    assert (
        quality_model.score(single_doc).first().score == 0.5
        and score_toxicity(single_doc, toxicity_model).first().score < 0.05
    )
