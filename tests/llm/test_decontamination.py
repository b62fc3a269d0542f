import math
import random
import re

import pyarrow as pa

from stallwatch.llm.decontamination import ContaminationRule, find_contamination
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_words,
    lower_ascii,
    with_doc_ids,
    edge_case_rows,
    random_text,
    texts_by_id,
)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def make_benchmark(spark, items):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, item)) for item in items], schema)
    )


def expected_contamination(texts, items, is_match=list.__eq__):
    windows = [
        (item_id, words[i : i + 13])
        for item_id, words in ((item_id, split_words(text)) for item_id, text in items)
        for i in range(max(len(words) - 12, bool(words)))
    ]
    expected = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        matches = [
            (item_id, start, start + len(window))
            for item_id, window in windows
            for start in range(len(words) - len(window) + 1)
            if is_match(window, words[start : start + len(window)])
        ]
        n_hit = len(
            {position for _, start, end in matches for position in range(start, end)}
        )
        expected[doc_id] = {
            "n_words": len(words),
            "n_hit": n_hit,
            "item_ids": sorted(
                {str(item_id) for item_id, *_ in matches if item_id is not None}
            ),
            "occurrences": [
                {"start": start, "end": end}
                for start, end in sorted({match[1:] for match in matches})
            ],
            "contaminated": n_hit > 0 and 20 * n_hit >= len(words),
        }
    return expected


def test_edge_case_documents_and_items_across_multiple_blocks(spark):
    rng = random.Random(11)
    passage = random_text(rng, 30)
    null_id_text = random_text(rng, 14)
    thirteen_gram, twelve_gram = (" ".join(passage.split()[4:end]) for end in (17, 16))
    items = [
        (9, passage),
        (9, passage),
        (10, thirteen_gram),
        (2, "One!"),
        (3, "É ΣΑΣ"),
        (4, None),
    ]
    items += [
        (5, "?!"),
        (None, null_id_text),
        (6, "ab " * 14),
        (7, "the seven words of a short item"),
    ]
    texts = [
        passage.upper(),
        thirteen_gram.replace(" ", " -\n"),
        twelve_gram,
        null_id_text,
        f"{passage} {passage}",
    ]
    texts += ["so THE seven words"]
    texts += [f"{thirteen_gram} {'filler ' * count}" for count in (247, 248)] + [
        "The seven words of a short item."
    ]
    rows = [*edge_case_rows(), *with_doc_ids(texts)]
    actual = collect_by_id(
        find_contamination(
            make_documents(spark, rows), make_benchmark(spark, items), block_shingles=20
        )
    )
    assert actual == expected_contamination(texts_by_id(rows), items)
    assert [actual[doc_id]["contaminated"] for doc_id in (1, 2, 6, 7, -13, -14)] == [
        True,
        False,
    ] * 2 + [False, True]


def test_lower_containment_uses_longer_prefix_and_finds_edited_passages(spark):
    def meets_containment(window, candidate):
        return sum(
            window[i : i + 2] == candidate[i : i + 2] for i in range(12)
        ) >= math.ceil(0.75 * 12)

    rng = random.Random(12)
    items = with_doc_ids(random_text(rng, 16) for _ in range(3))
    rows = with_doc_ids(
        f"{random_text(rng, i % 3)} {replace_words(rng, rng.choice(items)[1], i % 5)}"
        for i in range(40)
    )
    rule = ContaminationRule(containment=0.75, shingle_words=2)
    actual = collect_by_id(
        find_contamination(
            make_documents(spark, rows), make_benchmark(spark, items), rule
        )
    )
    assert (
        actual
        == expected_contamination(texts_by_id(rows), items, meets_containment)
        != expected_contamination(texts_by_id(rows), items)
    )


def test_empty_documents_or_benchmark(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert collect_by_id(
        find_contamination(make_documents(spark, [(1, "a")]), make_benchmark(spark, []))
    ) == expected_contamination({1: "a"}, [])
