"""Secret scanning tests. All credentials are fake."""

import random
import re

from stallwatch.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    with_doc_ids,
    edge_case_rows,
    texts_by_id,
)

ACCESS = "AKIA" + "MADEUP0123" * 2
KEY = "madeUP/+" * 5


def expected_spans(text, max_distance):
    candidates = [
        (match.start(1), rank, match.end(1), kind)
        for rank, kind in enumerate(SECRET_PATTERNS)
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if len(match[1]) >= kind.least_length
    ]
    paragraph_breaks = [match.end() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    spans = []
    for start, _, end, kind in sorted(candidates):
        nearby_roles = {
            other_kind.role
            for other_start, _, other_end, other_kind in candidates * bool(kind.needs)
            if other_start <= end + max_distance and other_end >= start - max_distance
            if sum(offset < end for offset in paragraph_breaks)
            == sum(offset < other_end for offset in paragraph_breaks)
        }
        is_redundant = kind.needs and any(
            (start, end) == (candidate[0], candidate[2]) and not candidate[3].needs
            for candidate in candidates
        )
        if sum(nearby_roles) & kind.needs == kind.needs and not is_redundant:
            spans.append(
                {
                    "kind": kind.name,
                    "start": start,
                    "end": end,
                    "linked": kind.needs > 0,
                }
            )
    return {"spans": spans}


def test_weak_matches_are_reported_only_near_required_matches(spark):
    cases = {
        f"\U0001f33e {ACCESS} {KEY}": [("access", ACCESS), ("key40", KEY)],
        "user=ann\n\npwd: letmein": [],
        f"{KEY} at https://example.org": [],
        f"{ACCESS}\n\n{KEY}": [("access", ACCESS)],
        f"{ACCESS}{' ' * 200}{KEY}": [("access", ACCESS), ("key40", KEY)],
        f"{ACCESS}{' ' * 201}{KEY}": [("access", ACCESS)],
        "db://ann:pw1@db.example:5432/x": [
            ("url_user", "ann"),
            ("url_password", "pw1"),
            ("url", "db.example:5432"),
        ],
        "Host=db.test User=ann PassWord='letmein'": [
            ("host", "db.test"),
            ("account", "ann"),
            ("assign", "letmein"),
        ],
        f'token = "{"ab12" * 6}"': [("assign", "ab12" * 6), ("hex", "ab12" * 6)],
        f"token=token: abcdefg, {'f' * 23}, {ACCESS[:19]}, to\u212aen=abcdefg": [],
    }
    actual = collect_by_id(scan_secrets(make_documents(spark, with_doc_ids(cases))))
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (span["kind"], text[span["start"] : span["end"]])
            for span in actual[doc_id]["spans"]
        ] == expected


def test_edge_case_and_secret_dense_documents_match_python_reference(spark):
    rng = random.Random(13)
    fragments = [
        ACCESS,
        KEY,
        "secret",
        "API_KEY",
        "pwd",
        "user",
        "host",
        "x://",
        "0a" * 7,
        "é\U0001f33e",
        "word" * 5,
    ]
    fragments += [*"  ==::@'\n\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)
    ] + [f"{ACCESS} " * 3000]
    rows = [*edge_case_rows(), *with_doc_ids(texts)]
    expected = {
        doc_id: expected_spans(text, 30) for doc_id, text in texts_by_id(rows).items()
    }
    assert (
        collect_by_id(scan_secrets(make_documents(spark, rows), reach=30)) == expected
    )
    assert (
        sum(span["linked"] for row in expected.values() for span in row["spans"]) > 100
    )


def test_whole_matches_start_at_keyword_and_apply_min_length_to_value(spark):
    cases = {
        f'\U0001f33e Token = "{"ab12" * 6}"': [("assign", 2, 35), ("hex", 11, 35)],
        "password=short apikey:enough": [("assign", 15, 28)],
        "user=ann password=letmein": [("account", 5, 8), ("assign", 9, 25)],
    }
    actual = collect_by_id(
        scan_secrets(make_documents(spark, with_doc_ids(cases)), whole_matches=True)
    )
    for doc_id, expected in enumerate(cases.values()):
        assert [
            (span["kind"], span["start"], span["end"])
            for span in actual[doc_id]["spans"]
        ] == expected


def test_empty_input(spark):
    assert scan_secrets(make_documents(spark, [])).isEmpty()
