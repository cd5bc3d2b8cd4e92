"""Tests for the license scan against a brute-force comparison of all block-template pairs."""

import random
import re

import pytest

from pageledger.llm.license_scan import scan_licenses
from pageledger.llm.queries import license_labels
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    prose,
    table,
    write_tables,
)


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


@pytest.mark.parametrize(("percent", "width"), [(50, 1), (70, 1), (100, 1), (20, 2)])
def test_candidate_filters_do_not_drop_or_duplicate_matches(documents, percent, width):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(30)]
    weights = [1 / (n + 1) for n in range(30)]
    templates = [
        (f"t{n}", " ".join(rng.sample(vocabulary[:16], n)))
        for n in (1, 2, 3, 5, 7, 10, 10)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 70)))
        for _ in range(150)
    ]

    templates, stride = templates[width - 1 :], 11 - width

    def get_ngrams(text: str) -> list[tuple]:
        return list(zip(*(text.split()[n:] for n in range(width))))

    def find_expected_matches(text: str) -> list:
        return sorted(
            (start, label, template_id, overlap / len(get_ngrams(template)))
            for start in range(0, max(len(text.split()) - stride, 1), stride)
            for template_id, (label, template) in enumerate(templates)
            for overlap in [
                len(
                    set(get_ngrams(template))
                    & set(get_ngrams(text)[start : start + 2 * stride])
                )
            ]
            if 100 * overlap >= percent * len(get_ngrams(template))
        )

    options = {"min_containment": percent / 100, "token_words": width}
    result = scan_licenses(documents(texts), templates, **options)
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in result.collect()
    } == dict(enumerate(map(find_expected_matches, texts)))


def test_detects_names_and_notices_at_any_offset_without_python_udfs(
    spark, tmp_path, plans_of
):
    wrapped_notice = (
        "# Redistribution and use in source and binary forms, with or without\n"
        "# changes, are permitted provided that the following conditions are met:"
    )
    no_match = (0, None, None, "", "", 0)
    expected = {
        "MIT-License; apache\nLICENSE mit license": (
            3,
            0,
            4,
            "apache,mit",
            "apache,mit",
            0,
        ),
        "mit licenseé, submit license, general license public": (
            0,
            None,
            None,
            "",
            "",
            0,
        ),
        "Licensed under CC BY-NC 4.0.": (0, None, None, "", "cc-by-nc", 1),
        "Licensed under CC BY 4.0.": (0, None, None, "", "cc-by", 1),
        "All rights reserved.": (0, None, None, "", "proprietary", 1),
        f"{prose(1, 50)}\n{wrapped_notice}\n{prose(2)}": (
            0,
            None,
            None,
            "",
            "bsd",
            18 / 20,
        ),
        "We reserved a table for all of us and talked about human rights.": no_match,
        "The cook was licensed by the state, under review; cc your manager.": no_match,
        f"Licensed under CC BY. {prose(3, 300)} Licensed under CC BY-NC.": (
            *(0, None, None, ""),
            *("cc-by,cc-by-nc", 1),
        ),
        **{
            f"{prose(4, offset)} Licensed under CC BY-NC": (
                0,
                None,
                None,
                "",
                "cc-by-nc",
                1,
            )
            for offset in range(1, 90)
        },
        f"{prose(1, 30_000)} GNU Lesser General Public License": (
            *(1, 30_002, 30_002),
            *("gpl", "gpl,lgpl", 1),
        ),
        **dict.fromkeys(EDGE_CASE_TEXTS, no_match),
    }
    texts = [next(iter(expected)), *expected]
    ids = [None, None, *range(len(texts) - 2)]
    data_dir = write_tables(tmp_path, documents=table(texts, clashing=True, doc_id=ids))
    result, plans = plans_of(lambda: license_labels(spark, data_dir))
    assert values(result) == [
        (n, len(tokenize_normalized(t)), *expected[t]) for n, t in zip(ids, texts)
    ]
    assert "BroadcastHashJoin" in plans and not re.search(
        "Python|Arrow|Pandas|NestedLoop", plans
    )


def test_more_specific_notice_does_not_suppress_name_match(documents):
    result = scan_licenses(
        documents(["General Public License 3"]), [("gpl-3", "Public License 3")]
    )
    assert values(result, "labels") == [["gpl", "gpl-3"]]


def test_empty_input_returns_no_rows(documents):
    assert scan_licenses(documents([])).isEmpty()


def test_rejects_template_without_words(documents):
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(documents([]), [("blank", "...")])
