import random
import re

import pytest

from segmill.llm import queries
from segmill.llm.corpus import table
from segmill.llm.license_notices import NOTICES, Notice
from segmill.llm.licenses import WindowSize, scan_licenses
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, uses_python_udf


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_matches(rows, notices=NOTICES) -> list[tuple]:
    """Find license matches by computing the shingle containment of every notice in every full document."""
    best_scores = {}
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for notice in notices:
            containment = len(doc_shingles & shingles(notice.text)) / len(
                shingles(notice.text)
            )
            best_scores[doc_id, notice.license] = max(
                containment, best_scores.get((doc_id, notice.license), 0)
            )
    return sorted(
        (*key, containment)
        for key, containment in best_scores.items()
        if containment >= 0.8
    )


def test_detects_every_notice_at_any_offset(spark):
    cases = [
        (notice, offset) for notice in NOTICES for offset in (0, 1, 2, 3, 5, 8, 13)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, offset)} {notice.text.upper()}\n{generate_text(-n, n % 9)}",
        )
        for n, (notice, offset) in enumerate(cases)
    ]
    result = scan_licenses(documents(spark, rows))
    assert collect_sorted_rows(result) == [
        (n, notice.license, notice.terms, 1.0, offset)
        for n, (notice, offset) in enumerate(cases)
    ]
    assert not uses_python_udf(result)


def test_edited_notices_match_down_to_containment_threshold(spark):
    rng = random.Random(2)
    # Synthetic licenses.
    notices = [
        Notice(f"L{length}", "restricted", generate_text(length, length))
        for length in (22, 47, 130)
    ]
    rows = []
    for n in range(90):
        words = notices[n % 3].text.split()
        for _ in range(rng.randint(1, len(words) // 10)):
            words[rng.randrange(len(words))] = rng.choice(("", "other", "two more"))
        rows.append(
            (
                n,
                f"{generate_text(1000 + n, n)} {' '.join(words)} {generate_text(2000 + n, 200)}",
            )
        )
    expected = brute_force_matches(rows, notices)
    assert 20 < len(expected) < 85
    assert (
        collect_sorted_rows(
            scan_licenses(documents(spark, rows), notices),
            "doc_id",
            "license",
            "containment",
        )
        == expected
    )


def test_distinguishes_license_variants(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS"."""
    mit_opening = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), """
    mit_body = """to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software. {}
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE."""
    # The company and the restriction on selling are fictional.
    endorsement_clause = """Neither the name of Zib Ltd nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    advertising_clause = """All advertising materials mentioning features or use of this software must display the following
        acknowledgement: This product includes software developed by Zib Ltd."""
    expected = {
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/": {
            "Apache-2.0"
        },
        bsd.format(""): {"BSD", "BSD-2-Clause"},
        bsd.format(f"3. {endorsement_clause}"): {"BSD", "BSD-3-Clause"},
        bsd.format(f"* {endorsement_clause}"): {"BSD", "BSD-3-Clause"},
        bsd.format(f"3. {advertising_clause} 4. {endorsement_clause}"): {
            "BSD",
            "BSD-4-Clause",
        },
        mit_opening + mit_body.format(""): {"MIT-style", "MIT"},
        mit_opening
        + mit_body.format("The Software shall be used for Good, not Evil."): {
            "MIT-style",
            "MIT",
            "JSON",
        },
        mit_opening + "to read it, but never to copy or sell it.": {"MIT-style"},
    }
    matches = scan_licenses(documents(spark, enumerate(expected))).collect()
    assert [
        {row.license for row in matches if row.doc_id == n}
        for n in range(len(expected))
    ] == list(expected.values())
    assert {
        row.doc_id
        for row in matches
        if row.terms == "permissive" and row.containment == 1
    } == set(range(7))
    assert [
        (row.doc_id, row.license) for row in matches if row.terms == "restricted"
    ] == [(6, "JSON")]


def test_uses_fewest_bands_that_meet_miss_probability():
    window = WindowSize.for_templates([(10, 10)], percent=80, miss_probability=1e-6)
    min_similarity = 8 / (window.width + 2)
    assert (
        (1 - min_similarity**2) ** window.bands
        <= 1e-6
        < (1 - min_similarity**2) ** (window.bands - 1)
    )


def test_edge_case_inputs(spark):
    notice = "All rights\nreserved"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, notice),
        (4, notice),
        (None, f"x {notice} y {notice}"),
    ]
    result = scan_licenses(
        documents(spark, [*rows, (5, f"{generate_text(1, 200_000)} {notice}")])
    )
    assert collect_sorted_rows(result, "doc_id", "first_word") == [
        (None, 1),
        (4, 0),
        (5, 200_000),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, rows), [Notice("MIT", "permissive", "MIT")])


def test_query_matches_brute_force(spark, sample_corpus):
    rows = table(spark, sample_corpus, "documents").select("doc_id", "text").collect()
    result = queries.license_matches(spark, sample_corpus)
    assert collect_sorted_rows(
        result, "doc_id", "license", "containment"
    ) == brute_force_matches(rows)
