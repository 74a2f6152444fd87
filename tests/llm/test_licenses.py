"""Test patience alignment and license detection on synthetic documents."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from chromatally.llm import queries
from chromatally.llm.license_templates import TEMPLATES, LicenseTemplate
from chromatally.llm.licenses import patience_alignment, scan_licenses
from tests.llm.support import make_documents, random_text, load_texts

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}
MIT_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def collect_license_matches(spark, texts, **options):
    return sorted(scan_licenses(make_documents(spark, texts), **options).collect())


@given(st.text("abcdef"), st.text("abcdef"))
@settings(deadline=None, database=None)
def test_alignment_pairs_equal_words_in_order(text, template):
    alignment = patience_alignment(text, template)
    assert all(text[i] == template[j] for i, j in alignment)
    assert all(list(indices) == sorted(set(indices)) for indices in zip(*alignment))
    assert len(patience_alignment(text, text)) == len(text)


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
@settings(deadline=None, database=None)
def test_alignment_of_unique_words_matches_lcs_length(text, template):
    assert len(patience_alignment(text, template)) == lcs_length(text, template)


def test_aligns_words_unique_only_within_a_gap():
    assert patience_alignment("x of y A z of w".split(), "of A of".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
    ]


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"😀 {random_text(1)}\n{template.text}\n{random_text(2)}"
        for template in TEMPLATES
    ]
    for row, template, text in zip(
        collect_license_matches(spark, texts), TEMPLATES, texts, strict=True
    ):
        (match,) = row.matches
        assert (row.license, row.coverage) == (template.license, 1.0)
        assert text[match.start : match.end] == template.text.rstrip(".")


def test_detects_reformatted_edited_and_repeated_licenses(spark):
    words = MIT_TEXT.split()
    commented = "\n".join(
        " * " + " ".join(words[i : i + 7]).upper() for i in range(0, len(words), 7)
    )
    edited = " ".join("other" if i % 10 == 3 else word for i, word in enumerate(words))
    two_licenses = "All rights reserved. All rights reserved.\nUnder the MIT license"
    rows = collect_license_matches(
        spark,
        [
            commented,
            edited,
            f"{MIT_TEXT} {MIT_TEXT}",
            two_licenses,
            "All rights reserved. " * 20_000,
        ],
    )
    assert [row.license for row in rows] == ["MIT"] * 4 + [
        "LicenseRef-All-Rights-Reserved"
    ]
    assert (
        rows[0].coverage == rows[2].coverage == 1.0 and 0.85 < rows[1].coverage < 0.95
    )
    assert [(match.start, match.end) for match in rows[3].matches] == [
        (42, 63),
        (0, 19),
    ]


def test_ignores_scattered_shuffled_and_partial_license_text(spark):
    texts = [
        f"all {random_text(1, 9)} rights {random_text(2, 9)} reserved",
        " ".join(sorted(MIT_TEXT.split())),
        MIT_TEXT[:340],
        "Submit it under the BSD License.",
        "under the Apache License, Version 1.0",
    ]
    assert [row.matches for row in collect_license_matches(spark, texts)] == [[]] * len(
        texts
    )


def test_detects_short_notices_with_inserted_words(spark):
    notices = [
        "under the terms of the MIT License",
        "under the terms and conditions of the MIT License",
    ]
    texts = [f"It is distributed {notice}. See the file." for notice in notices]
    rows = collect_license_matches(
        spark, [*texts, "under the MIT open license, see license file"]
    )
    assert [(row.license, row.coverage) for row in rows] == [("MIT", 1.0)] * 3
    assert [
        text[row.matches[0].start : row.matches[0].end]
        for row, text in zip(rows, texts)
    ] == notices


def test_detects_full_license_text_with_any_one_word_replaced(spark):
    # Synthetic test cases: these license texts are deliberately corrupted.
    cases = [
        ("MIT", MIT_TEXT.replace("sublicense", spelling))
        for spelling in ("sub license", "sublicence")
    ]
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense"):
        words = max(
            (template.text for template in TEMPLATES if template.license == name),
            key=len,
        ).split()
        cases += [
            (name, " ".join("other" if word == target else word for word in words))
            for target in sorted(set(words))
        ]
    assert [
        row.license
        for row in collect_license_matches(spark, [text for _, text in cases])
    ] == [name for name, _ in cases]


def test_supports_custom_templates_and_min_coverage(spark):
    rows = collect_license_matches(
        spark,
        ["one two four"],
        templates=[LicenseTemplate("Own", "", "one two three four")],
        min_coverage=0.7,
    )
    assert rows[0][1:3] == ("Own", 0.75)


def test_scan_job_finds_all_notices_without_false_positives(spark, corpus_dir):
    texts = load_texts(corpus_dir)
    actual = {
        row.doc_id: {m.license for m in row.matches}
        for row in queries.license_scan(spark, corpus_dir).collect()
    }
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert actual[doc_id] >= {
            name for notice, name in NOTICES.items() if notice in text
        }
        assert actual[doc_id] <= (
            set(NOTICES.values()) if re.search("(?i)licen|reserved", text) else set()
        )


def test_scans_rows_with_null_or_duplicate_doc_ids(spark):
    docs_df = make_documents(
        spark, [(None, "under the MIT License"), (1, None), (1, None)], clashing=True
    )
    rows = (
        scan_licenses(docs_df).orderBy("doc_id").select("doc_id", "license").collect()
    )
    assert rows == [(None, "MIT"), (1, None), (1, None)]
