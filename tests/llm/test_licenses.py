"""Tests for the license scan against a brute-force comparison of every block with every template."""

from __future__ import annotations

import random
import re
import textwrap
from fractions import Fraction

import pytest

from comeback.llm.jobs import license_labels
from comeback.llm.license_templates import PHRASES, TEMPLATES, Template
from comeback.llm.licenses import scan_licenses
from tests.compare import collect_records, collect_tuples
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text


def tokenize_words(text: str) -> list[str]:
    return re.findall(
        "[a-z0-9\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )


def reference_license_scan(doc_id, text, templates, phrases) -> tuple:
    words = tokenize_words(text or "")
    phrase_matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    template_matches = [
        (block_index, template_index, float(containment))
        for block_index, line in enumerate((text or "").split("\n"))
        for template_index, template in enumerate(templates)
        for template_words in [set(tokenize_words(template.text))]
        for containment in [
            Fraction(
                len(template_words.intersection(tokenize_words(line))),
                len(template_words),
            )
        ]
        if containment >= Fraction(str(template.threshold))
    ]
    return doc_id, len(words), sorted(phrase_matches), template_matches


def assert_scan_matches_reference(spark, rows, templates, phrases) -> None:
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            [tuple(phrase_match.values()) for phrase_match in row["places"]],
            sorted(
                (match["block"], match["template"], match["containment"])
                for match in row["matches"]
            ),
        )
        for row in collect_records(
            scan_licenses(documents(spark, rows), templates, phrases)
        )
    ]
    assert sort_rows(actual) == sort_rows(
        reference_license_scan(*row, templates, phrases) for row in rows
    )


def test_candidate_filters_have_no_false_negatives_on_overlapping_templates(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(18)]

    def sample_words(max_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, range(1, 19), k=rng.randint(1, max_words))
        )

    thresholds = [0.3, 0.5, 0.7, 0.8, 1.0]
    templates = [
        Template(f"t{i % 5}", sample_words(12), rng.choice(thresholds))
        for i in range(25)
    ]
    rows = [
        (doc_id, "\n".join(sample_words(20) for _ in range(4))) for doc_id in range(60)
    ]
    assert_scan_matches_reference(
        spark, rows, templates, {"w17 w17": "twice", "w16": "once"}
    )


def test_scan_handles_edge_cases_and_notices_at_any_offset(spark, as_if_huge):
    notices = [
        "Released UNDER the\nMIT-license; cc_by_nc CC BY NC",
        "under the mit licenseé and Apache License, Version 20",
        generate_text(9, 5000) + " Apache License, Version 2.0",
    ]
    assert_scan_matches_reference(
        spark,
        [*make_edge_case_rows(), *enumerate(notices, 200), (200, notices[0])],
        TEMPLATES,
        PHRASES,
    )


def test_selects_most_specific_license_per_block(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "Licensed under CC BY 4.0.\nLicensed under CC BY-SA 4.0.": {
            "cc-by",
            "cc-by-sa",
        },
        "See the GNU Lesser General Public License, version 3. All rights reserved.": {
            "lgpl-3",
            "all-rights-reserved",
        },
        "Permission is hereby given, free of charge, to any person getting a copy of this software "
        "and associated files": {"mit"},
        "The general public has a license to read.": set(),
    }
    rows = collect_records(
        scan_licenses(documents(spark, enumerate(expected))).orderBy("doc_id")
    )
    labels = [
        {match["label"] for match in row["matches"] if match["is_specific"]}
        for row in rows
    ]
    assert labels == list(expected.values())


def get_labels_and_scores(spark, data_dir, texts) -> list[tuple]:
    documents(spark, enumerate(texts)).write.parquet(f"{data_dir}/documents.parquet")
    return [
        (row["labels"], row["score"])
        for row in collect_records(
            license_labels(spark, str(data_dir)).orderBy("doc_id")
        )
    ]


def test_labels_are_invariant_to_line_wrapping_and_offset(spark, tmp_path):
    styles = (
        (1000, {}),
        (72, {}),
        (40, {"subsequent_indent": " * "}),
        (1, {"break_long_words": False}),
    )
    cases = [
        (
            template,
            "word " * offset
            + "\n"
            + textwrap.fill(template.text, width, **style)
            + "\nmore words",
        )
        for template in TEMPLATES
        for width, style in styles
        for offset in (0, 30, 41, 42, 43, 83)
    ]
    unwrapped_labels = {}
    for (template, _), (labels, score) in zip(
        cases, get_labels_and_scores(spark, tmp_path, [text for _, text in cases])
    ):
        assert template.label in labels.split(",")
        assert (labels, score) == (unwrapped_labels.setdefault(template, labels), 1.0)


def test_matches_reworded_wrapped_notices_without_cross_line_false_positives(
    spark, tmp_path
):
    # These notices are synthetic test data.
    expected = {
        "Permission is hereby given,\nfree of charge, to any person getting\na copy of this software "
        "and associated files": "mit",
        "See the GNU General Public License as published by\nthe Free Software Foundation; either version 2": "gpl-2",
        "Licensed under CC BY 4.0.\nPictures: CC BY-\nSA 4.0.": "cc-by,cc-by-sa",
        "Text: CC BY-NC 4.0\nPictures: CC BY-SA 4.0": "cc-by-nc,cc-by-sa",
        "Ein Haus mit Garten\nSee the Apache License 2.0": "apache-2",
        "Licensed under CC BY 4.0\nsa maison": "cc-by",
        "GNU General Public License, version 2\n3 files": "gpl-2",
    }
    assert [
        labels for labels, _ in get_labels_and_scores(spark, tmp_path, expected)
    ] == list(expected.values())


def test_supports_paragraph_block_separator(spark):
    wrapped_df = documents(spark, [(1, "Intro.\n\nAll rights\nreserved.")])
    assert collect_tuples(
        scan_licenses(wrapped_df, phrases={}, block_separator=r"\n\s*\n").select(
            "matches.block"
        )
    ) == [([1],)]


def test_scan_handles_empty_input_and_avoids_python_udfs_and_cross_joins(spark, plan):
    scan_df = scan_licenses(documents(spark, []))
    assert collect_tuples(scan_df) == []
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan(scan_df))


@pytest.mark.parametrize(
    "templates", [[], [Template("blank", "--")], [Template("any", "a b", 0)]]
)
def test_rejects_empty_or_zero_threshold_templates(spark, templates):
    with pytest.raises(ValueError, match="needs templates"):
        scan_licenses(documents(spark, []), templates)
