"""Test individual license rules, keyword prefiltering and overlap resolution on synthetic notices."""

import re
from string import ascii_lowercase, digits

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import documents, edge_case_rows, plain_words, generate_text
from tillroll.llm import queries
from tillroll.llm.license_rules import RULES
from tillroll.llm.license_scan import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    with_licenses,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "cc by": ["cc-by"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": [
        "cc-by-nc-sa-3.0"
    ],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa-4.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License v3.0 or later": ["agpl-3.0-or-later"],
    "GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License,"
    " or\n * (at your option) any later version": ["gpl-2.0-or-later"],
    "Released under the MIT License. All rights reserved.": ["mit", "reserved"],
    "Licensed under the Apache License, Version 2.0, or the 3-clause BSD licence": [
        "apache-2.0",
        "bsd-3-clause",
    ],
    "Tous droits réservés. Alle Rechte vorbehalten.": ["reserved"],
    "Er kam mit dem Zug; die Apache-Sprache; acc by; cc bye; all rights were reserved; a driving license": [],
}


def unsuppressed_labels(text: str) -> list[str]:
    return sorted(
        {
            detection.label
            for detection in LicenseScanner().scan(text.encode())[1]
            if not detection.suppressed
        }
    )


@pytest.mark.parametrize("notice", NOTICES)
def test_most_specific_rule_takes_precedence(notice):
    assert (
        unsuppressed_labels(notice)
        == unsuppressed_labels(
            f"{generate_text(1, 50)}\n{notice}\n{generate_text(2, 50)}"
        )
        == NOTICES[notice]
    )


def test_every_rule_match_contains_a_prefilter_keyword():
    assert len(RULES) == len(set(RULES)) > 200
    for rule in RULES:
        alphabet = "".join(
            set(ascii_lowercase + digits + " " + re.sub(r"[\0-\x7f]", "", rule.pattern))
        )

        @settings(
            max_examples=8,
            deadline=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet))
        def assert_detected_with_prefilter(text):
            assert LicenseScanner([rule]).scan(text.encode())[1], rule

        assert_detected_with_prefilter()


def test_resolves_overlaps_by_priority_and_containment():
    detections = [
        Detection(0, 4, 0, "stands", 0.9),
        Detection(1, 3, 1, "inside an equal", 0.9, True),
        Detection(2, 6, 2, "only overlaps an equal", 0.9),
        Detection(5, 20, 3, "overlaps a higher", 0.5, True),
        Detection(8, 9, 4, "inside a suppressed", 0.4),
        Detection(8, 9, 5, "later rule", 0.4, True),
    ]
    assert (
        resolve_overlaps(
            [detection._replace(suppressed=False) for detection in reversed(detections)]
        )
        == detections
    )


def test_edge_case_rows_and_notice_at_end_of_long_text(spark):
    rows = [
        *edge_case_rows(),
        (200, generate_text("long", 30_000) + " ALL_rights\nreserved"),
    ]
    scanned = with_licenses(
        documents(spark, rows, "n_words", "detections", "licenses", "score")
    )
    expected = [
        (doc_id, len(plain_words(text)), [], [], 0.0) for doc_id, text in rows[:-1]
    ]
    actual = scanned.select(
        "doc_id", "n_words", "detections.start", "licenses", "score"
    )
    assert_same_rows(actual, [*expected, (200, 30_003, [30_000], ["reserved"], 0.4)])
    assert_same_rows(with_licenses(documents(spark, [])), [])


def test_query_reports_every_base_phrase_even_if_suppressed(
    spark, sample_dir, tmp_path
):
    notices = [(200 + i, f"{notice} {notice}") for i, notice in enumerate(NOTICES)]
    documents(spark, edge_case_rows()[:-5] + notices).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (sample_dir, str(tmp_path)):
        report = queries.license_report(spark, data_dir).toArrow()
        assert_same_rows(
            report.drop_columns(["labels", "score"]),
            run_sql(queries.BASE_LICENSE_PHRASES_SQL, data_dir),
        )
        for row in report.to_pylist():
            assert set(row["base_labels"].split(",")) - {""} <= set(
                row["labels"].split(",")
            )
