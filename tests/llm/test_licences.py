"""Test licence detection on notices that are worded differently from the training paragraphs."""

import pytest

from castledger.llm import queries
from castledger.llm.licences import fit_licence_model, scan_licences
from tests.comparing import as_multiset
from tests.llm.corpora import TextGenerator, make_documents, edge_case_rows

# Synthetic notices and hard negatives, mapped to the expected licence family.
NOTICES = {
    "Our toolkit is open source, made available under the MIT licence.": "MIT",
    '(c) 2019 Acme. All rights reserved. Licensed under the Apache\nLicense, Version 2.0 (the "License")': "Apache",
    "You can share it under the terms of the GNU General\nPublic License, version 2 only.": "GPL",
    "This library is covered by the terms of the GNU Lesser General Public License.": "LGPL",
    "The server is offered under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo by A. Person, shared under CC BY 4.0.": "CC-BY",
    "Photo by A. Person, shared under CC BY-NC 4.0.": "CC-BY-NC",
    "Articles may be reused under a Creative Commons Attribution-ShareAlike license.": "CC-BY-SA",
    "The author has dedicated to the public domain all of these drawings.": "public-domain",
    "© 2020 ACME. ALL RIGHTS RESERVED": "proprietary",
    "He lost his driving license under the bridge.": "unknown",
    "The general public may visit MIT on Sundays.": "unknown",
    "Released under the Frobnicate Community License 7.": "unknown",
}
SAMPLE_NOTICES = {
    "General Public License": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    return fit_licence_model(
        make_documents(
            spark,
            [*edge_case_rows(), *((doc_id, generator.text()) for doc_id in range(200))],
        )
    )


def test_classifies_unseen_notices_and_marks_hard_negatives_unknown(spark, model):
    generator = TextGenerator(1)
    rows = [
        (doc_id, f"{generator.text()} {notice} {generator.text()}")
        for doc_id, notice in enumerate(NOTICES)
    ]
    results = sorted(scan_licences(make_documents(spark, rows), model).collect())
    assert dict(zip(NOTICES, [row.licence for row in results])) == NOTICES


def test_prediction_is_confirmed_only_by_template_match(spark, model):
    text = "Hello.\nMozilla, Mozilla Public, MPL, MPL 2.\n\nReleased under the MIT License.\r\nAll rights reserved."
    [row] = scan_licences(make_documents(spark, [(1, text)]), model).collect()
    findings = [
        (finding.paragraph, finding.family, finding.confirmed)
        for finding in row.findings
    ]
    assert findings == [(1, "MPL", False), (2, "MIT", True), (3, "proprietary", True)]
    assert (row.licence, row.probability) == ("MIT", row.findings[1].probability)


def test_handles_edge_case_rows(spark, model, either_size):
    long_text = (
        TextGenerator().sentence(20_000)[:-1]
        + " released under the MIT License and so on"
    )
    result_df = scan_licences(
        make_documents(
            spark,
            [
                *edge_case_rows(),
                (None, long_text),
                (1004, long_text),
                (1004, long_text),
            ],
        ),
        model,
    )
    expected = [(doc_id, "unknown", 0) for doc_id, _ in edge_case_rows()] + [
        (i, "MIT", 1) for i in (None, 1004, 1004)
    ]
    assert as_multiset(
        [(row.doc_id, row.licence, len(row.findings)) for row in result_df.collect()]
    ) == as_multiset(expected)


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        scan_licences(empty_df, fit_licence_model(empty_df, per_family=10)).collect()
        == []
    )


def test_scans_sample_corpus_without_python_udfs(spark, medium_snapshot):
    result_df = queries.document_licences(spark, medium_snapshot)
    families_by_doc = {
        row.doc_id: {finding.family for finding in row.findings if finding.confirmed}
        for row in result_df.collect()
    }
    texts = (
        queries.dataset(spark, medium_snapshot, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert families_by_doc == {
        i: {family for phrase, family in SAMPLE_NOTICES.items() if phrase in text}
        for i, text in texts
    }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
