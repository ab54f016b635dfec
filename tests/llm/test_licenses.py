"""Test license detection on wordings not seen in training. The notices and copyright holders are fictional."""

import pytest
from pyspark.sql import functions as F

from stockcast.llm import queries
from stockcast.llm.licenses import UNKNOWN, fit_license_model, scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import column

NOTICES = {
    "The source code of this site is made available under the MIT license.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining\n"
    "# a copy of this software and associated\n"
    "# documentation files, to deal in the Software without restriction, including": "MIT",
    ' * Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Copyright 2031 Example Ltd. All rights reserved. Shared under the BSD 3-Clause License.": "BSD",
    "You may copy it under the terms of the GNU Lesser General Public License, version 2.1.": "LGPL",
    "EXAMPLE IS PROVIDED UNDER THE GNU GENERAL PUBLIC LICENSE V2": "GPL",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "Photos are shared under CC BY 2.0.": "CC-BY",
    "Photos are shared under CC BY-SA 3.0.": "CC-BY-SA",
    "Photos are shared under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "© 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "Her fishing license ran out under the old rules.": UNKNOWN,
    "The helicopter, an Apache, landed near MIT.": UNKNOWN,
    "This tool is licensed under the Frobnicator Community License.": UNKNOWN,
    "Human rights are not reserved for all who can pay.": UNKNOWN,
}


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return queries.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(sample):
    return fit_license_model(sample)


def test_classifies_unseen_notices_without_false_positives(spark, model):
    licenses_by_id = column(
        scan_licenses(documents(spark, enumerate(NOTICES)), model),
        "license",
        by="doc_id",
    )
    assert {
        text: licenses_by_id[doc_id] for doc_id, text in enumerate(NOTICES)
    } == NOTICES


def test_detects_exactly_the_sample_documents_with_notices(sample, model):
    expected_df = sample.filter(
        F.lower("text").rlike("licensed under|released under|rights reserved")
    )
    actual_df = scan_licenses(sample, model).filter(F.col("license") != UNKNOWN)
    assert (
        {row.doc_id for row in actual_df.collect()}
        == {row.doc_id for row in expected_df.collect()}
        != set()
    )


def test_locates_all_notices_in_long_text_and_marks_edge_cases_unknown(spark, model):
    text = f"Released under the MIT License.\n{make_random_text(1, 30_000)}\n\n{make_random_text(2, 200)} licensed under CC BY-ND 4.0"
    rows = scan_licenses(
        with_conflicting_columns(
            documents(spark, [(99, text), *make_edge_case_rows()])
        ),
        model,
    ).collect()
    (licensed,) = [row for row in rows if row.license != UNKNOWN]
    assert licensed.licenses == ["MIT", "CC-BY-ND"] and [
        finding.paragraph for finding in licensed.findings
    ] == [0, 2]
    assert len(rows) == 1 + len(make_edge_case_rows())


def test_prediction_without_template_match_is_reported_as_unconfirmed(spark, model):
    (row,) = scan_licenses(
        documents(spark, [(1, "Licensed under Apache License version 2.0")]), model
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("Apache", False)
    ]
    assert row.license == UNKNOWN
