"""Tests for the licence scan on wording not seen in training. All notices are synthetic."""

import re

import pytest

from chalkline.llm.filters.jobs import licence_scan
from chalkline.llm.filters.licences import train_licence_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import final_plan, read_rows

HELD_OUT = {
    "We publish this library under the MIT licence, so enjoy it.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "Apache",
    "you can redistribute it under the terms of the GNU General Public License as published by": "GPL",
    "it under the terms of the GNU Lesser General Public License as published by": "LGPL",
    "THE SERVER COMES UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "1. Redistributions of source code must retain the above copyright notice, this list": "BSD",
    "Photo by a visitor, CC BY-SA 3.0, via the archive": "CC-BY-SA",
    "Figures may be shared under CC BY-NC 2.0 only": "CC-BY-NC",
    "Our data set: CC BY 4.0": "CC-BY",
    "© 2021 Example Press. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnitz Community License, Version 2.0.": "unknown",
    "He lost his fishing license in the general confusion.": "unknown",
    "Er kommt mit dem Zug, sie mit dem Rad.": "unknown",
    "The Apache helicopter landed in a public park.": "unknown",
    "Human rights are not reserved for the few.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(make_documents(spark, []))


def test_classifies_unseen_notices_without_false_positives(spark, model):
    texts = [
        f"{generate_text(seed, 30)}\n{notice}\n{generate_text(-seed, 30)}"
        for seed, notice in enumerate(HELD_OUT)
    ]
    rows_by_id = collect_by_id(model.scan(make_documents(spark, texts)))
    assert {
        notice: rows_by_id[id_].licence for id_, notice in enumerate(HELD_OUT)
    } == HELD_OUT


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    prediction = model.paragraphs(
        make_documents(spark, ["Mozilla Public Library of Mozilla"])
    ).first()
    assert (prediction.family, prediction.probability > 0.5, prediction.confirmed) == (
        "MPL",
        True,
        False,
    )
    assert model.slope > 0 and (model.slope, model.shift) != (1, 0)


def test_scan_handles_edge_cases_and_multiple_notices(spark, model):
    dual_licence_text = f"Released under the MIT License.\n{generate_text(1, 200_000)}\n{generate_text(2, 50_000)} ISC License"
    texts = [
        *EDGE_CASE_TEXTS,
        dual_licence_text,
        "BSD License",
        "BSD License",
        "GNU GPL",
    ]
    scan_df = model.scan(
        make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, None])
    )
    rows = scan_df.collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: row.families for row in rows if row.licence != "unknown"} == {
        len(EDGE_CASE_TEXTS): ["ISC", "MIT"],
        50: ["BSD"],
        None: ["GPL"],
    }
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", final_plan(scan_df)
    )
    assert model.scan(make_documents(spark, [])).collect() == []


def test_licence_scan_job_on_sample_data(spark, larger_sample):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "All rights",
    }
    rows_by_id = collect_by_id(licence_scan(spark, larger_sample))
    for doc in read_rows(larger_sample, "documents"):
        assert rows_by_id[doc["doc_id"]].families == [
            family for family, keyword in keywords.items() if keyword in doc["text"]
        ]
