import re

import numpy as np
import pytest

from tests.compare import data_dir
from tests.llm.corpus import documents, sorted_rows, edge_case_rows, random_text
from tickloom.llm.frames import read_table
from tickloom.llm.licenses import (
    PARAGRAPH_BREAK,
    find_license_notices,
    fit_license_model,
    normalize_words,
    scan_licenses,
    template_pattern,
    word_ngrams,
)
from tickloom.llm.queries import document_licenses

# Synthetic paragraphs, none of which is a license template.
UNSEEN_NOTICES = {
    "Copyright 2031 Nobody. This project is released under the MIT license; see the file.": "MIT",
    "# Licensed under the Apache License, Version 2.0 (the 'License');\n# you may not use this file": "Apache",
    "The library is distributed under the terms of the GNU\nLesser General Public License.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License v3": "AGPL",
    "This tool is released under the GNU General Public License, version 2.": "GPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Photo licensed under CC BY 4.0": "CC-BY",
    "Text released under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "(c) 2030 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Tous droits réservés par personne.": "proprietary",
    "He studied at MIT and lost his license.": "unknown",
    "All seats are reserved, and the rights of the general public are limited.": "unknown",
    "Licensed under the Fictional Shared Source License.": "unknown",
}
NEAR_MISSES = {
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
    "License.": ["CC-BY-NC"],
    "Slides licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License": [
        "CC-BY-NC"
    ],
    "This work is licensed under the Eclipse Public License, v. 2.0": ["EPL"],
    "This work is licensed under the Netscape Public License, v. 1.1": [],
    "This code is not licensed under the MIT License.": [],
    "Our SDK is no longer released under the Apache License.": [],
    "Lizenz mit Garantie: licensed under the Apache License.": ["Apache"],
    "License: MIT": ["MIT"],
    "License: GPL-3.0": ["GPL"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache"],
    "Copyright 2030 Nobody. All rights reserved. Released under the BSD License.": [
        "BSD",
        "proprietary",
    ],
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nConvey it under the GNU GPL.": [
        "LGPL",
        "GPL",
    ],
    "Released under the ISC License.\nReleased under the BSD License.": ["ISC", "BSD"],
}


def reference_notices(model, text: str | None) -> list[tuple]:
    notices, weights = [], np.array(model.weights)
    for index, paragraph in enumerate(re.split(PARAGRAPH_BREAK, text or "")):
        words = normalize_words(paragraph)
        if matches := re.findall(template_pattern(model.templates), " ".join(words)):
            features = np.isin(model.ngrams, list(word_ngrams(words)))
            probabilities = dict(
                zip(
                    model.families,
                    1 / (1 + np.exp(-(weights @ features + model.intercepts))),
                )
            )
            matched_families = dict.fromkeys(map(model.templates.get, matches))
            notices += [
                (index, family, probabilities[family]) for family in matched_families
            ]
    return [notice for notice in notices if notice[2] >= model.min_probability]


@pytest.fixture(scope="module")
def model():
    return fit_license_model()


def test_classifies_unseen_notices(spark, model):
    results = (
        scan_licenses(documents(spark, enumerate(UNSEEN_NOTICES)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(UNSEEN_NOTICES, (row.license for row in results))) == UNSEEN_NOTICES


def test_handles_similar_names_negations_and_multiple_notices(spark, model):
    results = (
        scan_licenses(documents(spark, enumerate(NEAR_MISSES)), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        ([*families, "unknown"][0], sorted(families))
        for families in NEAR_MISSES.values()
    ]
    assert [(row.license, row.licenses) for row in results] == expected
    assert model.held_out_precision >= 0.9 and model.held_out_recall > 0.75


def test_notices_match_reference_implementation(spark, model):
    corpus_rows = read_table(spark, data_dir("sf0.001"), "documents").collect()
    rows = list(
        enumerate([*UNSEEN_NOTICES, *NEAR_MISSES, *(row.text for row in corpus_rows)])
    )
    expected = {
        (doc_id, *notice[:2]): notice[2]
        for doc_id, text in rows
        for notice in reference_notices(model, text)
    }
    actual = find_license_notices(documents(spark, rows), model).collect()
    assert {row[:3]: row.probability for row in actual} == pytest.approx(expected)


def test_job_finds_exactly_the_notices_in_the_documents(spark):
    sf_dir = data_dir("sf0.01")
    markers = {
        "MIT L": "MIT",
        "Apache L": "Apache",
        "GNU G": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    rows = (
        document_licenses(spark, sf_dir)
        .join(read_table(spark, sf_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.licenses
        == sorted(family for marker, family in markers.items() if marker in row.text)
        for row in rows
    )
    assert {row.license for row in rows} == {*markers.values(), "unknown"}


def test_finds_notices_by_paragraph_in_long_text(spark, model):
    text = f"All rights reserved.\n{random_text(200_000, 1)}\n\n{random_text(100_000, 2)} released under the MIT License"
    notices_df = find_license_notices(documents(spark, [(1, text)]), model)
    assert sorted_rows(notices_df.select("paragraph", "license")) == [
        (0, "proprietary"),
        (2, "MIT"),
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_rows(0, "All rights reserved."), (7, "other text")]
    expected = [
        (doc_id, "proprietary" if "rights" in (text or "") else "unknown")
        for doc_id, text in rows
    ]
    assert sorted_rows(
        scan_licenses(documents(spark, rows), model).select("doc_id", "license")
    ) == sorted_rows(expected)
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_supports_custom_templates(spark):
    model = fit_license_model(
        [("beer", "buy me a beer in return"), ("card", "send the author a postcard")]
    )
    assert (
        scan_licenses(
            documents(spark, [(1, "Please send the author a postcard!")]), model
        )
        .first()
        .license
        == "card"
    )
