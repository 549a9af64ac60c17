"""Licence notices in made-up documents and in the corpus."""

import re

import pytest

from sensorlake.llm.licenses import fit_license_model, license_notices

#: The wordings of licence lines in the documents table, by family.
WORDINGS = {
    "creative_commons": r"Licensed under CC BY",
    "gpl": r"licensed under the GNU General Public License",
    "apache": r"Licensed under the Apache License",
    "mit": r"Released under the MIT License",
    "all_rights_reserved": r"All rights reserved",
}


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def model(documents):
    return fit_license_model(documents)


def test_corpus_notices(documents, model):
    expected = {}
    for row in documents.collect():
        for k, line in enumerate((row.text or "").split("\n")):
            for family, wording in WORDINGS.items():
                if re.search(wording, line):
                    expected[row.doc_id, k] = family
    found = {(row.doc_id, row.paragraph): row.family for row in license_notices(documents, model).collect()}
    assert set(expected.values()) == set(WORDINGS)
    assert found == expected


def test_families_and_odd_rows(spark, model):
    # Notices and prose are made up for the test.
    notice = "This file is licensed to you under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."
    long = "the river ran past the mill and the old bridge " * 20_000
    rows = [
        (1, f"A fine day.\n{notice}\nMore prose.", "x"),
        (2, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that these conditions are met:\n\nThe end.", None),
        (3, "She had a license to drive, and the museum reserved all rights to the photograph.", None),
        (4, None, None),
        (5, "", None),
        (6, f"{long}\nAll rights reserved.", None),
        (None, "Released under the MIT License", None),
        (7, "Released under the MIT License", None),
        (7, "Released under the MIT License", None),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, family string")
    found = sorted(((row.doc_id or 0, row.paragraph, row.family) for row in license_notices(frame, model).collect()))
    assert found == [(0, 0, "mit"), (1, 1, "apache"), (2, 0, "bsd"), (6, 1, "all_rights_reserved"), (7, 0, "mit"), (7, 0, "mit")]


def test_wrapped_notices_and_licences_without_a_family(spark, model):
    # The openings of well-known notices as files carry them, between made-up prose.
    notices = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction""",
        "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
        "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
        "unknown": """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at the address below""",
    }
    prose = "The rain had stopped by noon and the children went out to play."
    rows = [(k, f"{prose}\n\n{notice}\n\n{prose}") for k, notice in enumerate(notices.values())]
    # Made-up sentences that only sound like a licence.
    rows += [(10, "The driver showed his license at the border and was free to go on."), (11, "All the seats were reserved, so the authors had no right to complain about the terms.")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {(row.doc_id, row.paragraph, row.family) for row in found} == {(k, 2, family) for k, family in enumerate(notices)}


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert license_notices(frame, fit_license_model(frame)).count() == 0
