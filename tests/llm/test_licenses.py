"""Whole, wrapped and named licenses."""

import textwrap

import pytest

from edgeweave.llm import licenses
from edgeweave.llm.license_texts import TEXTS


def names(text):
    return [n for n, *_ in licenses.find_notices(text)]


@pytest.mark.parametrize("name", TEXTS)
@pytest.mark.parametrize("margin", ["", " * ", "# "])
def test_wrapped_texts_of_every_license(name, margin):
    lines = [x for x in TEXTS[name].splitlines() if not x.startswith(("Released", "Licensed under the MIT"))]
    text = "\n\n".join(textwrap.fill(x, 70) for x in lines)
    text = "\n".join(margin + x for x in text.split("\n"))
    assert names("A plain sentence.\n\n" + text + "\n\nAnother plain sentence.") == [name]


def test_short_and_shared_notices():
    assert names("MIT License") == ["MIT"]
    assert names("# SPDX-License-Identifier: Apache-2.0\nimport os") == ["Apache-2.0"]
    assert names("SPDX-License-Identifier: GPL-2.0-or-later") == ["GPL-2.0"]
    grant = next(x for x in TEXTS["MIT"].splitlines() if "hereby" in x)
    assert names(grant) == ["MIT"] == names(textwrap.fill(grant, 60))
    shared = next(x for x in TEXTS["BSD-3-Clause"].splitlines() if x.startswith("Redistribution and"))
    assert names(shared) == ["BSD-2-Clause OR BSD-3-Clause"]
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        assert names("\n".join(TEXTS[name].splitlines()[2:])) == [name]
    for text in ("", "My driving license expired.", "The license fee is due in May.", "x " * 200_000):
        assert names(text) == []


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "MIT License"), (1, "MIT License"), (None, "MIT License"), (2, None)],
                                 "doc_id long, text string")
    assert licenses.license_notices(docs).count() == 3
    assert licenses.license_notices(docs.limit(0)).count() == 0
