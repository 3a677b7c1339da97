"""Which notices are reported, and as which license; the texts are made up for the tests."""

from __future__ import annotations

import pytest

from citelake.llm import licenses

NOTICES = [
    ("All rights reserved.", ["All-Rights-Reserved"]),
    ("It is available under CC BY 4.0", ["CC-BY-4.0"]),
    ("Released under the BSD License.", ["BSD"]),
    ("Released under the ISC License.", []),
    ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
    ("Licensed under CC BY 3.0.", []),
    ("Licensed under the Apache License, Version 1.1.", []),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.0.", ["GPL-3.0"]),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", []),
]


def test_notices_are_reported_as_their_own_license(spark):
    rows = [(i, f"A page of words.\n{notice}\nMore words follow.") for i, (notice, _) in enumerate(NOTICES)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == [names for _, names in NOTICES]


@pytest.mark.parametrize("template", licenses.TEMPLATES, ids=lambda t: t[1][:40])
def test_every_template_is_found(template):
    assert [(name, share) for name, share, *_ in licenses.find_licenses(f"Before it. {template[1]} After it.")] == [(template[0], 1.0)]
