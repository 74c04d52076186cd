"""Test license detection against hand-labeled examples and an unpruned brute-force comparison."""

import itertools
import random
import re
import textwrap

import pytest

from tests.llm.made_up import (
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    records,
)
from tillstream.llm.license_templates import TEMPLATES, Template
from tillstream.llm.licenses import scan_licenses

FULL_TEXT = {template.license: template.text for template in reversed(TEMPLATES)}
FILLER = "Some made-up prose stands around the notice. It goes on for a while."


def format_as_comment(text: str) -> str:
    return textwrap.indent(text, " * ", lambda line: True)


EXAMPLES = {
    f"{FILLER}\nReleased under the MIT License.\n{FILLER}": ["MIT"],
    f"{FILLER} RELEASED UNDER THE MIT LICENCE! {FILLER}": ["MIT"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    "This work is licensed under the GNU General Public License, version 2.": [
        "GPL-2.0"
    ],
    "Copyright 2020 Made-up Ltd. All rights reserved.": [
        "LicenseRef-All-Rights-Reserved"
    ],
    f"{FILLER}\n\nCopyright (c) 2020 Nobody\n\n{FULL_TEXT['MIT']}\n\n{FILLER * 50}": [
        "MIT"
    ],
    f"/*\n{format_as_comment(FULL_TEXT['Apache-2.0'])}\n */\nint main() {{}}": [
        "Apache-2.0"
    ],
    FULL_TEXT["BSD-2-Clause"]: ["BSD-2-Clause"],
    FULL_TEXT["LGPL-3.0"].replace("\n", "\r\n"): ["LGPL-3.0"],
    "All rights reserved.\n\n"
    + FULL_TEXT["BSD-3-Clause"].replace("the copyright holder", "Us"): [
        "BSD-3-Clause",
        "LicenseRef-All-Rights-Reserved",
    ],
    "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.": [
        "Apache-2.0",
        "MIT",
    ],
    f"{FILLER}\n\n{FULL_TEXT['Zlib']}": ["Zlib"],
    format_as_comment(FULL_TEXT["Unlicense"]): ["Unlicense"],
    "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
    "# SPDX-License-Identifier: GPL-2.0-or-later\nimport made_up": ["GPL-2.0"],
    "/* SPDX-License-Identifier: LGPL-3.0-only */": ["LGPL-3.0"],
    "SPDX-License-Identifier: Made-up-2.0": [],
    "Released under the Made-up License.": [],
    "She studied at the MIT and was released under the supervision of a licensed doctor.": [],
}


def run_license_scan(spark, texts, **options) -> list[dict]:
    results = records(
        scan_licenses(make_corpus_df(spark, list(enumerate(texts))), **options)
    )
    return sorted(results, key=lambda row: row["doc_id"])


def test_detects_notices_and_full_texts_at_any_position(spark):
    detected = [
        [match["license"] for match in row["matches"]]
        for row in run_license_scan(spark, EXAMPLES)
    ]
    assert dict(zip(EXAMPLES, detected)) == EXAMPLES


def test_size_pruning_does_not_drop_matches(spark):
    def extract_bigrams(text: str) -> set:
        text = re.sub("non[- ]commercial", "noncommercial", text.lower())
        return set(itertools.pairwise(re.findall("[a-z0-9]+", text)))

    rng = random.Random(8)
    originals = [
        re.findall("[a-z0-9]+", template.text.lower()) for template in TEMPLATES
    ] * 3
    texts = [
        " ".join(apply_random_edits(rng, words, rng.randint(0, len(words) // 3)))
        for words in originals
    ]
    template_bigrams = [extract_bigrams(template.text) for template in TEMPLATES]
    for bigrams, row in zip(
        map(extract_bigrams, texts),
        run_license_scan(spark, texts, percent=75),
        strict=True,
    ):
        best_score = max(
            2 * len(bigrams & other) / (len(bigrams) + len(other))
            for other in template_bigrams
        )
        assert row["dice"] == (
            pytest.approx(best_score) if best_score >= 0.75 else None
        )


def test_accepts_custom_templates_and_breaks_ties_by_license_id(spark):
    templates = [
        Template("B", "use it as you like"),
        Template("A", "use it as you wish"),
    ]
    (row,) = run_license_scan(spark, ["Use it as you"], templates=templates)
    assert (row["license"], row["dice"]) == ("A", pytest.approx(6 / 7))


def test_edge_case_rows_have_no_license_and_plan_has_no_shuffle(spark, capsys):
    licenses_df = scan_licenses(make_corpus_df(spark, make_edge_case_rows()))
    licenses_df.explain()
    assert [(row["license"], row["matches"]) for row in records(licenses_df)] == [
        (None, [])
    ] * 16
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
    assert run_license_scan(spark, []) == []
