"""Tests for license scanning against hand-computed cases. All texts are synthetic."""

import random
import re

from muster.llm.license_templates import MARKERS, NOTICES, Template
from muster.llm.licenses import find_notices, scan_licenses
from tests.llm.support import documents, with_conflicting_columns
from tests.support import rows

NO_MATCH = (0, None, None, "", "", 0.0)
CASES = {
    None: (0, *NO_MATCH),
    "": (0, *NO_MATCH),
    "?! --": (0, *NO_MATCH),
    "ALL rights\n(reserved)": (3, 1, 0, 0, "reserved", "reserved", 1.0),
    "cc cc_by by cc-BY-nc": (7, 2, 1, 4, "cc-by", "cc-by,cc-by-nc", 1.0),
    "all rights reserved; general public license": (
        6,
        2,
        0,
        3,
        *["gpl,reserved"] * 2,
        1.0,
    ),
    "general public x general public license": (6, 1, 3, 3, "gpl", "gpl", 1.0),
    "the GNU General Public License, version 3.": (
        7,
        1,
        2,
        2,
        "gpl",
        "gpl,gpl-3.0",
        1.0,
    ),
    "écc by, cc by, all rights reserved2, by cc": (8, *NO_MATCH),
    "all r\u0130ghts reserved": (3, *NO_MATCH),
    "public license": (2, *NO_MATCH),
    "Offered under the MIT License": (5, 0, None, None, "", "mit", 0.8),
    "the MIT License": (3, 0, None, None, "", "mit", 0.6),
    "Released under the Other License": (5, *NO_MATCH),
}

CC_NOTICE_TEMPLATE = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
GNU = (
    "under the terms of the GNU {}General Public License as published by\n * the Free Software "
    "Foundation; either version {} of the License, or (at your option) any later version."
)
STANDARD_NOTICES = {
    CC_NOTICE_TEMPLATE.format(""): "cc-by",
    CC_NOTICE_TEMPLATE.format("-NonCommercial"): "cc-by-nc",
    CC_NOTICE_TEMPLATE.format("-NoDerivatives"): "cc-by-nd",
    CC_NOTICE_TEMPLATE.format("-ShareAlike"): "cc-by-sa",
    CC_NOTICE_TEMPLATE.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
    CC_NOTICE_TEMPLATE.format("-Non-Commercial-Share Alike"): "cc-by-nc-sa",
    CC_NOTICE_TEMPLATE.format("-NoDerivs")
    + " "
    + CC_NOTICE_TEMPLATE.format(""): "cc-by,cc-by-nd",
    "(CC BY-NC-ND 4.0)": "cc-by,cc-by-nc-nd",
    GNU.format("", 2): "gpl,gpl-2.0",
    GNU.format("", 3): "gpl,gpl-3.0",
    GNU.format("Lesser ", 2.1): "gpl,lgpl-2.1",
    GNU.format("Affero ", 3): "agpl-3.0,gpl",
    "see the GNU Lesser General Public License": "gpl,lgpl",
    "Licensed under the Apache License 2.0": "apache-2.0",
    "Apache License\nVersion 2.0, January 2004": "apache-2.0",
    "// SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: MIT-0": "mit-0",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "/* SPDX-License-Identifier: (GPL-2.0 OR MIT) */": "gpl-2.0,mit",
    "Kaffee mit Milch": "",
}


def brute_force(text):
    """Return the labels and best score by matching every template at every word offset."""
    words = dict(enumerate(re.findall("[a-z0-9]+", text.lower())))
    matches = []
    for template in MARKERS + NOTICES:
        wording, *phrases = (
            re.findall("[a-z0-9]+", part.lower())
            for part in (
                template.wording,
                *(template.key_phrases or [template.wording]),
            )
        )
        key_offsets = set()
        for phrase in phrases:
            first = next(
                n for n in range(len(wording)) if wording[n:][: len(phrase)] == phrase
            )
            key_offsets.update(range(first, first + len(phrase)))
        for start in range(-len(wording), len(words)):
            matched = {
                n for n, word in enumerate(wording) if words.get(start + n) == word
            }
            if key_offsets <= matched and (score := len(matched) / len(wording)) >= 0.6:
                key_positions = (
                    {start + n for n in key_offsets} if template.key_phrases else set()
                )
                matches.append((template.label, score, key_positions))
    retained = [
        (label, score)
        for label, score, positions in matches
        if not positions
        or positions.difference(
            *(other for *_, other in matches if len(other) > len(positions))
        )
    ]
    return ",".join(sorted({label for label, _ in retained})), max(
        (s for _, s in retained), default=0
    )


def test_standard_notices_get_exact_labels_without_more_permissive_ones(spark):
    actual = rows(
        scan_licenses(documents(spark, list(STANDARD_NOTICES))), "doc_id", "labels"
    )
    assert (
        dict(zip(STANDARD_NOTICES, (labels for _, labels in actual)))
        == STANDARD_NOTICES
    )


def test_labels_and_scores_match_brute_force(spark):
    rng = random.Random(1)

    def perturb(template):
        words = re.findall(r"\w+", template.wording)[rng.choice([0, 0, 1, 2]) :]
        return " ".join(
            rng.choice([word] * 12 + ["the", "other", ""]) for word in words
        )

    texts = [
        " ".join(map(perturb, rng.sample(NOTICES, rng.randint(1, 4))))
        for _ in range(300)
    ]
    actual = rows(scan_licenses(documents(spark, texts)), "doc_id", "labels", "score")
    assert actual == [(n, *brute_force(text)) for n, text in enumerate(texts)]


def test_notices_in_short_texts(either):
    docs = with_conflicting_columns(
        documents(either, list(CASES)), "words", "label", "score", "n_words"
    )
    assert [row[1:] for row in rows(scan_licenses(docs))] == list(CASES.values())


def test_long_text_is_fully_scanned_and_deduplicated(spark):
    text = "x " + "all rights reserved " * 10_000
    actual = rows(scan_licenses(documents(spark, [text, text, text], [1, 1, None])))
    assert actual == [(1, 30_001, 10_000, 1, 29_998, "reserved", "reserved", 1.0)]


def test_template_matches_on_rare_words_despite_substitutions(spark):
    template = Template(
        "own", "of the a to in Quill Zephyr grant 1999", ("Zephyr grant",)
    )
    texts = [
        "so of the a by in quill zephyr grant 2031",
        "of the a to in quill zephyr loan 1999",
    ]
    notices = find_notices(
        documents(spark, [*texts, *["of the a to in"] * 5]), [template]
    )
    assert rows(notices) == [(0, "own", False, 1, 7 / 9)]


def test_scan_handles_empty_input_and_avoids_python_udfs_and_cross_joins(spark, capsys):
    assert scan_licenses(documents(spark, [])).collect() == []
    scan_licenses(documents(spark, ["cc by"])).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
