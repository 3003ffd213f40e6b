import re

import pytest

from aislerank.execution import configured
from aislerank.llm import queries
from aislerank.llm.license_notices import iter_notice_templates
from aislerank.llm.licenses import ScanSettings, load_default_templates, scan_licenses
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, prose
from tests.support import NO_BROADCAST_CONF, assert_rows, frame, rows, get_sample_folder

TEMPLATES_SCHEMA = "license string, text string"


def shingles(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_every_notice_at_any_offset_and_at_end_of_text(spark):
    cases = [
        (
            name,
            prefix_len,
            f"{prose(prefix_len, prefix_len)}\n{text.upper()} {prose(0, suffix_len)}",
        )
        for name, text, _ in iter_notice_templates()
        for prefix_len in range(9)
        for suffix_len in (0, 20)
    ]
    documents_df = frame(
        spark, [(n, case[2]) for n, case in enumerate(cases)], TEXT_SCHEMA
    )
    expected = [
        (n, name, 1.0, prefix_len) for n, (name, prefix_len, _) in enumerate(cases)
    ]
    assert rows(scan_licenses(documents_df, load_default_templates(spark))) == expected


LICENSE_HEADERS = [
    (
        "GPL-2.0",
        """ * This program is free software; you can redistribute it and/or modify
         * it under the terms of the GNU General Public License as published by
         * the Free Software Foundation; either version 2 of the License, or
         * (at your option) any later version.""",
    ),
    (
        "GPL-2.0",
        """This program is free software; you can redistribute it and/or modify it under the terms
        of the GNU General Public License version 2 as published by the Free Software Foundation""",
    ),
    (
        "GPL-3.0",
        """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation, either version 3 of the License, or
        # (at your option) any later version. See the GNU General Public License for details.""",
    ),
    (
        "LGPL-2.0",
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Library General Public License as published by the Free Software Foundation;
        either version 2 of the License, or (at your option) any later version.""",
    ),
    (
        "LGPL-2.1",
        """// This library is free software; you can redistribute it and/or
        // modify it under the terms of the GNU Lesser General Public
        // License as published by the Free Software Foundation; either
        // version 2.1 of the License, or (at your option) any later version.""",
    ),
    (
        "LGPL-3.0",
        """you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation, version 3.""",
    ),
    (
        "AGPL-3.0",
        """This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU Affero General Public License as published
        by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL-3.0", "# SPDX-License-Identifier: GPL-3.0-or-later"),
    ("LGPL-2.1", "/* SPDX-License-Identifier: LGPL-2.1+ */"),
    ("AGPL-3.0", "-- SPDX-License-Identifier: AGPL-3.0-only"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-SA-4.0", "<!-- SPDX-License-Identifier: CC-BY-SA-4.0 -->"),
    ("MIT", "SPDX-License-Identifier: MIT"),
]


def test_standard_headers_and_spdx_tags_match_only_their_license_and_version(spark):
    texts = [
        f"{prose(n, n)}\n{text}\n{prose(n, 40)}"
        for n, (_, text) in enumerate(LICENSE_HEADERS)
    ]
    matches_df = scan_licenses(
        frame(spark, enumerate(texts), TEXT_SCHEMA), load_default_templates(spark)
    )
    assert rows(matches_df, "doc_id", "license") == [
        (n, name) for n, (name, _) in enumerate(LICENSE_HEADERS)
    ]


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_match_requires_containment_threshold_within_one_window(spark, rows_per_band):
    words = prose(1, 32, "bb").split()
    fragments = (" ".join([*words[n : n + 8], prose(n, 200)]) for n in range(0, 30, 6))
    texts = [
        " ".join([*words[:9], "x", *words[10:20], "x", *words[21:]]),
        " ".join([*words[:5], "x", *words[6:15], "x", *words[16:25], "x", *words[26:]]),
        " ".join([*words[:16], "x x x x", *words[16:]]),
        " ".join(fragments),
    ]
    templates_df = frame(spark, [("own", " ".join(words))], TEMPLATES_SCHEMA)
    settings = ScanSettings(rows_per_band=rows_per_band)
    matches_df = scan_licenses(
        frame(spark, enumerate(texts), TEXT_SCHEMA), templates_df, settings
    )
    assert_rows(rows(matches_df), [(0, "own", 24 / 30, 0), (2, "own", 28 / 30, 0)])


@pytest.mark.parametrize("jaccard", [1 / 8, 4 / 9])
def test_band_count_is_minimal_for_false_negative_bound(jaccard):
    num_bands = ScanSettings(rows_per_band=2).band_count(jaccard)
    assert (1 - jaccard**2) ** num_bands <= 1e-4 < (1 - jaccard**2) ** (num_bands - 1)


def test_scans_in_multiple_passes_when_templates_are_too_large_to_broadcast(spark):
    templates = [(f"L{n}", prose(n, 40, "bb")) for n in range(120)]
    documents = [(n, f"{prose(n, 3)} {text}") for n, (_, text) in enumerate(templates)]
    with configured(spark, NO_BROADCAST_CONF):
        matches_df = scan_licenses(
            frame(spark, documents, TEXT_SCHEMA),
            frame(spark, templates, TEMPLATES_SCHEMA),
        )
        assert rows(matches_df) == [(n, f"L{n}", 1.0, 3) for n in range(120)]


def test_handles_edge_case_rows(spark, capsys):
    tail = " ".join(prose(2, 30_000, "bb").split()[-6:])
    templates = [
        ("a", prose(1, 9)),
        ("a", prose(1, 9)),
        ("b", tail),
        ("c", prose(3, 5, "cc")),
    ]
    templates += [("none", None), ("short", "Ka"), (None, prose(1, 9))]
    templates_df = corpora.with_conflicting_columns(
        frame(spark, templates, TEMPLATES_SCHEMA)
    )
    matches_df = scan_licenses(corpora.make_edge_case_df(spark), templates_df)
    expected = [(None, "c", 0), (-7, "a", 0), (6, "a", 0), (2**62, "b", 29_994)]
    assert rows(matches_df, "doc_id", "license", "first_word") == expected
    corpora.assert_no_python_udfs_or_cross_joins(matches_df, capsys)


def test_handles_empty_inputs(spark):
    assert (
        rows(
            scan_licenses(frame(spark, [], TEXT_SCHEMA), load_default_templates(spark))
        )
        == []
    )
    assert (
        rows(
            scan_licenses(
                corpora.make_edge_case_df(spark), frame(spark, [], TEMPLATES_SCHEMA)
            )
        )
        == []
    )


def test_matches_brute_force_on_sample_data(spark):
    templates = [
        (name, shingles(text), [*map(shingles, parts)])
        for name, text, parts in iter_notice_templates()
    ]
    expected = {
        (doc_id, name)
        for doc_id, text in corpora.read_sample_rows(
            "sf0.01", "documents", "doc_id", "text"
        )
        for doc_shingles in [shingles(text)]
        for name, template, required in templates
        if len(template & doc_shingles) >= 0.8 * len(template)
        and all(part <= doc_shingles for part in required)
    }
    matches_df = queries.find_license_matches(spark, get_sample_folder("sf0.01"))
    assert rows(matches_df, "doc_id", "license") == sorted(expected) != []
