"""Default notice templates for license scanning."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Standard short notices and opening sentences of common licenses, keyed by SPDX identifier.
_NOTICE_TEXTS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied.",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission"
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

# Name and version of each GNU license as written in its notices, keyed by SPDX identifier.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# Text between the license name and version in short notices, single-version headers and
# "or any later version" headers, respectively.
_GNU_VERSION_PHRASES = (
    ", version",
    " as published by the Free Software Foundation, version",
    " as published by the Free Software Foundation, either version",
)


class NoticeTemplate(NamedTuple):
    """A license notice. A match may omit part of `text` but must contain all `required` phrases."""

    license: str
    text: str
    required: tuple[str, ...] = ()


def iter_notice_templates() -> Iterator[NoticeTemplate]:
    """Yield templates for each license's standard notices and SPDX tag."""
    for spdx_id, texts in _NOTICE_TEXTS.items():
        yield from (NoticeTemplate(spdx_id, text) for text in texts)
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        for version_phrase in _GNU_VERSION_PHRASES:
            text = f"{name}{version_phrase} {version}"
            yield NoticeTemplate(
                spdx_id, text, required=(name, " ".join(text.split()[-3:]))
            )
    for spdx_id in (*_NOTICE_TEXTS, *_GNU_LICENSES):
        if not spdx_id.startswith("LicenseRef"):
            yield NoticeTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
