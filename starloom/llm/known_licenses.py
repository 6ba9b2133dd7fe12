"""Licence texts and notices for the default catalogue, keyed by SPDX identifier."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# The full text of short licences, and the standard headers of long ones.
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    **{
        f"{family}-{version}.0-or-later": f"""This program is free software: you can redistribute it and/or modify it
under the terms of the GNU {variant}General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""
        for family, variant, version in (
            ("GPL", "", 2),
            ("GPL", "", 3),
            ("LGPL", "Lesser ", 3),
            ("AGPL", "Affero ", 3),
        )
    },
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Names used for each licence in notices and titles, besides its SPDX identifier.
LICENSE_ALIASES = {
    "MIT": [],
    "ISC": [],
    "0BSD": ["BSD Zero Clause"],
    "BSD-2-Clause": ["2-clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-clause BSD", "New BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    **{
        f"CC-{terms}-4.0": [
            f"Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, terms.split('-')))} 4.0 International"
        ]
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}

# Common phrases that precede the licence name in a one-line notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
)

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def known_texts() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for each licence, with and without a title, and for its notices."""
    entries = [
        (RIGHTS_RESERVED, "All rights reserved."),
        *LICENSE_TEXTS.items(),
        *_long_texts(),
    ]
    for license_id, aliases in LICENSE_ALIASES.items():
        entries.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for article, name, suffix in product(
            ("", "the ", "a "), (license_id, *aliases), ("", " License")
        ):
            entries += [
                (license_id, f"{prefix} {article}{name}{suffix}.")
                for prefix in NOTICE_PREFIXES
            ]
            if license_id in LICENSE_TEXTS and suffix:
                entries.append(
                    (
                        license_id,
                        f"{article}{name}{suffix}\n{LICENSE_TEXTS[license_id]}",
                    )
                )
                entries.append(
                    (
                        license_id,
                        f"{article}{name}{suffix} ({license_id})\n{LICENSE_TEXTS[license_id]}",
                    )
                )
    return entries


def _long_texts() -> list[tuple[str, str]]:
    """Load the bundled long licences, both in full and without any "how to apply" appendix."""
    entries = set()
    for file in (files("starloom.llm") / "license_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        entries |= {
            (file.name.removesuffix(".txt"), variant)
            for variant in (text, terms + end_marker, terms)
        }
    return sorted(entries)
