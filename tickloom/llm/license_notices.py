"""Default license templates for ``scan_licenses``.

Each template maps to an SPDX identifier. Braces mark required phrases, which distinguish a license
from related licenses and other versions and must match in full.
"""

from __future__ import annotations

import re
from importlib import resources

# Titles and versions of the GNU software licenses, followed by their common notice formats.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_GNU_NOTICE_TEMPLATES = (
    "licensed under the {%s, version %s}",
    "under the terms of the {%s version %s} as published by the Free Software Foundation",
    "under the terms of the {%s} as published by the Free Software {Foundation; version %s}",
    "under the terms of the {%s} as published by the Free Software Foundation; {either version %s}",
)

# Standard notices and other common license declarations.
NOTICES = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to {endorse or promote products} derived "
        "from this software without specific prior written permission",
    ),
    ("CC-BY-4.0", "Licensed under {CC BY 4.0}"),
    ("CC-BY-4.0", "Creative {Commons Attribution 4.0} International License"),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}"),
    (
        "CC-BY-NC-4.0",
        "Creative {Commons Attribution-NonCommercial 4.0} International License",
    ),
    ("CC-BY-ND-4.0", "Licensed under {CC BY-ND 4.0}"),
    (
        "CC-BY-ND-4.0",
        "Creative {Commons Attribution-NoDerivatives 4.0} International License",
    ),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4.0}"),
    (
        "CC-BY-SA-4.0",
        "Creative {Commons Attribution-ShareAlike 4.0} International License",
    ),
    ("CC0-1.0", "{CC0 1.0 Universal} Public Domain Dedication"),
    (
        "GFDL-1.2",
        "under the terms of the {GNU Free Documentation License, Version 1.2}",
    ),
    (
        "GFDL-1.3",
        "under the terms of the {GNU Free Documentation License, Version 1.3}",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "MPL-1.1",
        "contents of this file are subject to the {Mozilla Public License Version 1.1}",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        (name, text % args)
        for name, args in _GNU_LICENSES.items()
        for text in _GNU_NOTICE_TEMPLATES
    ),
]

# Licenses with a full text in ``license_texts``, mapped to their required phrase.
FULL_TEXTS = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0-Perl": "The Artistic License",
    "BSD-2-Clause": "Redistributions in binary form",
    "BSD-3-Clause": "endorse or promote products",
    "BSD-4-Clause": "All advertising materials",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MIT": "this permission notice shall be included",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Every license can also be declared with an SPDX tag.
SPDX_TAGS = [
    (name, f"{{SPDX-License-Identifier: {name}}}")
    for name in dict(NOTICES) | FULL_TEXTS
]


def full_text(name: str) -> str:
    """Read the full text of a license listed in ``FULL_TEXTS``."""
    return (resources.files(__package__) / "license_texts" / f"{name}.txt").read_text(
        "utf-8"
    )


def build_template_rows() -> list[dict]:
    """Build one row per template with its ``license``, ``text`` and ``required`` phrases."""
    short = [
        (name, text, re.findall("{(.*?)}", text)) for name, text in NOTICES + SPDX_TAGS
    ]
    full = [
        (name, full_text(name), [required]) for name, required in FULL_TEXTS.items()
    ]
    return [
        dict(zip(("license", "text", "required"), row, strict=True))
        for row in short + full
    ]
