"""Templates matched by the license scanner, written in the `wording` pattern syntax."""

from typing import Literal, NamedTuple

from kithstar.llm.license_texts import GRANTS, TITLE_LINES, FULL_TEXTS


class LicenseTemplate(NamedTuple):
    """A pattern for a license declaration; `terms` is the license's broad permission category.

    A `notice` is a complete declaration. An `excerpt` is the start of a longer text and omits its
    conditions, so it is reported but never confirmed. A `tag` is followed by an SPDX expression.
    """

    license: str
    terms: str
    wording: str
    kind: Literal["notice", "excerpt", "tag"] = "notice"


# Full names of the Creative Commons elements, and the terms of each combination.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives|NoDerivs",
    "SA": "ShareAlike",
}
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
# GNU licenses as (abbreviation, variant as written in the full name, version).
_GNU_LICENSES = {
    "GPL-2.0": ("GPL", "General", "2"),
    "GPL-3.0": ("GPL", "General", "3"),
    "LGPL-2.1": ("LGPL", "Lesser General", "2.1"),
    "LGPL-3.0": ("LGPL", "Lesser General", "3"),
    "AGPL-3.0": ("AGPL", "Affero General", "3"),
}


def _creative_commons_names(code: str, version: str) -> list[str]:
    full_name = " ".join(_CC_ELEMENTS[element] for element in code.split("-"))
    suffix = f"{version} [International|Unported Public License]"
    return [
        f"CC {code} {suffix}",
        f"Creative Commons {full_name} {suffix} [CC {code} {version}]",
    ]


def _gnu_names(abbrev: str, variant: str, version: str) -> list[str]:
    suffix = f"[version|v] {version} [or later] [License]"
    names = [
        f"GNU {variant} Public License",
        f"GNU {abbrev}|{abbrev}v",
        f"{abbrev}|{abbrev}v",
    ]
    return [f"{name} {suffix}" for name in names]


# Common licenses keyed by SPDX identifier, as (terms, names used in notices).
_LICENSES = {
    "MIT": ("permissive", ["MIT [License]"]),
    "ISC": ("permissive", ["ISC [License]"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause [License]"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause [License]"]),
    "Apache-2.0": ("permissive", ["Apache [License, Version|v] 2.0 [License]"]),
    "MPL-2.0": ("copyleft", ["Mozilla Public License [version|v] 2.0", "MPL 2.0"]),
    "Unlicense": ("public_domain", ["Unlicense"]),
    "CC0-1.0": ("public_domain", ["CC0 1.0 [Universal]"]),
    **{name: ("copyleft", _gnu_names(*parts)) for name, parts in _GNU_LICENSES.items()},
    **{
        f"CC-{code}-{version}": (terms, _creative_commons_names(code, version))
        for code, terms in _CC_TERMS.items()
        for version in ("4.0", "3.0")
    },
}

# A license name counts as a declaration only in these patterns. Any other wording is unconfirmed.
_SUBJECT = (
    "[and|or] [This|The|These|All|Our] [source] "
    "[work|code|software|file|program|project|library|package|content|text|page|article|data] "
    "[is|are]"
)
_DECLARATIONS = (
    _SUBJECT
    + " licensed|released|distributed|available|published|provided|shared under "
    "[the terms of] [the|a] {}",
    "License: {}",
)

# Standard headers published by the license stewards.
_GNU_HEADER = (
    "[This program|library|file|software|code] is free software: you can redistribute it and/or "
    "modify it under the terms of the GNU {1} Public License as published by the Free Software "
    "Foundation, either version {2} of the License, [or (at your option) any later version]"
)
_HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain",
    **{name: _GNU_HEADER.format(*parts) for name, parts in _GNU_LICENSES.items()},
}
# Directly before a BSD license, this phrase is part of the copyright line, not a restriction.
_BSD_PREFIXES = ["", "All rights reserved. "]

TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved"),
    LicenseTemplate(
        "All-Rights-Reserved", "restricted", "Copyright|© <holder> All rights reserved"
    ),
    LicenseTemplate("NOASSERTION", "unknown", "SPDX-License-Identifier", "tag"),
    *(
        LicenseTemplate(name, "unknown", wording, "excerpt")
        for name, wording in GRANTS.items()
    ),
    *(
        LicenseTemplate(name, _LICENSES[name][0], prefix + wording)
        for wordings in (FULL_TEXTS, _HEADERS, TITLE_LINES)
        for name, wording in wordings.items()
        for prefix in (_BSD_PREFIXES if name.startswith("BSD") else [""])
    ),
    *(
        LicenseTemplate(name, terms, declaration.format(title))
        for name, (terms, titles) in _LICENSES.items()
        for title in titles
        for declaration in _DECLARATIONS
    ),
)
