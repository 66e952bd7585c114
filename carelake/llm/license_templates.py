"""Notice templates for the licence scanner, using the original wording of each licence."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice template for the licence ``label``. Its ``key_phrases`` (default: the full text) must match verbatim.

    ``certainty`` is the confidence that a document is under the licence, given a perfect match. A template with an
    ``spdx_id`` matches wherever that identifier appears in an SPDX tag's licence expression.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    certainty: float = 1.0
    spdx_id: str | None = None


def _mention_template(label: str, name: str) -> LicenseTemplate:
    return LicenseTemplate(label, name, certainty=0.5)


# Name-only templates for the three most common licence families.
COMMON_NAMES = (
    _mention_template("mit", "mit license"),
    _mention_template("apache", "apache license"),
    _mention_template("gpl", "general public license"),
)

# Each GNU licence's label, name and versions.
_GNU_LICENSES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)

# Creative Commons licence codes mapped to their full names, followed by the published versions.
_CC_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Maps each SPDX identifier to its licence label.
_SPDX_LABELS = {
    "MIT": "mit",
    "MIT-0": "mit-0",
    "Apache-2.0": "apache-2.0",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd-3-clause",
    "MPL-2.0": "mpl-2.0",
    "EPL-2.0": "epl",
    "ISC": "isc",
    "Unlicense": "unlicense",
    "CC0-1.0": "cc0",
}

_NOTICES = (
    LicenseTemplate("mit", "under the MIT License", certainty=0.9),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies""",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
        ("source and binary forms", "modification are permitted"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        """nor the names of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission""",
        ("endorse or promote", "prior written permission"),
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted""",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("eclipse public license",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0", certainty=0.9),
    LicenseTemplate("all-rights-reserved", "All rights reserved", certainty=0.7),
)

TEMPLATES = (
    *COMMON_NAMES,
    *_NOTICES,
    _mention_template("lgpl", "Lesser General Public License"),
    _mention_template("agpl", "Affero General Public License"),
    _mention_template("bsd", "BSD License"),
    _mention_template("mpl", "Mozilla Public License"),
    *(
        LicenseTemplate(f"{label}-{version}", text, (name, f"version {version}"))
        for label, name, versions in _GNU_LICENSES
        for version in versions
        for text in (
            f"under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, either version {version}",
        )
    ),
    *(
        LicenseTemplate(f"cc-{code}", f"{name} {version}", certainty=0.9)
        for code, full_name in _CC_TERMS.items()
        for name in (
            f"CC {code}",
            f"Creative Commons {full_name}",
            f"creativecommons.org/licenses/{code}",
        )
        for version in _CC_VERSIONS
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {name}", spdx_id=name)
        for name, label in _SPDX_LABELS.items()
    ),
)
