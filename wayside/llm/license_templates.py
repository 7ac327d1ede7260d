"""Templates for the licence names and notices that the scanner detects."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The licence text to match. Square brackets mark required key phrases."""

    label: str
    wording: str
    is_base: bool = False


# Unversioned names of four licence families. Every occurrence is counted.
BASE_TEMPLATES = (
    LicenseTemplate("gpl", "[GNU General Public License]", is_base=True),
    LicenseTemplate("apache", "[Apache License]", is_base=True),
    LicenseTemplate("cc-by", "[CC BY]", is_base=True),
    LicenseTemplate("mit", "[MIT License]", is_base=True),
)

# The standard notices and opening sentences of common public licences.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl", "[GNU Affero General Public License]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[apache.org/licenses/LICENSE-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"
    ),
    LicenseTemplate("cc-by", "[Creative Commons Attribution]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nc-nd", "[CC BY-NC-ND]"),
    LicenseTemplate("cc-by-nc-sa", "[CC BY-NC-SA]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("epl", "terms of the [Eclipse Public License]"),
    LicenseTemplate("gfdl", "[GNU Free Documentation License]"),
    LicenseTemplate("gpl-2.0", "[GNU General Public License], [version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    LicenseTemplate("gpl-3.0", "[GNU General Public License], [version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "[GNU Lesser General Public License]"),
    LicenseTemplate("lgpl", "[GNU Library General Public License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    LicenseTemplate("mpl", "terms of the [Mozilla Public License]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate(
        "zlib",
        "[Permission is granted to anyone] to use this software for any purpose, including commercial applications, "
        "and to [alter it and redistribute it freely]",
    ),
)

# Maps the SPDX identifiers recognised in a licence tag to their labels.
SPDX_LABELS = {
    "AGPL": "agpl",
    "Apache-2.0": "apache-2.0",
    "BSD": "bsd",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "ISC": "isc",
    "LGPL": "lgpl",
    "MIT": "mit",
    "MPL": "mpl",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}

TEMPLATES = (
    *BASE_TEMPLATES,
    *NOTICE_TEMPLATES,
    *(
        LicenseTemplate(label, f"[SPDX-License-Identifier: {name}]")
        for name, label in SPDX_LABELS.items()
    ),
)
