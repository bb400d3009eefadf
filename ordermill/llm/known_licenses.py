"""Reference data for the built-in licenses, keyed by SPDX identifier."""

from __future__ import annotations

from itertools import product

# Maps spelling variants found in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognised": "recognized",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Canonical digests of the published full license texts, as computed by ``licenses.read_catalog``.
# A license has one digest per common variant: with or without its title or appendix, or as a file header.
FULL_TEXT_DIGESTS = (
    ("0BSD", "25a274d52b3014d9bd64e0f3362fd279ac1655f163d5c518f6b9f6c43354802c"),
    ("Apache-2.0", "5f2deb14a9cf9019b5bf72fee69aeb440c26f6767a918132f10063678880d809"),
    ("Apache-2.0", "c5baaa8b07a2c7d770d53bda83bc0429c6b4c46528cea895ef5d0f9dac355b58"),
    ("Apache-2.0", "6b57a50e913eadcdb5c6d499584b8af75a5b972abac381cf618c6bb96ad84cd6"),
    ("Apache-2.0", "7a46cf4a5d56898d746584f4fe57bdf571d600a8f39d21063431d88929f803c7"),
    (
        "Artistic-1.0-Perl",
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    (
        "BSD-2-Clause",
        "986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74",
    ),
    (
        "BSD-3-Clause",
        "53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa",
    ),
    (
        "BSD-3-Clause",
        "f94931e221f919e6cec5ca99e0ea7da1912b2c7d805cdaee8baf508c248bc1af",
    ),
    (
        "BSD-3-Clause",
        "d0a339eb5454123c6a1f2696aace557e0561866f3fe33b93ffad58ecfcab7060",
    ),
    ("CC0-1.0", "2106cd4f7c9f6d4a9e5f54c911e4ff372736db5467794e4b89bcea996afde21c"),
    (
        "GFDL-1.3-only",
        "5bbcc2e4821491c735cc7e3fc53bb96ac511afd3e66939b7eb31de75ccb4ef78",
    ),
    (
        "GPL-2.0-only",
        "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee",
    ),
    (
        "GPL-3.0-only",
        "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64",
    ),
    ("ISC", "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a"),
    (
        "LGPL-2.1-only",
        "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98",
    ),
    (
        "LGPL-3.0-only",
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    ),
    ("MIT", "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c"),
    ("MIT", "35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164"),
    ("MIT", "6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127"),
    ("MPL-2.0", "8dce888cb942d93cebeb8e0fea8afac43e084f54254ac4d9b99cfde68a62468b"),
)

# Prefix components and license aliases used to generate one-line notices.
_SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")
_NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def generate_notices() -> list[tuple[str, str]]:
    """Return (license ID, notice text) pairs for all recognized one-line notices."""
    prefixes = [
        "SPDX-License-Identifier:",
        *map(" ".join, product(_SUBJECTS, _VERBS, _ARTICLES)),
    ]
    notices = [
        (license_id, f"{prefix} {name}")
        for license_id, names in _NAMES.items()
        for prefix, name in product(prefixes, (license_id, *names))
    ]
    return [(ALL_RIGHTS_RESERVED, "All rights reserved"), *notices]
