"""Notice templates used by the licence scanner."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, product, starmap


@dataclass(frozen=True)
class Template:
    """The standard wording of a notice and the ``key_phrases`` required for a match.

    A template without key phrases is a *marker*: all of its words must appear consecutively.
    When non-marker templates match the same words, the one with the most keywords wins.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


MARKERS = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Opening sentences and short notices of common public licences, labelled by lowercase SPDX id.
_SENTENCE_TEMPLATES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("free of charge", "obtaining a copy"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "mpl-2.0",
        "terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    Template("lgpl", "GNU Lesser General Public License", ("Lesser General Public",)),
    Template("agpl", "GNU Affero General Public License", ("Affero General Public",)),
    Template("gfdl", "GNU Free Documentation License", ("Free Documentation License",)),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

# Names that identify a licence in any context.
_LICENSE_NAMES = {
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "mpl-2.0": ("Mozilla Public License 2.0", "MPL-2.0"),
}
# These SPDX ids are also ordinary words, so they only match after an SPDX tag.
_SHORT_SPDX_IDS = ("MIT", "MIT-0", "ISC", "Unlicense", "Zlib")

# GNU licences as (abbreviation, name, version).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3"),
    ("AGPL", "Affero General Public License", "3"),
)

# Creative Commons conditions beyond attribution, with their spelling variants.
_CC_CONDITIONS = {
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "SA": ("ShareAlike", "Share Alike"),
}


def _build_exact_template(label: str, wording: str) -> Template:
    return Template(label.lower(), wording, (wording,))


def _build_spdx_templates(short_id: str) -> Iterator[Template]:
    """Yield SPDX tag templates for the id alone and OR-ed after a three-word id like Apache-2.0."""
    tag = "SPDX-License-Identifier:"
    yield _build_exact_template(short_id, f"{tag} {short_id}")
    yield Template(
        short_id.lower(), f"{tag} Apache-2.0 OR {short_id}", (tag, f"OR {short_id}")
    )


def _build_gnu_templates(short: str, name: str, number: str) -> Iterator[Template]:
    spdx_id = f"{short}-{float(number)}"
    version = f"version {number}"
    publisher = "as published by the Free Software Foundation"
    for infix in ("", publisher, f"{publisher}, either"):
        yield Template(spdx_id.lower(), f"{name} {infix} {version}", (name, version))
    for wording in (spdx_id, f"{short}v{number}", f"{name} v{number}"):
        yield _build_exact_template(spdx_id, wording)


def _build_cc_templates(*conditions: str) -> Iterator[Template]:
    license_id = "-".join(("CC-BY", *conditions))
    if conditions:
        yield _build_exact_template(license_id, license_id)
    for spellings in product(*(_CC_CONDITIONS[condition] for condition in conditions)):
        yield _build_exact_template(
            license_id, "-".join(("Creative Commons Attribution", *spellings))
        )


NOTICES = (
    *_SENTENCE_TEMPLATES,
    *(
        _build_exact_template(label, name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *chain.from_iterable(map(_build_spdx_templates, _SHORT_SPDX_IDS)),
    *chain.from_iterable(starmap(_build_gnu_templates, _GNU_LICENSES)),
    *_build_cc_templates(),
    *_build_cc_templates("NC"),
    *_build_cc_templates("ND"),
    *_build_cc_templates("SA"),
    *_build_cc_templates("NC", "ND"),
    *_build_cc_templates("NC", "SA"),
)
