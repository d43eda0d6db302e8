"""Templates of common license notices, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice for a ``license``. Templates in a ``family`` are so similar that only a passage's best match counts."""

    license: str
    family: str
    text: str


# GNU licenses: abbreviation, full name and versions.
_GNU = [
    ("GPL", "GNU General Public License", ["2", "3"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
]

# Creative Commons licenses: abbreviation and full name of each variant, followed by the versions.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ["2.0", "3.0", "4.0"]

# Short notices and distinctive sentences from other licenses.
_NOTICES = {
    "MIT": [
        "under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files",
    ],
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        "under the Apache License 2.0",
    ],
    "BSD": [
        "under the BSD license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "All-Rights-Reserved": ["All rights reserved"],
}

TEMPLATES = (
    *(
        LicenseTemplate(name, name, text)
        for name, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(f"{abbreviation}-{float(version)}", "GNU", text)
        for abbreviation, name, versions in _GNU
        for version in versions
        for text in (
            f"the {name}, version {version}",
            f"the {name} as published by the Free Software Foundation, either version {version} of the License",
        )
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-{version}", "CC", text)
        for abbreviation, name in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in (
            f"CC {abbreviation} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
)
