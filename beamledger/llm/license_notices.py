"""Default templates for the license scan: titles, standard headers, short notices and SPDX tags.

Full license texts also work as templates; ``license_scan.read_templates`` loads them from a directory.
"""

from __future__ import annotations

from collections.abc import Iterator

# GNU licenses by SPDX family, with the name and release date of each version.
_GNU_LICENSES = {
    "AGPL": {"3": ("Affero General Public", "19 November 2007")},
    "GFDL": {
        "1.1": ("Free Documentation", "March 2000"),
        "1.2": ("Free Documentation", "November 2002"),
        "1.3": ("Free Documentation", "3 November 2008"),
    },
    "GPL": {
        "1": ("General Public", "February 1989"),
        "2": ("General Public", "June 1991"),
        "3": ("General Public", "29 June 2007"),
    },
    "LGPL": {
        "2": ("Library General Public", "June 1991"),
        "2.1": ("Lesser General Public", "February 1999"),
        "3": ("Lesser General Public", "29 June 2007"),
    },
}

# Creative Commons license names by abbreviation, and the title suffix for each version.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

# Other licenses by SPDX identifier, with their titles, standard notices and opening text.
_OTHER_LICENSES = {
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "Artistic-1.0-Perl": (
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control",
    ),
    "Artistic-2.0": ("The Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"),
    "EPL-1.0": ("Eclipse Public License - v 1.0",),
    "EPL-2.0": (
        "Eclipse Public License - v 2.0",
        "under the terms of the Eclipse Public License 2.0",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "Zlib": (
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original",
    ),
}

# Notices that do not identify a specific license.
_GENERIC_NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    (
        "LicenseRef-BSD-Family",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
)


def _generate_text_notices() -> Iterator[tuple[str, str]]:
    for family, versions in _GNU_LICENSES.items():
        for version, (name, date) in versions.items():
            identifier, title = f"{family}-{float(version)}", f"GNU {name} License"
            yield identifier, f"{title}, version {version}"
            yield identifier, f"{title} Version {version}, {date}"
            if family != "GFDL":
                for version_clause in (
                    f"either version {version} of the License",
                    f"either version {version}, or",
                ):
                    yield identifier, f"{title} as published by the Free Software Foundation; {version_clause}"
    for terms, name in _CC_LICENSES.items():
        for version, scope in _CC_VERSIONS.items():
            full_name = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            yield f"CC-{terms}-{version}", f"CC {terms} {version}"
            yield f"CC-{terms}-{version}", f"Creative Commons {full_name} {version} {scope}"
            yield f"CC-{terms}-{version}", f"creativecommons.org/licenses/{terms.lower()}/{version}"
    for identifier, notices in _OTHER_LICENSES.items():
        yield from ((identifier, notice) for notice in notices)


_TEXT_NOTICES = tuple(_generate_text_notices())

# (SPDX identifier, notice text) pairs.
NOTICES = (
    *_TEXT_NOTICES,
    *((name, f"SPDX-License-Identifier: {name}") for name in dict(_TEXT_NOTICES)),
    *_GENERIC_NOTICES,
)
