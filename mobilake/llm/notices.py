"""Texts by which works name their license: passages of the licenses and usual references to them.

Every version of a license has texts of its own, so that the closest one tells which is meant.
Licenses have their SPDX names; ``BSD`` is the opening that all BSD licenses share.
"""

from __future__ import annotations

import re

#: A reference needs so many words to be told from other text.
LEAST_WORDS = 5

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met")
_BSD_CONDITIONS = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_END = "This software is provided by the copyright holders and contributors"
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_AS_IS = 'The software is provided "as is"'

PASSAGES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", _BSD),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} 3. {_BSD_NAMES} {_BSD_END}"),
    ("BSD-4-Clause", f"{_BSD_CONDITIONS} 3. All advertising materials mentioning features or use of this software must display "
                     f"the following acknowledgement: This product includes software developed by the organization. 4. {_BSD_NAMES} {_BSD_END}"),
    ("0BSD", f"{_ISC}. {_AS_IS} and the author disclaims all warranties"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies. "
            f"{_AS_IS} and the author disclaims all warranties"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("MIT", f"{_MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be "
            f"included in all copies or substantial portions of the Software. {_AS_IS}, without warranty of any kind"),
    ("MIT-0", f"{_MIT}. {_AS_IS}, without warranty of any kind"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"),
]

#: (license without version, its name, versions)
NAMES = [
    ("AFL", "Academic Free License", ["2.1", "3.0"]),
    ("Apache", "Apache License", ["1.0", "1.1", "2.0"]),
    ("Apache", "Apache Software License", ["1.0", "1.1", "2.0"]),
    ("Artistic", "Artistic License", ["1.0", "2.0"]),
    ("BSL", "Boost Software License", ["1.0"]),
    ("CDDL", "Common Development and Distribution License", ["1.0", "1.1"]),
    ("CPL", "Common Public License", ["1.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("EUPL", "European Union Public Licence", ["1.0", "1.1", "1.2"]),
    ("MPL", "Mozilla Public License", ["1.0", "1.1", "2.0"]),
    ("ODbL", "Open Database License", ["1.0"]),
    ("OFL", "SIL Open Font License", ["1.0", "1.1"]),
    ("OSL", "Open Software License", ["2.1", "3.0"]),
    ("SSPL", "Server Side Public License", ["1"]),
]
GNU = [
    ("GPL-1.0", "General Public", "1", "February 1989"), ("GPL-2.0", "General Public", "2", "June 1991"),
    ("GPL-3.0", "General Public", "3", "29 June 2007"), ("LGPL-2.0", "Library General Public", "2", "June 1991"),
    ("LGPL-2.0", "Lesser General Public", "2", "June 1991"), ("LGPL-2.1", "Lesser General Public", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public", "3", "29 June 2007"), ("AGPL-3.0", "Affero General Public", "3", "19 November 2007"),
    ("GFDL-1.1", "Free Documentation", "1.1", "March 2000"), ("GFDL-1.2", "Free Documentation", "1.2", "November 2002"),
    ("GFDL-1.3", "Free Documentation", "1.3", "3 November 2008"),
]
UNVERSIONED = [
    ("0BSD", "Zero-Clause BSD License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-2-Clause", "Simplified BSD License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"),
    ("BSD-3-Clause", "New BSD License"), ("BSD-3-Clause", "Modified BSD License"), ("BSD", "BSD License"), ("ISC", "ISC License"),
    ("MIT", "MIT License"), ("MIT-0", "MIT No Attribution License"), ("Unlicense", "Unlicense License"), ("Zlib", "zlib License"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def words(text: str) -> int:
    return len(re.findall(r"[^\W_]+", text))


def references(name: str) -> list[str]:
    """Phrases that put a work under the license; a short name needs the verb, too."""
    short = words(f"under the {name}") < LEAST_WORDS
    verbs = ("licensed", "released", "distributed", "available", "published", "provided", "is") if short else ("",)
    return [f"{v} under the {name}".strip() for v in verbs] + [f"terms of the {name}"]


def versioned(name: str, version: str) -> list[str]:
    return [f"{name}{sign}{version}" for sign in (", version ", " v", " v. ", " ")]


def _gnu() -> list[tuple[str, str]]:
    found = []
    for license, kind, version, date in GNU:
        name, by = f"GNU {kind} License", "as published by the Free Software Foundation"
        texts = [
            f"This work is licensed under the {name}, version {version}", f"{name} Version {version}, {date}",
            f"under the terms of the {name} {by}, either version {version} of the License, or (at your option) any later version",
            f"under the terms of the {name} {by}, version {version} of the License",
            f"under the terms of the {name} version {version} {by}", f"under the terms of version {version} of the {name} {by}",
            f"under the terms of the {name}, Version {version} or any later version published by the Free Software Foundation",
        ]
        texts += [r for v in versioned(name, version) for r in references(v)]
        short = license.split("-")[0]
        texts += [r for n in (short, f"GNU {short}") for v in versioned(n, version) for r in references(v)]
        found += [(license, t) for t in texts]
    return found


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for short, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            spaced = name.replace("ShareAlike", "Share Alike").replace("NoDerivatives", "No Derivative Works")
            names = {name: 0, spaced: 0, name.replace("NoDerivatives", "NoDerivs"): 0}
            texts = [f"Creative Commons {n} {version}" for n in names]
            texts += [f"under CC {short} {version}", f"under the CC {short} {version}", f"creativecommons.org/licenses/{short}/{version}"]
            found += [(f"CC-{short}-{version}", t) for t in texts]
    return found


def _all() -> list[tuple[str, str]]:
    found = PASSAGES + _gnu() + _creative_commons()
    found += [(f"{short}-{v}", r) for short, name, versions in NAMES for v in versions for n in versioned(name, v) for r in references(n)]
    found += [(license, r) for license, name in UNVERSIONED for r in references(name)]
    found += [("CC0-1.0", r) for r in references("CC0 1.0")]
    known = sorted({license for license, _ in found})
    found += [(license, f"SPDX-License-Identifier: {license}") for license in known]
    once = {(license, " ".join(re.findall(r"[^\W_]+", t.lower()))): (license, t) for license, t in reversed(found)}
    return [x for x in reversed(once.values()) if words(x[1]) >= LEAST_WORDS]


NOTICES = _all()


def _names() -> dict[str, str]:
    """License by each exact name, in lower-case words: SPDX identifiers, short and full names with version."""
    found = {license: license for license, _ in NOTICES}
    for license, kind, version, _ in GNU:
        short, full = license.split("-")
        for v in (version, full):
            for name in (f"{kind} License", short):
                found |= {n: license for n in versioned(name, v)}
            found[f"{short}v{v}"] = found[f"{short}{v}"] = license
        found |= {f"{license}-only": license, f"{license}-or-later": license}
    for short, name, versions in NAMES:
        for version in versions:
            found |= {n: f"{short}-{version}" for long in (name, short) for n in versioned(long, version)}
    for license, name in UNVERSIONED:
        found[name] = found[name.removesuffix(" License")] = license
    found |= {f"CC {short} {v}": f"CC-{short}-{v}" for short in CREATIVE_COMMONS for v in ("1.0", "2.0", "2.5", "3.0", "4.0")}
    found["CC0"] = "CC0-1.0"
    return {" ".join(re.findall(r"[^\W_]+", name.lower())): license for name, license in found.items()}


SHORT_NAMES = _names()
