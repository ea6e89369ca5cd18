"""The license notices that are known: declarations by name, standard headers and full texts.

The words that tell one license from another stand in braces. Licenses have their SPDX
identifiers; a notice that names a family of licenses but no member of it, such as "the BSD
License", has ``LicenseRef-`` and the family.
"""

from __future__ import annotations

from importlib.resources import files

#: How authors name a license. Words such as "version" or "the" may stand in between.
NAMES = {
    "0BSD": ["Zero Clause BSD", "BSD Zero Clause", "0BSD"],
    "Apache-1.1": ["Apache License 1.1", "Apache Software License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache Software License 2.0", "Apache 2.0"],
    "Artistic-1.0-Perl": ["same terms as Perl itself"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2 Clause", "2 Clause BSD", "two clause BSD", "Simplified BSD", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3 Clause", "3 Clause BSD", "three clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "BSD-4-Clause": ["BSD 4 Clause", "4 Clause BSD", "four clause BSD", "Original BSD"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0", "CDDL 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "EUPL-1.2": ["European Union Public License 1.2", "EUPL 1.2"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT"],
    "MIT-0": ["MIT No Attribution", "MIT-0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "OFL-1.1": ["SIL Open Font License 1.1", "OFL 1.1"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "LicenseRef-AGPL": ["GNU Affero General Public License", "AGPL"],
    "LicenseRef-Apache": ["Apache License", "Apache Software License"],
    "LicenseRef-BSD": ["BSD License", "BSD style license"],
    "LicenseRef-GFDL": ["GNU Free Documentation License", "GFDL"],
    "LicenseRef-GPL": ["GNU General Public License", "GPL"],
    "LicenseRef-LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "LGPL"],
    "LicenseRef-MPL": ["Mozilla Public License"],
}
#: The GNU licenses: short name, names, versions.
GNU = [
    ("AGPL", ["GNU Affero General Public License"], ["3"]),
    ("GFDL", ["GNU Free Documentation License"], ["1.1", "1.2", "1.3"]),
    ("GPL", ["GNU General Public License"], ["1", "2", "3"]),
    ("LGPL", ["GNU Lesser General Public License", "GNU Library General Public License"], ["2", "2.1", "3"]),
]
#: Creative Commons licenses: what follows "CC BY" and "Creative Commons Attribution".
COMMONS = {
    "": [""],
    "-NC": ["-NonCommercial", "-Non-Commercial"],
    "-NC-ND": ["-NonCommercial-NoDerivatives", "-NonCommercial-NoDerivs", "-Non-Commercial-No-Derivatives"],
    "-NC-SA": ["-NonCommercial-ShareAlike", "-Non-Commercial-Share-Alike"],
    "-ND": ["-NoDerivatives", "-NoDerivs", "-No-Derivatives"],
    "-SA": ["-ShareAlike", "-Share-Alike"],
}
DECLARATIONS = [
    "Licensed under {%s}", "Released under {%s}", "Distributed under {%s}", "Available under {%s}", "Published under {%s}",
    "This work is licensed under {%s}", "Licensed under terms of {%s}", "Distributed under terms of {%s}",
]
GNU_HEADERS = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the {%s} as published by "
    "the Free Software Foundation, either {version %s%s}",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {%s} {version %s%s} as "
    "published by the Free Software Foundation",
]
HEADERS = {
    "Apache-2.0": [
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSL-1.0": ["Distributed under the {Boost Software License, Version 1.0}. (See accompanying file LICENSE_1_0.txt"],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2.0} "
        "which is available at",
    ],
    "LicenseRef-BSD": [
        "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "MIT": [
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to {deal in the Software without restriction}',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ],
}
#: What tells the full texts in ``license_texts`` from others.
TEXTS = {
    "0BSD": ["with or without fee is hereby granted"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "Artistic-1.0-Perl": ['The "Artistic License"'],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms", "must reproduce the above copyright notice"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms", "endorse or promote"],
    "BSD-4-Clause": ["Redistribution and use in source and binary forms", "All advertising materials", "endorse or promote"],
    "BSL-1.0": ["this entire statement"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GFDL-1.2-only": ["GNU Free Documentation License Version 1.2"],
    "GFDL-1.3-only": ["GNU Free Documentation License Version 1.3"],
    "GPL-1.0-only": ["GNU GENERAL PUBLIC LICENSE Version 1"],
    "GPL-2.0-only": ["GNU GENERAL PUBLIC LICENSE Version 2"],
    "GPL-3.0-only": ["GNU GENERAL PUBLIC LICENSE Version 3"],
    "ISC": ["hereby granted, provided that the above copyright notice"],
    "LGPL-2.0-only": ["GNU LIBRARY GENERAL PUBLIC LICENSE Version 2"],
    "LGPL-2.1-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1"],
    "LGPL-3.0-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3"],
    "MIT": ["deal in the Software without restriction", "this permission notice shall be included"],
    "MIT-0": ["deal in the Software without restriction"],
    "MPL-1.1": ["MOZILLA PUBLIC LICENSE Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Unlicense": ["free and unencumbered software"],
    "Zlib": ["must not be misrepresented"],
}
#: A text longer than this is also known by as many words of its beginning.
OPENING = 60


def known_notices() -> dict[str, list[str]]:
    """All notices by license."""
    names = {license_id: list(own) for license_id, own in NAMES.items()}
    notices = {license_id: list(own) for license_id, own in HEADERS.items()}
    tags: dict[str, list[str]] = {i: [i] for i in [*NAMES, *TEXTS] if not i.startswith("LicenseRef-")}
    for short, longs, versions in GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            for license_id, later in ((f"{short}-{full}-only", ""), (f"{short}-{full}-or-later", " or later")):
                own = [f"{name} {v}{version}{later}" for name in (*longs, short) for v in ("", "v")]
                own += [f"{short}v{version}{later}"]
                if later:
                    own += [f"{short}v{version}+", f"{short} {version}+", f"{short} {full}+"]
                names.setdefault(license_id, []).extend(own)
                tags[license_id] = [license_id, f"{short}-{full}{'+' if later else ''}"]
                for header in GNU_HEADERS:
                    for name in longs:
                        if not later:
                            notices.setdefault(license_id, []).append(header % (name, version, ""))
                            continue
                        rest = "} of the License, {or any later version"
                        notices.setdefault(license_id, []).append(header % (name, version, rest))
    for short, longs in COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            license_id = f"CC-BY{short}-{version}"
            names[license_id] = [f"CC BY{short} {version}", *(f"Creative Commons Attribution{x} {version}" for x in longs)]
            tags[license_id] = [license_id]
            notices[license_id] = ["creativecommons.org/licenses/{by%s/%s}" % (short.lower(), version)]
    notices.setdefault("CC0-1.0", []).append("creativecommons.org/publicdomain/{zero/1.0}")
    for license_id, own in names.items():
        notices.setdefault(license_id, []).extend(d % name for name in own for d in DECLARATIONS)
    for license_id, own in tags.items():
        notices.setdefault(license_id, []).extend("SPDX-License-Identifier: {%s}" % tag for tag in own)
    for license_id, phrases in TEXTS.items():
        text = " ".join(files(__package__).joinpath("license_texts", f"{license_id}.txt").read_text("utf-8").split())
        for phrase in phrases:
            if phrase not in text:
                raise ValueError(f"the text of {license_id} lacks {phrase!r}")
            text = text.replace(phrase, "{%s}" % phrase, 1)
        notices.setdefault(license_id, []).append(text)
        if len(text.split()) > 10 * OPENING:
            notices[license_id].append(" ".join(text.split()[:OPENING]))
    return notices
