"""Text templates for detecting common licenses, labeled with their SPDX identifiers."""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A ``fallback`` applies only if a file has no other match."""

    license: str
    text: str
    fallback: bool = False


# Creative Commons license conditions, and the edition name for each version.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Common name of each license, keyed by SPDX identifier.
LICENSE_NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "ISC": "the ISC License",
    "Zlib": "the zlib License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "EPL-1.0": "the Eclipse Public License, Version 1.0",
    "EPL-2.0": "the Eclipse Public License, Version 2.0",
    "MPL-1.1": "the Mozilla Public License, Version 1.1",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "GPL-1.0": "the GNU General Public License, version 1",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.0": "the GNU Library General Public License, version 2",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "GFDL-1.2": "the GNU Free Documentation License, Version 1.2",
    "GFDL-1.3": "the GNU Free Documentation License, Version 1.3",
    "Unlicense": "the Unlicense",
    "CC0-1.0": "Creative Commons CC0 1.0 Universal",
    **{
        f"CC-{code}-{version}": f"Creative Commons {conditions} {version} {edition}"
        for code, conditions in CC_CONDITIONS.items()
        for version, edition in CC_VERSIONS.items()
    },
}

# Format strings for one-line notices; each takes an SPDX identifier or a license name.
NOTICE_FORMATS = (
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "This file is distributed under the terms of {}.",
)

GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {kind} Public License as published by the Free Software Foundation, either version"
    " {version} of the License, or (at your option) any later version."
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
BSD_ENDORSEMENT = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
BSD_DISCLAIMER = (
    ' This software is provided by the copyright holders and contributors "as is" and any express'
    " or implied warranties, including, but not limited to, the implied warranties of"
    " merchantability and fitness for a particular purpose are disclaimed. In no event shall the"
    " copyright holder or contributors be liable for any direct, indirect, incidental, special,"
    " exemplary, or consequential damages (including, but not limited to, procurement of substitute"
    " goods or services; loss of use, data, or profits; or business interruption) however caused"
    " and on any theory of liability, whether in contract, strict liability, or tort (including"
    " negligence or otherwise) arising in any way out of the use of this software, even if advised"
    " of the possibility of such damage."
)

# Official titles, grant clauses and standard file headers for each license.
LICENSE_PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [BSD_CONDITIONS + BSD_DISCLAIMER],
    "BSD-3-Clause": [BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "GPL-1.0": [
        "GNU General Public License Version 1, February 1989",
        GNU_HEADER.format(work="program", kind="General", version="1"),
    ],
    "GPL-2.0": [
        "GNU General Public License Version 2, June 1991",
        GNU_HEADER.format(work="program", kind="General", version="2"),
    ],
    "GPL-3.0": [
        "GNU General Public License Version 3, 29 June 2007",
        GNU_HEADER.format(work="program", kind="General", version="3"),
    ],
    "LGPL-2.0": [
        "GNU Library General Public License Version 2, June 1991",
        GNU_HEADER.format(work="library", kind="Library General", version="2"),
    ],
    "LGPL-2.1": [
        "GNU Lesser General Public License Version 2.1, February 1999",
        GNU_HEADER.format(work="library", kind="Lesser General", version="2.1"),
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License Version 3, 29 June 2007",
        GNU_HEADER.format(work="library", kind="Lesser General", version="3"),
    ],
    "AGPL-3.0": [
        "GNU Affero General Public License Version 3, 19 November 2007",
        GNU_HEADER.format(work="program", kind="Affero General", version="3"),
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, notice.format(label))
        for spdx_id, name in LICENSE_NAMES.items()
        for label in (spdx_id, name)
        for notice in NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(spdx_id, text)
        for spdx_id, texts in LICENSE_PASSAGES.items()
        for text in texts
    ),
    LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved.", fallback=True),
)
