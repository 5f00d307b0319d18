"""Text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Creative Commons licence types, and the title suffix for each version.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = {
    "3.0": "3.0 Unported License",
    "4.0": "4.0 International License",
}
# Names used for each licence in licence notices.
_LICENCE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-1.0": ["Artistic License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    **{
        f"CC-{code}-{version}": [
            f"Creative Commons {terms} {suffix}",
            f"CC {code} {version}",
        ]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version, suffix in _CREATIVE_COMMONS_VERSIONS.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "LGPL v2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "PSF-2.0": ["Python Software Foundation License, version 2"],
    "Unlicense": ["Unlicense"],
}
# Common phrasings for declaring a licence by name.
_NOTICE_FORMATS = [
    "Licensed under {name}",
    "This work is licensed under the {name}",
    "This software is released under the {name}",
    "This file is distributed under the terms of the {name}",
]

# Key clauses from the licence texts and their standard headers.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {kind} Public License as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version. This program is distributed "
    "in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public "
    "License for more details."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted"
)
_LICENCE_TEXTS = {
    "0BSD": (
        f'{_ISC_GRANT}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES '
        "WITH REGARD TO THIS SOFTWARE"
    ),
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version="3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "GPL-2.0": _GNU_HEADER.format(kind="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version="3"),
    "ISC": (
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear "
        "in all copies."
    ),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version="3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
        "any means."
    ),
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def default_templates() -> Iterator[tuple[str, str]]:
    """Yield a (licence identifier, template text) pair for each built-in template."""
    yield from _LICENCE_TEXTS.items()
    for licence, names in _LICENCE_NAMES.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for name in names:
            yield from ((licence, fmt.format(name=name)) for fmt in _NOTICE_FORMATS)
