"""Text templates for common licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A license may have multiple templates."""

    license: str
    text: str


def _gnu_names(title: str, abbreviation: str, version: str) -> tuple[str, ...]:
    return (
        f"the GNU {title}, version {version}",
        f"the GNU {title} v{float(version)}",
        f"the {abbreviation}v{version}",
    )


def _creative_commons_names(abbreviation: str, title: str) -> tuple[str, ...]:
    return (
        f"CC {abbreviation} 4.0",
        f"a Creative Commons {title} 4.0 International License",
    )


# Names used for each license in one-line notices.
_NAMES = {
    "AGPL-3.0": _gnu_names("Affero General Public License", "AGPL", "3"),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC-BY-4.0": _creative_commons_names("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_names("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_names(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_names("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_names("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ("CC0 1.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GPL-2.0": _gnu_names("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_names("General Public License", "GPL", "3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": _gnu_names("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_names("Lesser General Public License", "LGPL", "3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
}
_GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "under the terms of",
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_3_CLAUSE = f"""{BSD_2_CLAUSE} 3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""


def gnu_header(title: str, version: str) -> str:
    """Return the standard source file header for a GNU license."""
    return f"""This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {title} as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""


_PASSAGES = {
    "AGPL-3.0": gnu_header("Affero General Public License", "3"),
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": BSD_2_CLAUSE,
    "BSD-3-Clause": BSD_3_CLAUSE,
    "GPL-2.0": gnu_header("General Public License", "2"),
    "GPL-3.0": gnu_header("General Public License", "3"),
    "ISC": ISC,
    "LGPL-2.1": gnu_header("Lesser General Public License", "2.1"),
    "LGPL-3.0": gnu_header("Lesser General Public License", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": MIT,
    "MPL-2.0": MOZILLA_HEADER,
    "Unlicense": UNLICENSE,
}

COMMON_LICENSES = (
    *(LicenseTemplate(spdx_id, text) for spdx_id, text in _PASSAGES.items()),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _NAMES
    ),
    *(
        LicenseTemplate(spdx_id, f"{grant_phrase} {name}")
        for spdx_id, names in _NAMES.items()
        for name in names
        for grant_phrase in _GRANT_PHRASES
    ),
)
