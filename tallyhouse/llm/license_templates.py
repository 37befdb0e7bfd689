"""Text templates for detecting common licenses: titles, standard notices and the full text of short licenses.

Keys are SPDX identifiers. To detect more licenses, callers can pass their own table, such as the SPDX list.
"""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
any way out of the use of this software, even if advised of the possibility of such damage."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. The Software is
provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the Software or the use or other dealings in the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
provided "as is" and the author disclaims all warranties with regard to this software including all implied warranties
of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or
consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
contract, negligence or other tortious action, arising out of or in connection with the use or performance of this
software."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {title}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but without any warranty; without even the
implied warranty of merchantability or fitness for a particular purpose. See the {title} for more details. You should
have received a copy of the {title} along with this program."""


def _build_short_notices(*names: str) -> list[str]:
    """Return the common one-line notices for each license name."""
    phrases = [
        "{}",
        "Licensed under the {}",
        "Released under the {}",
        "This work is licensed under the {}",
    ]
    return [phrase.format(name) for name in names for phrase in phrases]


def _build_gnu_notices(title: str, version: str) -> list[str]:
    return [
        *_build_short_notices(f"{title}, version {version}"),
        _GNU_NOTICE.format(title=title, version=version),
    ]


def _build_creative_commons_notices(code: str, title: str) -> list[str]:
    return _build_short_notices(
        f"CC {code} 4.0", f"Creative Commons {title} 4.0 International License"
    )


TEMPLATES = {
    "AGPL-3.0": _build_gnu_notices("GNU Affero General Public License", "3"),
    "Apache-2.0": [
        *_build_short_notices("Apache License, Version 2.0"),
        _APACHE_NOTICE,
    ],
    "BSD-2-Clause": [
        *_build_short_notices("BSD 2-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        *_build_short_notices("BSD 3-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": _build_short_notices("CC0 1.0 Universal"),
    "GPL-2.0": _build_gnu_notices("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_notices("GNU General Public License", "3"),
    "ISC": [*_build_short_notices("ISC License"), _ISC],
    "LGPL-2.1": _build_gnu_notices("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_notices("GNU Lesser General Public License", "3"),
    "LicenseRef-All-Rights-Reserved": [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
    "MIT": [*_build_short_notices("MIT License"), _MIT],
    "MPL-2.0": [
        *_build_short_notices("Mozilla Public License Version 2.0"),
        _MOZILLA_NOTICE,
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# Opening headings from the full texts of long licenses.
HEADINGS = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
}


def get_template_rows() -> list[tuple[str, str]]:
    """Return an (SPDX id, text) row for every template, heading and SPDX tag."""
    rows = [(spdx_id, text) for spdx_id, texts in TEMPLATES.items() for text in texts]
    return [
        *rows,
        *HEADINGS.items(),
        *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in TEMPLATES),
    ]
