"""Known licence texts, and the notices that announce a licence.

Longer texts are files in ``licence_data``, named by SPDX identifier.  The GNU
texts are the same with and without "or later"; they go by the ``-only`` name.
"""

import re
from importlib.resources import files

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole licence texts, by SPDX identifier, without the title and copyright lines.
LICENCES = {"MIT": _MIT_GRANT, "ISC": _ISC, "BSD-2-Clause": _BSD_START + _BSD_END, "BSD-3-Clause": _BSD_START + _BSD_THIRD + _BSD_END}
#: Title lines that may stand above a licence.
TITLES = {"MIT": ["MIT License", "The MIT License (MIT)"], "ISC": ["ISC License"], "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"]}

_END = "END OF TERMS AND CONDITIONS"
#: Postal addresses that copies of the GNU licences give for their publisher, the first as a pattern of today's.
_ADDRESS = r"51 Franklin St(reet)?,\s+Fifth Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA", "675 Mass Ave, Cambridge, MA 02139, USA",
]


def licence_files() -> list[tuple[str, str]]:
    """``(licence, text)`` of the texts in files, also without the appendix on how to apply them."""
    texts = []
    for file in sorted(files(__package__).joinpath("licence_data").iterdir(), key=lambda f: f.name):
        whole = file.read_text("utf-8")
        terms, end, _ = whole.partition(_END)
        for text in [whole, terms + end, terms] if end else [whole]:
            texts += [(file.name.removesuffix(".txt"), x) for x in dict.fromkeys([text, *(re.sub(_ADDRESS, a, text) for a in _ADDRESSES)])]
    return texts


_SPDX = """0BSD AFL-3.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-1.0-Perl Artistic-2.0 BSD-2-Clause BSD-3-Clause
BSD-4-Clause BSL-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0
CDDL-1.1 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.2-only GFDL-1.2-or-later GFDL-1.3-only GFDL-1.3-or-later GPL-1.0-only GPL-1.0-or-later GPL-2.0
GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL OFL-1.1 PostgreSQL PSF-2.0 Unlicense WTFPL Zlib""".split()
#: Older spellings of the GNU names.
_CURRENT = {x: f"{x}-only" for x in ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")}

_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
for _code, _name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    _NAMES[f"CC-{_code}-4.0"] = [f"CC {_code} 4.0", f"Creative Commons {_name} 4.0 International License", f"Creative Commons {_name} 4.0 License"]
_SUBJECTS = ["", "This work is ", "This project is ", "This software is ", "This program is ", "This file is ", "This code is "]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_AFTER = ["", " - see the LICENSE file for details", " - see the [LICENSE](LICENSE) file for details", ". See LICENSE for details"]

#: ``(licence, line)`` of the notices that stand on a line of their own.
NOTICES = [(_CURRENT.get(x, x), f"SPDX-License-Identifier: {x}") for x in _SPDX] + [
    (licence, f"{subject}{verb} {article}{name}{after}")
    for licence, names in _NAMES.items() for name in names
    for subject in _SUBJECTS for verb in _VERBS for article in ("", "a " if name.startswith("Creative") else "the ") for after in _AFTER
]

_GNU = {"GPL": ("General", ["1", "2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
_BY = "as published by the Free Software Foundation"
_COMPLY = '(the "License"); you may not use this file except in compliance with the License'
#: ``(licence, words)`` of the usual file headers, which run over several lines.
HEADERS = [
    ("Apache-2.0", f"under the Apache License, Version 2.0 {_COMPLY}"),
    ("MPL-1.1", f"subject to the Mozilla Public License Version 1.1 {_COMPLY}"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("LGPL-2.0-or-later", f"under the terms of the GNU Library General Public License {_BY}; either version 2 of the License, or (at your option) any later version"),
]
for _short, (_long, _versions) in _GNU.items():
    for _v in _versions:
        _id, _terms = f"{_short}-{_v if '.' in _v else _v + '.0'}", f"under the terms of the GNU {_long} Public License"
        HEADERS += [
            (f"{_id}-or-later", f"{_terms} {_BY}, either version {_v} of the License, or (at your option) any later version"),
            (f"{_id}-only", f"{_terms} {_BY}, version {_v} of the License"),
            (f"{_id}-only", f"{_terms} version {_v} {_BY}"),
        ]
