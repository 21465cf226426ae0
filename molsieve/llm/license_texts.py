"""Texts of known licences and licence notices, with the names they are known by.

``license_files`` holds full texts, each in a file named after its licence; what
follows a ``_`` in the name tells editions of one text apart.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_SHORT_TEXTS = [
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n" + _MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n" + _MIT_GRANT),
    ("ISC", _ISC_GRANT + "\n" + _ISC_WARRANTY),
    ("ISC", "ISC License\n" + _ISC_GRANT + "\n" + _ISC_WARRANTY),
    ("BSD-2-Clause", _BSD_START + "\n" + _BSD_WARRANTY),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + _BSD_START + "\n" + _BSD_WARRANTY),
    ("BSD-3-Clause", "\n".join([_BSD_START, _BSD_NAMES, _BSD_WARRANTY])),
    ("BSD-3-Clause", "\n".join(["BSD 3-Clause License", _BSD_START, _BSD_NAMES, _BSD_WARRANTY])),
]

_TERMS_END = "END OF TERMS AND CONDITIONS"
# The publisher of the GNU licences moved; copies of its licences name any of these addresses.
_ADDRESS = r"(?:51 Franklin|59 Temple|675 Mass)[^<>()]{0,70}?USA"
_ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
              "675 Mass Ave, Cambridge, MA 02139, USA")

_NOTICE_STARTS = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
                  "This software is licensed under", "This project is licensed under", "This program is licensed under")
_GNU_LICENSES = [("GPL", "General Public License", ("1", "2", "3")), ("LGPL", "Lesser General Public License", ("2.1", "3")),
                 ("LGPL", "Library General Public License", ("2",)), ("AGPL", "Affero General Public License", ("3",)),
                 ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3"))]
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _full_texts() -> list[tuple[str, str]]:
    """The texts of ``license_files``, with and without the advice behind their terms, with each address of the publisher."""
    found = []
    for file in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(_TERMS_END)
        for version in {text, terms + end}:
            found += [(name, changed) for changed in {version, *(re.sub(_ADDRESS, a, version) for a in _ADDRESSES)}]
    return found


def _named_licenses() -> list[tuple[str, str]]:
    """Licences as notices name them."""
    named = [("MIT", "the MIT License"), ("ISC", "the ISC License"), ("BSD-2-Clause", "the BSD 2-Clause License"),
             ("BSD-3-Clause", "the BSD 3-Clause License"), ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "CC0 1.0 Universal")]
    for short, full, versions in (("Apache", "Apache License", ("1.1", "2.0")), ("MPL", "Mozilla Public License", ("1.1", "2.0"))):
        named += [(f"{short}-{v}", f"the {full}{mark}{v}") for v, mark in product(versions, (", Version ", " ", " v", " v. "))]
    for short, full, versions in _GNU_LICENSES:
        for v, title in product(versions, (f"GNU {full}", f"GNU {short}", short)):
            name = f"{short}-{v if '.' in v else v + '.0'}"
            for number, mark in product({v, name.split("-")[1]}, (", version ", " ", " v", "v")):
                named += [(name, f"the {title}{mark}{number}"), (f"{name}-or-later", f"the {title}{mark}{number} or later"),
                          (f"{name}-or-later", f"the {title}{mark}{number} or any later version"),
                          (f"{name}-or-later", f"the {title}{mark}{number} or (at your option) any later version")]
    for (short, full), v in product(_CREATIVE_COMMONS.items(), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        scope = {"3.0": " Unported", "4.0": " International"}.get(v, "")
        named += [(f"CC-{short}-{v}", text) for text in (
            f"CC {short} {v}", f"a Creative Commons {full} {v}{scope} License", f"the Creative Commons {full} {v}{scope} License",
            f"a Creative Commons {full} {v} License", f"the Creative Commons {full} {v} License")]
    return named


def known_licenses() -> list[tuple[str, str]]:
    """Names and texts of all known licences and notices."""
    notices = [(name, f"{start} {text}") for start, (name, text) in product(_NOTICE_STARTS, _named_licenses())]
    return _SHORT_TEXTS + _full_texts() + notices
