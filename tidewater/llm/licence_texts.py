"""Known licence notices and full licence texts, by SPDX identifier.

Long texts lie in ``licence_files``. A licence is often kept without its title,
or without the advice on how to apply it, so each such wording is listed too.
"""

from __future__ import annotations

import re
from importlib.resources import files

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_BSD_CONDITIONS = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of {owner} nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.""",
]
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{conditions}
THIS SOFTWARE IS PROVIDED BY THE {holders} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE {holder} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_SHORT_TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _WARRANTY),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
]
_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
_TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "BSD License"],
}


def _bsd_texts() -> list[tuple[str, str]]:
    """Both licences with numbered and plain conditions, in the words of owners and of the university."""
    found = []
    for holders, holder, owner in [("COPYRIGHT HOLDERS", "COPYRIGHT OWNER", "the copyright holder"),
                                   ("REGENTS", "REGENTS", "the University")]:
        for name, count in (("BSD-2-Clause", 2), ("BSD-3-Clause", 3)):
            for mark in ("{}. ", "* "):
                conditions = "\n".join(mark.format(i + 1) + _BSD_CONDITIONS[i].format(owner=owner) for i in range(count))
                found.append((name, _BSD.format(conditions=conditions, holders=holders, holder=holder)))
    return found


def _titled(licence: str, text: str) -> list[str]:
    """A short text alone and under each title, with and without the reservation that often follows."""
    return [f"{title}\n{rights}\n{text}" for title in ["", *_TITLES[licence]] for rights in ("", "All rights reserved.")]


def _wordings(text: str) -> list[str]:
    """A long text with and without its title, its closing advice and the place for an owner's name."""
    text = text.strip()
    ends = [text, re.sub(r"(?m)^ *Copyright \[yyyy\].*$", "", text)]
    for closing in (r"(?m)^ *(APPENDIX|ADDENDUM|How to Apply|Exhibit A)\b", r"(?m)^ *END OF TERMS AND CONDITIONS"):
        ends += [text[:found.start()] for found in re.finditer(closing, text)]
    return list(dict.fromkeys(part for end in ends for part in (
        end, end.partition("\n")[2], re.split(r"\n\s*\n", end, maxsplit=1)[-1])))


def known_licences() -> list[tuple[str, str]]:
    """``(identifier, text)`` of every known notice and of every wording of the full texts."""
    short = [(name, titled) for name, text in _SHORT_TEXTS + _bsd_texts() for titled in _titled(name, text)]
    long = [(file.name.removesuffix(".txt"), text) for file in files(__package__).joinpath("licence_files").iterdir()
            for text in _wordings(file.read_text("utf-8"))]
    return _NOTICES + short + long
