"""Standard text of common licences and licence notices, by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a licence. ``form`` indicates whether it is a notice, a clause or the full text."""

    licence: str
    form: str
    text: str


# Opening phrases and licence names that are combined into one-sentence notices.
NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
LICENCE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:
"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.
"""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.
"""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License.
"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version.
"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

TEMPLATES = (
    *(
        Template(licence, "notice", f"{opening} {name}.")
        for licence, names in LICENCE_NAMES.items()
        for name in names
        for opening in NOTICE_OPENINGS
    ),
    Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved."),
    Template("AGPL-3.0", "clause", _GNU_HEADER.format("Affero General", "3")),
    Template("Apache-2.0", "clause", _APACHE_HEADER),
    Template("BSD-3-Clause", "clause", _BSD_ENDORSEMENT),
    Template("GPL-2.0", "clause", _GNU_HEADER.format("General", "2")),
    Template("GPL-3.0", "clause", _GNU_HEADER.format("General", "3")),
    Template("ISC", "clause", _ISC_GRANT),
    Template("LGPL-2.1", "clause", _GNU_HEADER.format("Lesser General", "2.1")),
    Template("LGPL-3.0", "clause", _GNU_HEADER.format("Lesser General", "3")),
    Template("MIT", "clause", _MIT_GRANT),
    Template("MPL-2.0", "clause", _MPL_HEADER),
    Template("Unlicense", "clause", _UNLICENSE_OPENING),
    Template("BSD-2-Clause", "full text", _BSD_GRANT + _BSD_DISCLAIMER),
    Template(
        "BSD-3-Clause", "full text", _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    Template("MIT", "full text", _MIT_GRANT + _MIT_TERMS),
)
