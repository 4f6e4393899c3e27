"""Known licence texts: full texts, standard headers, and notices that name a licence.

Long licences lie as published in ``license_files``, named by SPDX identifier.
"""

from __future__ import annotations

from importlib.resources import files

# Published texts, without their copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
{ISC_WARRANTY}"""
ZERO_BSD = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.
{ISC_WARRANTY}"""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

# Names that notices use for each licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache 2.0 license"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL version 3"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
} | {f"CC-{short}-{version}": [f"CC {short} {version}", f"Creative Commons {name} {version} International License",
                               f"Creative Commons {name} {version} License"]
     for short, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                         "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                         "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
     for version in ("3.0", "4.0")}

FULL_TEXTS = [("MIT", MIT), ("ISC", ISC), ("0BSD", ZERO_BSD), ("BSD-2-Clause", f"{BSD_CONDITIONS}\n{BSD_WARRANTY}"),
              ("BSD-3-Clause", f"{BSD_CONDITIONS}\n{BSD_THIRD}\n{BSD_WARRANTY}"), ("Zlib", ZLIB)]
TITLES = {"MIT": "MIT License", "ISC": "ISC License", "0BSD": "BSD Zero Clause License", "BSD-2-Clause": "BSD 2-Clause License",
          "BSD-3-Clause": "BSD 3-Clause License", "Zlib": "zlib License"}

LAST_LINE = "END OF TERMS AND CONDITIONS"  # what follows tells how to apply the licence and is often left out


def long_texts() -> list[tuple[str, str]]:
    """Licences of ``license_files``, whole and without what follows their terms."""
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
             for file in files("termsift.llm").joinpath("license_files").iterdir() if file.name.endswith(".txt")]
    return texts + [(spdx, text[:text.index(LAST_LINE) + end]) for spdx, text in texts if LAST_LINE in text for end in (0, len(LAST_LINE))]


def gnu_headers(kind: str, version: str, work: str) -> list[str]:
    """The standard header of a GNU licence: its first paragraph, the first two, and all with either ending."""
    name = f"GNU {kind}General Public License"
    grant = f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
    warranty = f"""This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
    copy = f"You should have received a copy of the {name} along with this {work}"
    return [grant, f"{grant}\n{warranty}", f"{grant}\n{warranty}\n{copy}. If not, see <https://www.gnu.org/licenses/>.",
            f"""{grant}\n{warranty}\n{copy}; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor,
Boston, MA 02110-1301 USA."""]


APACHE_LINE = 'Licensed under the Apache License, Version 2.0 (the "License");'
APACHE_USE = f"{APACHE_LINE} you may not use this file except in compliance with the License."
MPL_LINE = "This Source Code Form is subject to the terms of the Mozilla Public"
HEADERS = [
    ("Apache-2.0", APACHE_LINE), ("Apache-2.0", APACHE_USE),
    ("Apache-2.0", f"""{APACHE_USE} You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""),
    ("MPL-2.0", MPL_LINE), ("MPL-2.0", f"{MPL_LINE} License, v. 2.0."),
    ("MPL-2.0", f"""{MPL_LINE} License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""),
    *((spdx, header) for spdx, kind, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                                 ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
      for work in ("program", "library") for header in gnu_headers(kind, version, work))]

LICENSES = [*FULL_TEXTS, *long_texts(), *HEADERS, *((spdx, f"{TITLES[spdx]}\n{text}") for spdx, text in FULL_TEXTS),
            *((spdx, f"Licensed under the {name}") for spdx, names in NAMES.items() for name in names),
            *((spdx, f"SPDX-License-Identifier: {spdx}{suffix}") for spdx in NAMES
              for suffix in (("", "-only", "-or-later") if "GPL" in spdx else ("",))),
            ("all-rights-reserved", "All rights reserved.")]
