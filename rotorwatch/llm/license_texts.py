"""Text templates for common licenses and license notices, labeled by SPDX identifier."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A ``text`` that identifies a ``license``, with an optional ``ending`` that may follow it."""

    license: str
    text: str
    ending: str = ""


# Published texts of short permissive licenses, without titles, holders or clause numbers. Each is
# split into parts because the opening identifies the license and is often all a document quotes.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
JSON_CLAUSE = """
The Software shall be used for Good, not Evil.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
BSD_AUTHOR_CLAUSE = """
The name of the author may not be used to endorse or promote products derived from this software
without specific prior written permission.
"""
BSD_ADVERTISING_CLAUSE = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ZLIB_DISCLAIMER = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.
"""
ZLIB = """
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions.
"""
ZLIB_RESTRICTIONS = """
The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required. Altered source versions must be plainly
marked as such, and must not be misrepresented as being the original software. This notice may not
be removed or altered from any source distribution.
"""

# Published GNU license versions, and Creative Commons variants and versions.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_STATEMENT_TEMPLATES = (
    LicenseTemplate("MIT", MIT, MIT_DISCLAIMER),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("MIT", "under the terms of the MIT License"),
    LicenseTemplate("ISC", ISC, ISC_DISCLAIMER),
    LicenseTemplate("ISC", "under the ISC License"),
    LicenseTemplate("BSD-2-Clause", BSD_TWO_CLAUSES, BSD_DISCLAIMER),
    LicenseTemplate("BSD-2-Clause", "under the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE, BSD_DISCLAIMER),
    LicenseTemplate(
        "BSD-3-Clause", BSD_TWO_CLAUSES + BSD_AUTHOR_CLAUSE, BSD_DISCLAIMER
    ),
    LicenseTemplate("BSD-3-Clause", "under the BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", "under the Apache 2.0 License"),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate("Zlib", ZLIB, ZLIB_RESTRICTIONS),
    LicenseTemplate("Zlib", ZLIB_DISCLAIMER + ZLIB, ZLIB_RESTRICTIONS),
    LicenseTemplate("BSL-1.0", "Boost Software License, Version 1.0"),
    LicenseTemplate("EPL-2.0", "Eclipse Public License 2.0"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License, v. 2.0"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License Version 2.0"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    LicenseTemplate("GFDL-1.2", "GNU Free Documentation License, Version 1.2"),
    LicenseTemplate("GFDL-1.3", "GNU Free Documentation License, Version 1.3"),
    LicenseTemplate("ODbL-1.0", "opendatacommons.org/licenses/odbl/1.0"),
    LicenseTemplate("OGL-UK-3.0", "Open Government Licence v3.0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(identifier, notice)
        for identifier, name, version in _GNU
        for notice in (
            f"{name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, "
            f"either version {version} of the License",
        )
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", notice)
        for code, name in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
        for title in [
            name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
        ]
        for notice in (
            f"under CC {code} {version}",
            f"Creative Commons {title} {version}",
            f"creativecommons.org/licenses/{code.lower()}/{version}",
        )
    ),
)

# Each license above can also be declared with just an SPDX identifier tag, as in source files.
_SPDX_TEMPLATES = tuple(
    LicenseTemplate(identifier, f"SPDX-License-Identifier: {identifier}")
    for identifier in dict.fromkeys(
        template.license for template in _STATEMENT_TEMPLATES
    )
)

# Licenses that add one restriction to a permissive license and would otherwise be mistaken for it.
_LOOKALIKE_TEMPLATES = (
    LicenseTemplate("JSON", MIT + JSON_CLAUSE, MIT_DISCLAIMER),
    *(
        LicenseTemplate(
            "BSD-4-Clause",
            BSD_TWO_CLAUSES + BSD_ADVERTISING_CLAUSE + last_clause,
            BSD_DISCLAIMER,
        )
        for last_clause in (BSD_THIRD_CLAUSE, BSD_AUTHOR_CLAUSE)
    ),
)

TEMPLATES = _STATEMENT_TEMPLATES + _SPDX_TEMPLATES + _LOOKALIKE_TEMPLATES
