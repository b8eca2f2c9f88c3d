"""Templates for license detection: standard license texts, notices and one-line declarations."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference ``text`` for a license, identified by SPDX id. A match must include all ``required`` words."""

    license: str
    text: str
    required: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# GNU licenses as (SPDX id, qualifier before "General Public License", version).
_GNU_LICENSES = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]

# Other licenses as (SPDX id, name, words required for a match).
_NAMED_LICENSES = [
    ("MIT", "the MIT License", "MIT License"),
    ("ISC", "the ISC License", "ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2 Clause"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3 Clause"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2.0"),
    ("Apache-2.0", "the Apache 2.0 License", "Apache 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2.0"),
    ("Unlicense", "the Unlicense", "Unlicense"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
]

# Creative Commons terms and their published combinations and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")


def standard_templates() -> list[Template]:
    """Return templates for common open licenses and the "All rights reserved" notice."""
    templates = [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD.format(third_clause="")),
        Template("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
        Template("Unlicense", _UNLICENSE),
        Template("Apache-2.0", _APACHE_NOTICE, "Apache"),
        Template("MPL-2.0", _MOZILLA_NOTICE, "Mozilla"),
        Template(
            "LicenseRef-All-Rights-Reserved",
            "All rights reserved.",
            "All rights reserved",
        ),
    ]
    named_licenses = list(_NAMED_LICENSES)
    for spdx_id, qualifier, version in _GNU_LICENSES:
        name, required = (
            f"GNU {qualifier} General Public License",
            f"GNU {qualifier} General {version}",
        )
        templates.append(
            Template(spdx_id, _GNU_NOTICE.format(name=name, version=version), required)
        )
        named_licenses += [
            (spdx_id, f"the {name}, version {version}", required),
            (spdx_id, f"the {spdx_id}", spdx_id),
        ]
    for terms in _CC_LICENSES:
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in _CC_VERSIONS:
            names = (
                f"CC {terms} {version}",
                f"Creative Commons {expanded_terms} {version}",
            )
            named_licenses += [(f"CC-{terms}-{version}", name, name) for name in names]

    for spdx_id, name, required in named_licenses:
        templates += [
            Template(spdx_id, f"{verb} under {name}", required)
            for verb in ("Licensed", "Released")
        ]
    spdx_ids = dict.fromkeys(spdx_id for spdx_id, _, _ in named_licenses)
    return templates + [
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id in spdx_ids
    ]
