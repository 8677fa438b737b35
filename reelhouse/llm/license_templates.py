"""Templates for common licenses: names, standard notices and short license texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """A license template. A match must contain every word in ``essential``, such as a version."""

    license: str
    kind: str
    text: str
    essential: str = ""


# Published text of the licenses and notices that are short enough to be quoted in full.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# SPDX identifiers mapped to the license names used in prose.
_LICENSE_NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero"),
    "GFDL": ("GNU Free Documentation License",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License", "the MIT Licence", "under MIT License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": ("under the Unlicense",),
    "LicenseRef-all-rights-reserved": ("All rights reserved",),
    "LicenseRef-public-domain": ("released into the public domain",),
}

# GNU license families mapped to their distinguishing word and versions.
_GNU_FAMILIES = {
    "GPL": ("", ("2.0", "3.0")),
    "LGPL": ("Lesser", ("2.1", "3.0")),
    "AGPL": ("Affero", ("3.0",)),
}

# Creative Commons license variants and versions.
_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def standard_templates() -> list[Template]:
    templates = [
        Template("MIT", "text", _MIT, "sublicense"),
        Template("ISC", "text", _ISC, "fee"),
        Template(
            "BSD-2-Clause", "text", _BSD.format(third_clause=""), "redistributions"
        ),
        Template(
            "BSD-3-Clause",
            "text",
            _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
            "endorse",
        ),
        Template("Unlicense", "notice", _UNLICENSE, "unencumbered"),
        Template("Apache-2.0", "notice", _APACHE_NOTICE, "Apache 2"),
        Template("MPL-2.0", "notice", _MOZILLA_NOTICE, "Mozilla 2"),
        *(
            _name_template(license, name)
            for license, names in _LICENSE_NAMES.items()
            for name in names
        ),
        *_gnu_templates(),
        *_cc_templates(),
    ]
    licenses = sorted({template.license for template in templates})
    tags = ((license, f"SPDX-License-Identifier: {license}") for license in licenses)
    return templates + [Template(license, "tag", tag, tag) for license, tag in tags]


def _name_template(license: str, name: str) -> Template:
    return Template(license, "name", name, essential=name)


def _gnu_templates() -> Iterator[Template]:
    for family, (variant, versions) in _GNU_FAMILIES.items():
        name = f"GNU {variant} General Public License"
        yield _name_template(family, name)
        for version in versions:
            license = f"{family}-{version}"
            short_version = version.removesuffix(".0")
            notice = _GNU_NOTICE.format(name=name, version=short_version)
            yield Template(license, "notice", notice, f"GNU {variant} {short_version}")
            yield _name_template(license, f"{name}, version {short_version}")
            yield _name_template(license, f"{name} v{short_version}")
            yield _name_template(license, f"GNU {family} v{short_version}")


def _cc_templates() -> Iterator[Template]:
    for code, conditions in _CC_VARIANTS.items():
        for version in _CC_VERSIONS:
            license = f"CC-{code}-{version}"
            yield _name_template(license, f"CC {code} {version}")
            yield _name_template(license, f"Creative Commons {conditions} {version}")
            yield _name_template(
                license, f"creativecommons.org/licenses/{code}/{version}"
            )
