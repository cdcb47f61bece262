"""Built-in licence catalogue, keyed by SPDX identifier.

Short licences and standard notices are stored as text, and common long licences as digests. To
detect other licences, pass a catalogue such as the SPDX licence list to `scan_licences`.
"""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software"""
_MIT_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

FULL_TEXTS = {
    "MIT": _MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER,
    "MIT-0": _MIT_GRANT + _MIT_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_TWO_CLAUSES + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
}

# Canonical SHA-256 digests of the long licences, computed by `scan_licences` from the texts in
# Debian's common-licenses directory. Regenerate them whenever the canonical form changes.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "Artistic-1.0-Perl": "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    "CC0-1.0": "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf",
    "GFDL-1.2": "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    "GFDL-1.3": "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    "GPL-1.0": "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
    "GPL-2.0": "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    "GPL-3.0": "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    "LGPL-2.0": "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}
# Digests up to "END OF TERMS AND CONDITIONS", since projects often omit the appendix after it.
TERMS_DIGESTS = {
    "Apache-2.0": "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    "GPL-1.0": "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    "GPL-2.0": "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    "GPL-3.0": "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    "LGPL-2.0": "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    "LGPL-2.1": "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
}

# Aliases used for each licence in titles and one-line notices, in addition to its identifier.
LICENCE_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MIT-0": ["MIT No Attribution"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Zlib": ["zlib License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
}
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
]
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def built_in_licences() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for all built-in licence texts and notice variants."""
    entries = [(RIGHTS_RESERVED, "All rights reserved."), *FULL_TEXTS.items()]
    for licence_id, aliases in LICENCE_NAMES.items():
        entries.append((licence_id, f"SPDX-License-Identifier: {licence_id}"))
        for name in [
            article + name
            for name in (licence_id, *aliases)
            for article in ("", "the ", "a ")
        ]:
            entries += [(licence_id, f"{prefix} {name}") for prefix in NOTICE_PREFIXES]
            if licence_id in FULL_TEXTS:
                entries.append((licence_id, f"{name}\n\n{FULL_TEXTS[licence_id]}"))
    return entries
