"""Text templates for common licences and their standard notices, keyed by SPDX identifier."""

_BSD_SOURCE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
"""
_BSD_BINARY = """
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
"""
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""
# Maps Creative Commons licence codes to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_LICENCE_TEXTS = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3."
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ],
    "BSD-2-Clause": [_BSD_SOURCE + _BSD_BINARY, _BSD_BINARY],
    "BSD-3-Clause": [_BSD_SOURCE + _BSD_BINARY + _BSD_ENDORSEMENT, _BSD_ENDORSEMENT],
    **{
        f"CC-{code}-4.0": [
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        ]
        for code, name in _CREATIVE_COMMONS.items()
    },
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _GPL_HEADER.format(2),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _GPL_HEADER.format(3),
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3."
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT_GRANT,
        _MIT_GRANT + _MIT_DISCLAIMER,
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# Source files often declare their licence with only an SPDX tag.
TEMPLATES: dict[str, list[str]] = {
    licence: [*texts, f"SPDX-License-Identifier: {licence}"]
    for licence, texts in _LICENCE_TEXTS.items()
}

# Maps a licence to one that contains its full text. If both match, only the latter is reported.
CONTAINED_IN = {"BSD-2-Clause": "BSD-3-Clause"}
