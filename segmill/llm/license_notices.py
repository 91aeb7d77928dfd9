"""Notice templates and distinguishing clauses for common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A ``text`` that declares a ``license``. Its ``terms`` are permissive, copyleft or restricted.

    ``terms`` is "unstated" for a preamble shared by a license family, since later clauses determine the terms.
    """

    license: str
    terms: str
    text: str


# Declarations and distinguishing clauses of public licenses, keyed by SPDX identifier (or family name) and terms.
_NOTICE_TEXTS = {
    ("Apache-2.0", "permissive"): (
        "under the Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
        "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
        "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such "
        "Derivative Works in Source or Object form",
    ),
    ("BSD", "unstated"): (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    # Each BSD license includes all clauses of the shorter variants, so match on what follows the second clause.
    ("BSD-2-Clause", "permissive"): (
        "provided with the distribution. THIS SOFTWARE IS PROVIDED",
    ),
    ("BSD-3-Clause", "permissive"): (
        "provided with the distribution. 3. Neither the name",
        "provided with the distribution. Neither the name",
        "with the distribution. 3. The name of the author",
        "with the distribution. The name of the author",
    ),
    ("BSD-4-Clause", "permissive"): (
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement",
    ),
    ("CC0-1.0", "permissive"): ("CC0 1.0 Universal",),
    ("ISC", "permissive"): (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("MIT", "permissive"): (
        "under the MIT License",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom "
        "the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software. THE "
        "SOFTWARE IS PROVIDED 'AS IS', WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
        "OR OTHER DEALINGS IN THE SOFTWARE",
    ),
    ("MIT-style", "unstated"): (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("Unlicense", "permissive"): (
        "This is free and unencumbered software released into the public domain",
    ),
    ("AGPL-3.0", "copyleft"): ("GNU Affero General Public License",),
    ("GPL", "copyleft"): (
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("GPL-2.0", "copyleft"): ("GNU General Public License, version 2",),
    ("GPL-3.0", "copyleft"): ("GNU General Public License, version 3",),
    ("LGPL", "copyleft"): ("GNU Lesser General Public License",),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    ("Commons-Clause", "restricted"): (
        "the License does not grant to you, the right to Sell the Software",
    ),
    ("JSON", "restricted"): ("The Software shall be used for Good, not Evil",),
    ("Proprietary", "restricted"): ("All rights reserved",),
}

# Creative Commons 4.0 licenses as (code, name, terms).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

NOTICES = (
    *(
        Notice(name, terms, text)
        for (name, terms), texts in _NOTICE_TEXTS.items()
        for text in texts
    ),
    *(
        Notice(f"CC-{code}-4.0", terms, text)
        for code, name, terms in _CREATIVE_COMMONS
        for text in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
)
