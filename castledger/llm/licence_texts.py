"""Text templates for licence detection, and synthetic training paragraphs generated from them."""

from __future__ import annotations

import random

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Common names of the public licences in each family.
LICENCE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "New BSD License",
        "BSD-style license",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY 2.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "EPL": ["Eclipse Public License", "EPL-2.0", "EPL-1.0"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ],
    "ISC": ["ISC License", "ISC"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "CC0", "Unlicense", "Creative Commons Zero"],
}

# Excerpts from the licence texts and their standard notices.
CLAUSES = {
    "Apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain.",
    ],
}

# Licence grant phrases, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "under the {}",
    "under a {}",
    "under {}",
    "terms of the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "governed by a {}",
]

FAMILIES = sorted({*LICENCE_NAMES, *CLAUSES})

# Synthetic text that surrounds a notice in the training paragraphs.
_COPYRIGHT_NOTICES = [
    "",
    "",
    "Copyright 2021 Example Press.",
    "(c) 1999 The Authors.",
    "© Example Ltd.",
]
_OPENINGS = [
    "",
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "Text is available",
    "The source code is published",
    "This program is free software: you can redistribute it and/or modify it under the",
]
_CLOSINGS = [
    "",
    "",
    "version 2.",
    "version 3.",
    "See the LICENSE file for details.",
    "unless otherwise noted; additional terms may apply.",
    "you may not use this file except in compliance with the License.",
    "as published by the Free Software Foundation, either version 3 of the License, or any later version.",
]
# Synthetic examples for the unknown class: licences outside the known families, and text that only resembles a notice.
_UNKNOWN_LICENCE_NAMES = [
    "Artistic License",
    "Open Font License",
    "Example Public License",
    "Site License 2.0",
    "same terms",
]
_HARD_NEGATIVES = [
    "The pilot's license was suspended under the new rules.",
    "They studied at MIT and later taught the general public.",
    "The Apache server was released in a new version.",
    "All seats are reserved, and the rights of members are the same.",
    "The gnu grazes on the commons, which are public land.",
    "Permission to use the hall is granted free of charge.",
    "Send a copy by CC to the owner of the domain.",
]


def templates() -> list[tuple[str, str]]:
    """Return the (family, template text) pairs used to confirm predictions."""
    grants = [
        (family, grant.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ]
    return grants + [
        (family, clause) for family, clauses in CLAUSES.items() for clause in clauses
    ]


def generate_training_paragraphs(
    per_family: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``per_family`` notices per family in varied contexts, plus ``3 * per_family`` unknown-class negatives."""
    choose = random.Random(seed).choice

    def generate_grant(names: list[str]) -> str:
        return f"{choose(_OPENINGS)} {choose(GRANT_TEMPLATES).format(choose(names))} {choose(_CLOSINGS)}"

    def generate_notice(family: str) -> str:
        variants = [
            *CLAUSES.get(family, []),
            *(generate_grant([name]) for name in LICENCE_NAMES.get(family, [])),
        ]
        # An open licence takes precedence over the "All rights reserved" statement that often comes before it.
        return f"{choose(_COPYRIGHT_NOTICES)} {choose(['', '', 'All rights reserved.'])} {choose(variants)}"

    def generate_hard_negative() -> str:
        return f"{choose(_COPYRIGHT_NOTICES)} {choose([generate_grant(_UNKNOWN_LICENCE_NAMES), choose(_HARD_NEGATIVES)])}"

    notices = [
        (family, generate_notice(family))
        for family in FAMILIES
        for _ in range(per_family)
    ]
    return notices + [
        (UNKNOWN, generate_hard_negative()) for _ in range(3 * per_family)
    ]
