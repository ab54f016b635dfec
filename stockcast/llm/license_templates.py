"""Text templates that the license scanner uses to identify each license family."""

# Names used in notices for each family's licenses.
LICENSE_NAMES = {
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "the AGPL"],
    "Apache": [
        "the Apache License",
        "the Apache 2.0 license",
        "the Apache Software License",
    ],
    "BSD": [
        "the BSD License",
        "the BSD 2-Clause License",
        "the BSD 3-Clause License",
        "a BSD-style license",
    ],
    "CC-BY": [
        "CC BY",
        "a Creative Commons Attribution",
        "the Creative Commons Attribution",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
        "a Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": ["CC BY-ND", "a Creative Commons Attribution-NoDerivatives"],
    "CC-BY-SA": [
        "CC BY-SA",
        "a Creative Commons Attribution-ShareAlike",
        "the Creative Commons Attribution-ShareAlike",
    ],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "ISC": ["the ISC License"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    "MIT": ["the MIT License", "the MIT Licence"],
    "MPL": ["the Mozilla Public License", "the MPL"],
    "public-domain": ["CC0", "the Unlicense"],
}

# SPDX identifiers for each family.
SPDX_IDENTIFIERS = {
    "AGPL": ["AGPL-3.0"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "CC-BY-ND": ["CC-BY-ND-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "GPL": ["GPL-2.0", "GPL-3.0"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0"],
    "MIT": ["MIT"],
    "MPL": ["MPL-2.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# Excerpts from the license texts and their standard headers.
PASSAGES = {
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ],
}

# License-independent boilerplate that precedes and follows "under <name>" in a notice.
NOTICE_PREFIXES = [
    "Licensed",
    "Released",
    "Distributed",
    "Text is available",
    "This work is licensed",
    "This project is published",
    "This program is free software: you can redistribute it and/or modify it",
    "Copyright (c) the authors. All rights reserved. Licensed",
]
NOTICE_SUFFIXES = [
    "",
    "version 2.0",
    "version 3",
    "4.0",
    "4.0 International License",
    "See the LICENSE file for details",
    "as published by the Free Software Foundation, either version 3 of the License, or any later version",
]

# Synthetic sentences that resemble notices but declare none of these licenses.
HARD_NEGATIVES = [
    "The driving license was suspended under the new law",
    "The pub is licensed to sell alcohol under the terms of its lease",
    "The prisoner was released under the supervision of the court",
    "They studied at MIT and later ran an Apache web server on BSD",
    "The general public is admitted free of charge",
    "All seats are reserved and the rights of passengers are protected",
    "Permission to park is granted to any person with a permit",
    "The creative use of the commons was debated in public",
    "This work is licensed under the Example Company License, version 2.0",
    "Licensed under the terms of a separate agreement",
    "SPDX-License-Identifier: LicenseRef-Example",
]


def templates() -> list[tuple[str, str]]:
    """Return all (family, template text) pairs used to confirm a finding."""
    formats = [
        ("under {}", LICENSE_NAMES),
        ("under the terms of {}", LICENSE_NAMES),
        ("SPDX-License-Identifier: {}", SPDX_IDENTIFIERS),
    ]
    return [
        (family, fmt.format(text))
        for fmt, texts_by_family in [*formats, ("{}", PASSAGES)]
        for family, texts in texts_by_family.items()
        for text in texts
    ]
