"""Reference texts used to train the licence classifier and confirm its predictions."""

# Licence names and identifiers as they appear in notices, by family.
LICENCE_NAMES = {
    "MIT": ["MIT License", "Expat License", "License: MIT", "License-Identifier: MIT"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0 license",
        "License-Identifier: Apache-2.0",
    ],
    "BSD": ["BSD License", "BSD-style license", "BSD-3-Clause", "BSD-2-Clause"],
    "ISC": ["ISC License", "License-Identifier: ISC"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "EPL": ["Eclipse Public License", "EPL-2.0", "EPL-1.0"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-3.0",
        "LGPL-2.1",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "AGPL-3.0",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ],
    "CC-BY-SA": ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "public-domain": [
        "CC0 1.0",
        "CC0 Public Domain Dedication",
        "Creative Commons Zero",
    ],
}

# Notice templates, each formatted with a licence name.
NOTICE_TEMPLATES = [
    "{}",
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Text is available under the {}; additional terms may apply.",
    "This software is distributed under the terms of the {}. See the LICENSE file for details.",
    "Copyright (c) the authors. All rights reserved. Use of this source code is governed by the {}.",
]

# Standard clauses that identify a licence family without naming it.
LICENCE_CLAUSES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "Apache": ["www.apache.org/licenses/LICENSE-2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ],
}

# Examples of the unknown class: licences outside the supported families, and unrelated text with similar vocabulary.
OTHER_LICENCE_NAMES = [
    "Artistic License, Version 2.0",
    "Boost Software License",
    "Microsoft Public License",
    "Open Database License",
    "Open Government Licence, version 3",
    "same license as before",
]
HARD_NEGATIVES = [
    "Drivers must carry a license at all times.",
    "The museum is open to the general public.",
    "She studied at MIT and later taught there.",
    "The Apache web server released version 2.0 that year.",
    "A gnu is a large antelope.",
    "All seats are reserved, and all guests have the same rights.",
    "Creative people met on the commons.",
    "Permission was granted to use the hall free of charge.",
    "The domain is open to the public.",
    "Copyright law differs between countries.",
    "This software reads the source code from a file.",
    "Send it by mail and cc the authors.",
]

# Words that carry no signal on their own.
STOP_WORDS = "a all an and any are as at be by c for from in is it of on or shall that the this to was with".split()
