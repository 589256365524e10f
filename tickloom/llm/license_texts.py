"""Licence names, grants and non-granting mentions used to train the classifier and validate its predictions."""

UNKNOWN = "unknown"

# Name variants for each licence family.
NAMES = {
    "MIT": [
        "the MIT License",
        "the MIT licence",
        "the Expat License",
        "an MIT-style license",
    ],
    "ISC": ["the ISC License"],
    "Apache": [
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache Software License",
        "Apache 2.0",
    ],
    "BSD": [
        "the BSD License",
        "the BSD 3-Clause License",
        "the Simplified BSD licence",
        "a BSD-style license",
    ],
    "Artistic": ["the Artistic License", "the Artistic License 2.0"],
    "MPL": [
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "the MPL",
    ],
    "EPL": ["the Eclipse Public License", "the Eclipse Public License v1.0", "the EPL"],
    "GPL": [
        "the GNU General Public License",
        "the GNU General Public Licence v3",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
        "LGPLv3",
    ],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "AGPLv3"],
    "GFDL": ["the GNU Free Documentation License", "the GNU FDL", "the GFDL"],
    "CC-BY": [
        "CC BY 4.0",
        "a CC BY license",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "the Creative Commons Attribution-ShareAlike 3.0 Unported License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "the Creative Commons Attribution-NoDerivs License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "a CC BY-NC-ND licence",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
        "a Creative Commons Attribution-Non-Commercial-NoDerivs 3.0 Unported License",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0", "the Unlicense"],
    # Licences outside these families, included so that similar names are not misclassified.
    UNKNOWN: [
        "the European Union Public Licence",
        "the Common Development and Distribution License, Version 1.0",
        "the Microsoft Public License",
        "the Server Side Public License, v. 1",
        "the Business Source License 1.1",
        "the Boost Software License",
        "the SIL Open Font License",
        "the Open Data Commons Attribution License",
        "a commercial license",
        "one or more contributor license agreements",
    ],
}

# SPDX short identifiers.
IDENTIFIERS = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD", "BSD-3-Clause"],
    "Artistic": ["Artistic-2.0"],
    "MPL": ["MPL-2.0"],
    "EPL": ["EPL-2.0"],
    "GPL": ["GPL-2.0", "GPL-3.0-only", "GPL-2.0-or-later"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0-or-later"],
    "AGPL": ["AGPL-3.0", "AGPL-3.0-only"],
    "GFDL": ["GFDL-1.3"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "CC-BY-ND": ["CC-BY-ND-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0", "CC-BY-NC-ND-4.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
    UNKNOWN: ["EUPL-1.2", "CDDL-1.0", "Zlib", "BUSL-1.1", "other"],
}

# Token sequences that identify each family. 0 matches any number. "mit" needs context, as it is also a German word.
TEMPLATES = {
    "MIT": "mit license, mit licence, mit licensed, mit style, license mit, licence mit, identifier mit, under mit, "
    "or mit, and mit, expat license",
    "ISC": "isc",
    "Apache": "apache license, apache licence, apache software license, apache 0",
    "BSD": "bsd",
    "Artistic": "artistic license, artistic 0",
    "MPL": "mozilla public, mpl",
    "EPL": "eclipse public, epl",
    "GPL": "gnu general public, gpl, gplv2, gplv3",
    "LGPL": "lesser general public, library general public, lesser gpl, lgpl, lgplv2, lgplv3",
    "AGPL": "affero general public, affero gpl, agpl, agplv3",
    "GFDL": "gnu free documentation, gnu fdl, gfdl",
    "CC-BY": "cc by, creative commons attribution",
    "CC-BY-SA": "cc by sa, creative commons attribution sharealike, creative commons attribution share alike",
    "CC-BY-ND": "cc by nd, creative commons attribution noderivatives, creative commons attribution noderivs, "
    "creative commons attribution no derivatives",
    "CC-BY-NC": "cc by nc, creative commons attribution noncommercial, creative commons attribution non commercial",
    "public-domain": "cc0, unlicense, into the public domain, to the public domain",
}

# Distinctive sentences from licence texts and proprietary notices. Each is also used as a template.
SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file",
        "Proprietary and confidential",
    ],
}

# Subjects, verbs and negations used to generate licence notices.
SUBJECTS = [
    "This work",
    "This project",
    "This code",
    "This software",
    "The library",
    "The content",
    "Our data",
    "It",
]
_VERBS = [
    "licensed under",
    "released under",
    "published under",
    "distributed under the terms of",
    "available under",
]
_VERBS += [
    "made available under",
    "provided under",
    "governed by",
    "covered by",
    "subject to",
]
_NEGATIONS = ["is not", "was not", "is no longer", "was never", "isn't"]

# Common phrases that grant a licence by name. The last three are licence headings.
GRANTS = [
    *(
        f"{{subject}} {copula} {verb} {{}}"
        for copula in ("is", "was")
        for verb in _VERBS
    ),
    "Licensed under {}",
    "Released under {}",
    "Published under {}",
    "Distributed under {}. See LICENSE for more information",
    "Distributed under the terms of {}",
    "This project is licensed under the terms of {}",
    "The code in this repository is released under {}",
    "Text is available under {}; additional terms may apply",
    "Except where otherwise noted, content on this site is licensed under {}",
    "Unless stated otherwise, all images are provided under {}",
    "The author has published this book under {}, so you are free to share it",
    "This is an open access article distributed under the terms of {}",
    "The data is provided under the terms and conditions of {}",
    "Use of this source code is governed by {} that can be found in the LICENSE file",
    "Your use of this material is governed by {}",
    "This Source Code Form is subject to the terms of {}",
    "The contents of this file are subject to {}",
    "All files in this directory are covered by {}",
    "This program and the accompanying materials are made available under the terms of {}",
    "Licensed under {}; you may not use this file except in compliance with the License",
    "You may use, distribute and modify this code under the terms of {}",
    "Permission is granted to copy, distribute and/or modify this document under the terms of {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of {} as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "{} Version 2, June 1991",
    "{} Version 1.0",
    "{}",
]

# Dual-licence grants, and file tags with one or two licence identifiers.
DUAL_LICENSE_GRANTS = [
    "Dual licensed under {} and {}",
    "Licensed under either {} or {}",
    "Released under {} or {}",
]
TAGS = [
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licence: {}",
    "Licensed under {}",
    "{} licensed",
]
DUAL_LICENSE_TAGS = [
    "SPDX-License-Identifier: {} OR {}",
    "SPDX-License-Identifier: {} AND {}",
    "License: {} or {}",
]

# Synthetic sentences that mention a licence without granting it.
MENTIONS = [
    *(
        f"{{subject}} {negation} {verb} {{}}"
        for negation in _NEGATIONS
        for verb in _VERBS
    ),
    "It is compatible with {}",
    "Our terms are not compatible with {}",
    "Unlike {}, it has no patent clause",
    "This license, unlike {}, forbids resale",
    "What is the difference between {} and other licenses?",
    "What does {} allow, and which should I choose?",
    "This article explains {} and its history",
    "The talk explains why companies avoid {}",
    "If you want that, use {} instead of this License",
    "We recommend {} instead",
    "You may link or combine it with a work licensed under {}",
    "Can I combine my code with a library under {}?",
    "Critics of {} call it too strict",
    "A court upheld {} last year",
    "Many lawyers have read {} and disagree about it",
    "He wrote {} with two colleagues",
    "The book compares {} with the alternatives",
    "Nobody in the room had heard of {}",
]

# Synthetic hard negatives that share vocabulary with licence notices, and boilerplate that often surrounds a notice.
COUNTEREXAMPLES = [
    "She renewed her driving license at the public office",
    "Researchers at MIT released a new study of the work",
    "The Apache helicopter flew under the bridge",
    "The general public is not permitted in the reserved seats",
    "All human rights are subject to international law",
    "The gnu is a large antelope distributed across the south",
    "The House of Commons published the terms of a creative industries bill",
    "He is a licensed pilot under the age of thirty",
    "Version 2.0 of the software was released under great pressure",
    "The public library has a free copy of this publication",
    "The server runs on BSD and Linux",
    "The club won the EPL this season",
    "The letters were leaked into the public domain by a clerk",
    "The film takes some artistic license with the facts",
]
BOILERPLATE = [
    "Copyright (c) 2020 The Authors",
    "Copyright 2004-2019 Example Inc. and contributors",
    "See the file COPYING for details",
    "provided that the following conditions are met",
    "You may obtain a copy of the License at https://example.org/licenses",
    "version 3",
    "v. 2.0",
    "Photo by a friend",
]
