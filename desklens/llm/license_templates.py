"""Licence notice templates, grouped by licence family."""

from itertools import product

# Grant phrases that precede the licence name in a notice.
_GRANT_PHRASES = [
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "under the terms of",
    "subject to the terms of",
    "governed by",
    "License:",
    "SPDX-License-Identifier:",
]

# Names and aliases used in notices for each family, without version numbers.
_LICENSE_NAMES = {
    "MIT": ["MIT", "MIT License", "Expat License"],
    "Apache": ["Apache", "Apache License", "Apache Software License"],
    "BSD": [
        "BSD",
        "BSD License",
        "BSD-style license",
        "New BSD License",
        "3-Clause BSD License",
    ],
    "ISC": ["ISC", "ISC License"],
    "GPL": ["GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public License"],
    "LGPL": ["LGPL", "LGPLv3", "GNU LGPL", "GNU Lesser General Public License"],
    "AGPL": ["AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public License"],
    "GFDL": ["GFDL", "GNU Free Documentation License"],
    "MPL": ["MPL", "Mozilla Public License"],
    "EPL": ["EPL", "Eclipse Public License"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-NC": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "CC-BY-NC-SA": [
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "CC-BY-NC-ND": [
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "public-domain": ["CC0", "Creative Commons Zero", "Unlicense"],
}

# Boilerplate from the public licence texts that identifies a licence without naming it.
_PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "Apache": [
        "you may not use this file except in compliance with the License",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "has waived all copyright and related or neighboring rights",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
}

TEMPLATES = {
    family: [
        *(
            f"{grant} {name}"
            for grant, name in product(_GRANT_PHRASES, _LICENSE_NAMES.get(family, []))
        ),
        *_PASSAGES.get(family, []),
    ]
    for family in _LICENSE_NAMES | _PASSAGES
}

# Text that commonly precedes or follows a notice but does not identify its family.
NOTICE_PREFIXES = [
    "This work is",
    "This software is",
    "The text of this page is",
    "Copyright 2015 the authors. The code is",
    "This program is free software: you can redistribute it and/or modify it",
    "Except where otherwise noted, content on this site is",
]
NOTICE_SUFFIXES = [
    "version 2.0",
    "version 3 or any later version",
    "4.0 International License",
    "3.0 Unported",
    "as published by the Free Software Foundation",
    "See the LICENSE file for details",
]

# Synthetic sentences that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = [
    "Her driving license expired in May",
    "The pilot is licensed under the rules of the aviation authority",
    "The prisoners were released under a general amnesty",
    "Grants are available under the terms of the new programme",
    "The novel was published under another name",
    "The aid was distributed under military guard",
    "He studied at MIT and later taught there",
    "An Apache helicopter landed in the field",
    "We moved the site from the Apache web server to a BSD machine",
    "The garden is open to the general public, free of charge",
    "All seats are reserved, and the rights of passengers are listed at the gate",
    "The House of Commons debated creative industries and attribution",
    "Permission to use the hall is granted by the council",
    "These facts have long been in the public domain",
    "The article compares the GPL with the MPL and other licenses",
    "The contract is governed by English law and subject to the terms of the treaty",
    "Mozilla and Eclipse publish free software and documentation",
    "You may not use this entrance except in an emergency",
]

# Maps alternative spellings to the canonical spelling used in the templates.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "neighbouring": "neighboring",
    "noderivs": "noderivatives",
    "unauthorised": "unauthorized",
}

# Ignored during matching because notices use them inconsistently.
STOP_WORDS = ["a", "an", "the"]
