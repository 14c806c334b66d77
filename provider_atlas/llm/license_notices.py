"""License notice templates and the synthetic training paragraphs generated from them."""

import random

UNKNOWN = "unknown"

# Aliases used in notices for each license family.
LICENSE_NAMES = {
    "MIT": ["MIT", "Expat"],
    "Apache": ["Apache", "Apache Software"],
    "BSD": ["BSD", "BSD 3-Clause", "2-Clause BSD", "New BSD", "Simplified BSD"],
    "MPL": ["MPL", "Mozilla Public"],
    "GPL": ["GPL", "GPLv3", "GNU GPL", "GNU General Public"],
    "LGPL": ["LGPL", "LGPLv3", "GNU LGPL", "GNU Lesser General Public"],
    "AGPL": ["AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "public-domain": ["CC0", "Creative Commons Zero", "Unlicense"],
}
# Phrases that declare a license, with a placeholder for its name.
GRANT_TEMPLATES = [
    "licensed under the {}",
    "released under the {}",
    "distributed under the terms of the {}",
    "available under the {}",
    "published under a {}",
    "governed by a {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
# Standard sentences from license texts and file headers.
NOTICE_SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ],
    "Apache": [
        "The ASF licenses this file to you under the Apache License, Version 2.0"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    **{
        family: [
            "free software: you can redistribute it and/or modify it under the terms of the "
            f"{LICENSE_NAMES[family][-1]} License as published by the Free Software Foundation",
        ]
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "released into the public domain",
        "dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ],
}

# Surrounding text for data augmentation; it does not change a notice's label.
_PREFIXES = [
    "",
    "",
    "This work is",
    "This project is",
    "Text is",
    "Copyright 2020 the authors.",
]
_SUFFIXES = [
    "",
    "License.",
    "License, Version 2.0.",
    "4.0 International.",
    "license, see LICENSE.",
]
# Synthetic negatives that mention a license or resemble a notice but grant none of the above.
_MENTION_TEMPLATES = [
    "{}",
    "We compared the {} with other licenses.",
    "The history of the {} license is a long story.",
    "She wrote about {} and its rights last year.",
    "This project is not licensed under the {} License.",
]
_OTHER_LICENSE_NAMES = [
    "Eclipse Public",
    "Artistic",
    "Boost Software",
    "Open Font",
    "state law",
    "same",
]
_HARD_NEGATIVES = [
    "The driver's license was suspended and all seats were reserved.",
    "The album was released under a new name.",
    "The general public has the right to free software training.",
    "Permission is needed to park here, free of charge or not.",
    "Some rights reserved.",
]


def build_templates() -> list[tuple[str, str]]:
    """Return all (family, template) pairs used to confirm a predicted license family."""
    grants = [
        (family, grant.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ]
    return grants + [
        (family, text) for family, texts in NOTICE_SENTENCES.items() for text in texts
    ]


def generate_labelled_paragraphs() -> list[tuple[str, str]]:
    """Generate a few thousand (family, paragraph) examples: augmented templates and negatives."""
    rng = random.Random(0)
    notices = [
        (family, text) for family, texts in NOTICE_SENTENCES.items() for text in texts
    ]
    names = [name for aliases in LICENSE_NAMES.values() for name in aliases]
    negatives = [
        mention.format(name) for mention in _MENTION_TEMPLATES for name in names
    ]
    negatives += [
        grant.format(name) for grant in GRANT_TEMPLATES for name in _OTHER_LICENSE_NAMES
    ] + 5 * _HARD_NEGATIVES

    examples = []
    for family, text in 3 * (
        build_templates() + 8 * notices + [(UNKNOWN, text) for text in negatives]
    ):
        prefix = rng.choice(_PREFIXES)
        # "All rights reserved" often appears before an open license, which takes precedence.
        if family != UNKNOWN and rng.random() < 0.15:
            prefix += " All rights reserved."
        examples.append((family, f"{prefix} {text} {rng.choice(_SUFFIXES)}"))
    single_words = sorted(
        {word for _, text in examples for word in text.replace("-", " ").split()}
    )
    return examples + [(UNKNOWN, word) for word in single_words]
