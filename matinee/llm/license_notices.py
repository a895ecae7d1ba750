"""Reference texts for training the license classifier and template-matching its findings."""

# Notice templates shared by all GNU licenses, with a placeholder for the license name.
_GNU_NOTICE_TEMPLATES = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation",
    "You should have received a copy of the {}",
    "May be redistributed under the terms of the {}",
    "Licensed under the {}, version 3",
    "Licensed under the {}, version 2",
)


def _build_gnu_notices(*names: str) -> list[str]:
    return [
        template.format(name) for name in names for template in _GNU_NOTICE_TEMPLATES
    ]


# Standard notices, titles and names of common licenses, keyed by family.
_NOTICE_SENTENCES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation under one or more contributor license "
        "agreements",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Released under the Apache 2.0 license",
        "Apache License Version 2.0, January 2004",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistribution and use in source and binary forms are permitted provided that",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD 2-Clause License",
        "Distributed under the BSD License",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Provided under a Creative Commons Attribution 3.0 Unported License",
        "Licensed under CC BY 4.0",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License",
        "Licensed under CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
        "International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",
        "Creative Commons Attribution-ShareAlike 3.0 Unported",
        "Licensed under CC BY-SA 4.0",
    ),
    "gpl": (
        *_build_gnu_notices("GNU General Public License"),
        "Released under the GNU GPL",
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "agpl": (
        *_build_gnu_notices("GNU Affero General Public License"),
        "Released under the GNU AGPL",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "lgpl": (
        *_build_gnu_notices(
            "GNU Lesser General Public License", "GNU Library General Public License"
        ),
        "Released under the GNU LGPL",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the terms of the MIT license",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Licensed under the Mozilla Public License 2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain under CC0 1.0",
        "Dedicated all copyright and related and neighboring rights to the public domain worldwide",
        "Licensed under CC0 1.0 Universal",
        "This file is in the public domain",
        "This code is in the public domain",
        "Hereby placed in the public domain",
        "Has been put into the public domain",
        "Public domain, not copyrighted",
    ),
}

# SPDX identifiers and other short names for each family, and the tag templates they appear in.
_SHORT_NAMES = {
    "apache": ("Apache-2.0", "Apache2"),
    "bsd": ("BSD-3-Clause", "BSD-2-Clause", "BSD"),
    "cc-by": ("CC-BY-4.0", "CC-BY-3.0"),
    "cc-by-nc": ("CC-BY-NC-4.0", "CC-BY-NC-3.0"),
    "cc-by-nd": ("CC-BY-ND-4.0", "CC-BY-ND-3.0"),
    "cc-by-sa": ("CC-BY-SA-4.0", "CC-BY-SA-3.0"),
    "gpl": ("GPL-3.0", "GPL-2.0", "GPLv3", "GPLv2", "GPL"),
    "agpl": ("AGPL-3.0", "AGPLv3", "AGPL"),
    "lgpl": ("LGPL-2.1", "LGPL-3.0", "LGPLv3", "LGPL"),
    "mit": ("MIT",),
    "mpl": ("MPL-2.0", "MPL"),
    "proprietary": ("Proprietary",),
    "public-domain": ("CC0-1.0", "CC0", "Unlicense"),
}
_TAG_TEMPLATES = ("SPDX-License-Identifier: {}", "License: {}", "Licensed under {}")

NOTICES = {
    family: (
        *sentences,
        *(tag.format(name) for tag in _TAG_TEMPLATES for name in _SHORT_NAMES[family]),
    )
    for family, sentences in _NOTICE_SENTENCES.items()
}

# Generic notice templates. A random word fills the placeholder to simulate an unknown license.
OTHER_NOTICES = (
    "Licensed under the {} License, Version 2.0",
    "Licensed under the {} License",
    "Licensed under {} 4.0",
    "This work is licensed under the {} Public License, version 1",
    "Released under the {} License",
    "Distributed under the terms of the {} software license",
    "Use of this source code is governed by the {} license agreement",
    "SPDX-License-Identifier: {}",
    "Permission to use, copy, modify, and distribute this {} for any purpose is hereby granted",
    "Permission is granted to anyone to use this {} for any purpose",
    "Permission is granted to copy, distribute and/or modify this {}",
    "{} gives unlimited permission to copy, distribute and modify it",
    "You may redistribute it under the same terms as {} itself",
)

# Synthetic sentences that use license vocabulary without granting or reserving any rights.
HARD_NEGATIVES = (
    "She lost her fishing license last winter",
    "You need a license to sell food here",
    "The judge took away his license for a year",
    "Nobody saw the license plate of the car",
    "Only a licensed electrician may do this work",
    "The bar is licensed to serve wine under the new rules",
    "All tables are reserved for the general public",
    "The prisoners were released under the terms of the treaty",
    "He studied at MIT and wrote software for the foundation",
    "The Apache server was upgraded to version 2.0",
    "They marched for civil rights and all joined in",
    "A copy of the program is free of charge to any person who asks",
    "The creative director spoke in the House of Commons",
    "This file was made by the GNU compiler, version 3, on BSD",
    "The domain was registered by a public library",
    "Details of the scandal were already in the public domain",
)

# Boilerplate clauses from license bodies that don't identify a specific license.
LICENSE_CLAUSES = (
    "All rights granted under this License are granted for the term of copyright on the Program",
    "The Program refers to any copyrightable work licensed under this License",
    "The work must carry prominent notices stating that it is released under this License",
    "You must cause the whole of the work to be licensed under the terms of this License",
    "Everyone is permitted to copy and distribute verbatim copies of this license document",
    "The names of its contributors may not be used without specific prior written permission",
    "This software is provided as is, without warranty of any kind",
    "The Free Software Foundation may publish revised and/or new versions from time to time",
)

# Templates that mention a license without applying it, and the names substituted into them.
MENTION_TEMPLATES = (
    "Use with the {}",
    "If this is what you want to do, use the {} instead of this License",
    "You have permission to link or combine any covered work with a work licensed under version 3 "
    "of the {} into a single combined work",
    "This differs from the ordinary {}",
    "It is compatible with the {}",
    "They argued about the history of the {}",
)
LICENSE_NAMES = (
    "Apache License",
    "BSD License",
    "GNU General Public License",
    "GNU Affero General Public License",
    "GNU Lesser General Public License",
    "MIT License",
    "Mozilla Public License",
)
