"""Training data for the licence classifier."""

# Excerpts from public licences and their standard notices, keyed by licence family.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Distributed under the BSD license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ],
    "gpl": [
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}

# Phrases that name a licence. A template that contains one is identified by it, however the rest is phrased.
LICENCE_NAMES = """
    MIT-License Apache-License Apache-2 BSD GPL GNU-General LGPL GNU-Lesser AGPL GNU-Affero MPL Mozilla-Public
    BY-SA Attribution-ShareAlike BY-NC Attribution-NonCommercial BY-ND Attribution-NoDerivatives CC0 public-domain
""".split()

# Licence families grouped by reuse obligations, ordered from least to most restrictive.
LICENCE_CATEGORIES = {
    "permissive": ["public-domain", "mit", "bsd", "apache", "cc-by"],
    "share-alike": ["mpl", "lgpl", "gpl", "agpl", "cc-by-sa"],
    "restricted": ["cc-by-nd", "cc-by-nc", "proprietary"],
}

# Synthetic sentences that share vocabulary with notices but neither grant nor reserve any rights.
HARD_NEGATIVES = [
    "She studied at MIT and later lost her driving license.",
    "The Apache web server is configured in version 2.0 of this file.",
    "The general public is not permitted to use this library.",
    "A gnu is a large antelope, and the lesser kudu is a small one.",
    "All seats are reserved, and human rights apply to all.",
    "The restaurant is licensed under the terms of the city.",
    "The prisoner was released under the following conditions.",
    "This program is free of charge and open to any person.",
    "The domain of this function is published in the documentation.",
    "Creative work is shared in the commons of the university.",
    "This project is distributed over several sites, with or without the source code.",
    "Mozilla released version 4.0 of the software for BSD systems.",
    "You may obtain a copy of the report from the publisher.",
    "Send it by mail, with a copy in cc to the international foundation.",
]
