"""Wordings of licence notices by family, used to train and to confirm the licence scan."""

from __future__ import annotations

# Short names that a text may use for a licence, and its SPDX identifiers.
NAMES = {
    "apache": ("Apache License", "Apache 2.0", "Apache-2.0", "Apache Software License", "ASL 2.0"),
    "mit": ("MIT License", "MIT licence", "MIT licensed", "Expat License", "X11 License"),
    "bsd": ("BSD License", "BSD licence", "BSD-2-Clause", "BSD-3-Clause", "New BSD License", "Simplified BSD License", "BSD-style license"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL-2.0", "GPL-3.0", "GPL-2.0-or-later", "GPL-3.0-only", "GPL version 2", "GPLv3 license"),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0", "LGPL version 2.1", "LGPL license"),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPL version 3", "AGPL license"),
    "gfdl": ("GNU Free Documentation License", "GFDL-1.3", "GFDL license"),
    "mpl": ("Mozilla Public License", "MPL-2.0", "MPL 1.1", "MPL license"),
    "epl": ("Eclipse Public License", "EPL-2.0", "EPL 1.0", "EPL license"),
    "cddl": ("Common Development and Distribution License", "CDDL-1.0", "CDDL license"),
    "isc": ("ISC License", "ISC licence", "ISC licensed", "SPDX-License-Identifier: ISC"),
    "boost": ("Boost Software License", "BSL-1.0", "Boost License"),
    "zlib": ("zlib License", "zlib/libpng License", "SPDX-License-Identifier: Zlib"),
    "artistic": ("Artistic License", "Artistic-2.0", "Perl Artistic License"),
    "python": ("Python Software Foundation License", "PSF License", "PSF-2.0"),
    "public-domain": ("CC0 1.0", "CC0-1.0", "CC0 license", "Creative Commons Zero", "public domain dedication", "The Unlicense", "Unlicense license"),
    "creative-commons": ("Creative Commons Attribution", "Creative Commons license", "CC BY 4.0", "CC-BY-SA-3.0", "CC BY-ND 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"),
    "open-data": ("Open Database License", "ODbL 1.0", "ODbL license", "Open Data Commons", "Open Government Licence"),
    "reserved": ("All rights reserved", "All rights are reserved", "Copyright (c), all rights reserved", "(c) All rights reserved by the author"),
}

# Sentences of notices and of the licence texts themselves.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is distributed under the terms of the Apache 2.0 license.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Licensed under the 3-clause BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL, version 2 or later.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "Released under the LGPL, version 2.1 or later.",
    ),
    "agpl": (
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Released under the AGPL, version 3 or later.",
    ),
    "gfdl": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License.",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at mozilla.org.",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 1.0.",
    ),
    "cddl": (
        "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "Released under the ISC License.",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software",
    ),
    "zlib": (
        "This software is provided as-is, without any express or implied warranty; in no event will the authors be held liable.",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
    ),
    "artistic": (
        "you can redistribute it and/or modify it under the terms of the Artistic License",
        "This is free software under the same terms as Perl itself.",
    ),
    "python": ("Distributed under the terms of the Python Software Foundation License, version 2.",),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work has been dedicated to the public domain.",
    ),
    "creative-commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Except where otherwise noted, content on this site is licensed under a Creative Commons license.",
    ),
    "open-data": (
        "This database is made available under the Open Database License.",
        "Contains public sector information licensed under the Open Government Licence v3.0.",
    ),
    "reserved": (
        "All rights reserved.",
        "Copyright by the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "may not be published, broadcast, rewritten or redistributed without permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited; proprietary and confidential.",
    ),
}

# Sentences that share words with notices but are none.
ORDINARY = (
    "She got her driving licence in March and bought a car the same week.",
    "The fishing license must be renewed every year at the town office.",
    "The general public was free to visit the foundation on Sunday.",
    "He studied physics at MIT and worked on open software for a version of the robot.",
    "Under the terms of the agreement, both parties share the work and its costs.",
    "The rights of workers were reserved for a later part of the treaty.",
    "The Apache lived in the southwest and knew the land well.",
    "A copy of the report was distributed to all members of the public council.",
    "The artistic director has a boost from the new programme and its materials.",
    "The solar eclipse was seen by a large public in the city.",
    "Please use the new version of this program and file your notes with the office.",
    "The python was released into a larger cage by its keeper.",
)
