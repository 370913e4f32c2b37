"""The licence scan on wordings it was not trained on."""

import random

from rxcollate.llm import licenses, notices

# Notices worded differently from every template, with their families.
UNSEEN = [
    ("lgpl", "The library may be used under the GNU Lesser General Public License, either version 3 or any later one."),
    ("mit", "SPDX-License-Identifier: MIT License"),
    ("isc", "The code is available under the terms of the ISC license, see the file COPYING."),
    ("public-domain", "The authors publish these tables under CC0 1.0 Universal."),
    ("epl", "Everything in this folder is covered by the Eclipse Public License v2."),
    ("apache", "You can use the toolkit under the Apache License 2.0 as long as you keep this header."),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("mit", "Our code is open source and MIT licensed, so do what you like with it."),
    ("bsd", "The solver is free to use under the New BSD License."),
    ("gpl", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("agpl", "The server part is covered by the GNU Affero General Public License only."),
    ("mpl", "Changes to these files must stay under the Mozilla Public License."),
    ("boost", "The headers come with the Boost Software License, which asks for no notice in binaries."),
    ("creative-commons", "Photos by the museum, shared under CC BY-SA 4.0 with credit."),
    ("open-data", "Map data by its contributors, offered under the Open Database License."),
    ("reserved", "Copyright 2011 by the newspaper, all rights reserved worldwide."),
]
PLAIN = [
    "The driver lost his licence after the third fine and had to walk to work.",
    "The general public may visit the library on the first version of the ticket.",
    "Terms of the contract were agreed between the union and the company.",
    "She left MIT in May and moved to a software company in the north.",
]


def test_notices_in_unseen_wordings_are_found(spark):
    rng = random.Random(4)
    common = "the of and to in a is that for it was on are as with his they be at one have this from by hot but some what there we can out other were all your when up use word how said an each she which do their time if will way about many then them would write like so these her long make thing see him two has look more day could go come did my sound no most number who over know water than call first people may down side been now find any new work part take get place made live where after back little only round man year came show every good me give our under name very through just form much great think say help low line before turn cause same mean differ move right boy old too does tell".split()
    templates = {t for group in (notices.NAMES, notices.NOTICES) for own in group.values() for t in own}
    assert not templates & {text for _, text in UNSEEN}
    rows = [(i, " ".join(rng.choices(common, k=80))) for i in range(300)]
    rows += [(1000 + i, text) for i, (_, text) in enumerate(UNSEEN)]
    rows += [(2000 + i, " ".join(rng.choices(common, k=50)) + " " + text + " " + " ".join(rng.choices(common, k=50))) for i, (_, text) in enumerate(UNSEEN)]
    rows += [(3000 + i, text) for i, text in enumerate(PLAIN)]
    found = licenses.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).where("confirmed").collect()
    got = {(r.doc_id, r.family) for r in found}
    want = {(base + i, family) for base in (1000, 2000) for i, (family, _) in enumerate(UNSEEN)}
    assert len(want & got) >= 0.9 * len(want), sorted(want - got)
    assert {d for d, _ in got} <= {d for d, _ in want}


def test_tables_without_text_have_no_notices(spark):
    schema = "doc_id long, text string, family string, window int"
    for rows in ([], [(1, None, "x", 1), (2, "", "y", 2), (None, " \n ", None, None)]):
        assert licenses.licence_notices(spark.createDataFrame(rows, schema)).count() == 0
