"""Every licence rule on the wording of its official notice: plain, wrapped, and as a comment of several languages."""

import textwrap

import pytest

from patrolstat.llm import licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU General Public License for more details."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language."""
BSD2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD3 = f"""{BSD2}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"""
NOTICES = {
    "mit-title mit-grant mit-notice mit-warranty": ("MIT", f"MIT License\n\n{MIT}"),
    "mit-grant mit-notice mit-warranty": ("MIT", MIT),
    "mit-grant": ("MIT", MIT.split("\n\n")[0]),
    "gpl-free gpl-hope": ("GPL-3.0-or-later", GPL),
    "gpl-free": ("GPL-3.0-or-later", GPL.split("\n\n")[0]),
    "apache-named-the apache-obey apache-copy apache-basis": ("Apache-2.0", APACHE),
    "apache-named-the apache-obey": ("Apache-2.0", APACHE.split(" You may")[0]),
    "bsd-grant bsd-source bsd-binary": ("BSD-2-Clause", BSD2),
    "bsd-grant bsd-source bsd-binary bsd-endorse": ("BSD-3-Clause", BSD3),
    "isc-grant": ("ISC", ISC),
    "apache-named": ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    "mit-named": ("MIT", "Released under the MIT License."),
    "mit-licensed": ("MIT", "Licensed under the MIT License."),
    "mit-title": ("MIT", "MIT License"),
    "gpl3-named": ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    "gpl3-licensed": ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    "ccbync-named": ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    "ccbync-work": ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    "ccbysa-named": ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    "ccby-named": ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    "reserved": ("LicenseRef-all-rights-reserved", "All rights reserved."),
    "gpl2-free gpl-hope": ("GPL-2.0-or-later", GPL.replace("version 3", "version 2").replace("software: you", "software; you")),
    "gpl2-free": ("GPL-2.0-or-later", GPL.replace("version 3", "version 2").split("\n\n")[0]),
    "gpl2-only": ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    "lgpl2-free": ("LGPL-2.1-or-later", GPL.split("\n\n")[0].replace("program", "library").replace("GNU", "GNU Lesser").replace("version 3", "version 2.1")),
    "lgpl3-free": ("LGPL-3.0-or-later", GPL.split("\n\n")[0].replace("GNU", "GNU Lesser")),
    "agpl-free": ("AGPL-3.0-or-later", GPL.split("\n\n")[0].replace("GNU", "GNU Affero")),
    "mpl-subject mpl-copy": ("MPL-2.0", MPL),
    "mpl-subject": ("MPL-2.0", MPL.split(" If")[0]),
    "epl-terms": ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    "cc0-dedicated": ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    "unlicense-free": ("Unlicense", "This is free and unencumbered software released into the public domain."),
    "boost-named": ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"),
    "boost-grant": ("BSL-1.0", BOOST),
} | {sentence: (name, f"SPDX-License-Identifier: {name}") for name, sentence in licences.IDENTIFIED.items()}


def test_each_rule_has_a_notice():
    assert {wanted for _, wanted in licences.RULES} == set(NOTICES)


@pytest.mark.parametrize("width", [10_000, 72, 31])
def test_official_notices_are_found_wrapped_and_commented(spark, width):
    texts = []
    for wanted, (name, notice) in NOTICES.items():
        lines = [line for part in notice.split("\n\n") for line in [*textwrap.wrap(part, width, break_long_words=False), ""]]
        for sign in ("", "# ", " * ", "// ", "-- ", "; ", "% ", "dnl ", "REM "):
            text = "\n".join((sign + line).rstrip() for line in ["Copyright 2020 The Authors", "", *lines, "Then the code begins"])
            texts.append((len(texts), text, wanted, name))
    docs = spark.createDataFrame(texts, "doc_id long, text string, wanted string, name string")
    found = {row.doc_id: (row.sentences, row.licences) for row in licences.find_licences(docs).collect()}
    wrong = [(text, found[k]) for k, text, wanted, name in texts if found[k] != (wanted.split(), [name])]
    assert not wrong, wrong[:2]


def test_a_name_may_end_at_a_comma_and_an_identifier_with_its_line(spark):
    texts = ["Licensed under the MIT license, see LICENSE.", "// SPDX-License-Identifier: MIT\npackage main", "We like MIT license plates, and the MIT.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id: row.licences for row in licences.find_licences(docs).collect()} == {0: ["MIT"], 1: ["MIT"], 2: [], 3: []}
    assert licences.find_licences(docs.where("false")).count() == 0
