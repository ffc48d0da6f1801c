"""Licences named or quoted in texts, by rules over known sentences.

Texts are normalised, with marks where a sentence, a clause or a line may begin.
Known licence sentences become identifiers wherever they stand between two marks,
with any marks inside, so that wrapped and commented notices are read like plain
ones. All else vanishes, and ordered rules look for sequences of identifiers: longer, more telling sequences first, each taking its sentences away
from the later rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.sources import read_table

#: Sentences of public licences and the usual ways to name one, normalised: identifier and wording.
SENTENCES = {
    "apache-named": "licensed under the apache license version 2 0",
    "apache-named-the": "licensed under the apache license version 2 0 the license",
    "apache-obey": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-basis": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-named": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-title": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "gpl3-named": "this work is licensed under the gnu general public license version 3",
    "gpl3-licensed": "licensed under the gnu general public license version 3",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "ccbync-named": "licensed under cc by nc 4 0",
    "ccbync-work": "this work is licensed under cc by nc 4 0",
    "ccbysa-named": "licensed under cc by sa 4 0",
    "ccby-named": "licensed under cc by 4 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "reserved": "all rights reserved",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl2-only": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "lgpl2-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl3-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-copy": "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0",
    "epl-terms": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at https www eclipse org legal epl 2 0",
    "cc0-dedicated": "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "boost-named": "distributed under the boost software license version 1 0",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
}
#: Licence and the sequence of sentence identifiers that shows it, in the order in which they are tried.
RULES = (
    ("Apache-2.0", "apache-named-the apache-obey apache-copy apache-basis"),
    ("Apache-2.0", "apache-named-the apache-obey"),
    ("MIT", "mit-title mit-grant mit-notice mit-warranty"),
    ("MIT", "mit-grant mit-notice mit-warranty"),
    ("MIT", "mit-grant"),
    ("GPL-3.0-or-later", "gpl-free gpl-hope"),
    ("GPL-3.0-or-later", "gpl-free"),
    ("GPL-2.0-or-later", "gpl2-free gpl-hope"),
    ("GPL-2.0-or-later", "gpl2-free"),
    ("GPL-2.0-only", "gpl2-only"),
    ("LGPL-2.1-or-later", "lgpl2-free"),
    ("LGPL-3.0-or-later", "lgpl3-free"),
    ("AGPL-3.0-or-later", "agpl-free"),
    ("MPL-2.0", "mpl-subject mpl-copy"),
    ("MPL-2.0", "mpl-subject"),
    ("EPL-2.0", "epl-terms"),
    ("CC0-1.0", "cc0-dedicated"),
    ("Unlicense", "unlicense-free"),
    ("BSL-1.0", "boost-grant"),
    ("BSL-1.0", "boost-named"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("ISC", "isc-grant"),
    ("Apache-2.0", "apache-named"),
    ("MIT", "mit-named"),
    ("MIT", "mit-licensed"),
    ("MIT", "mit-title"),
    ("GPL-3.0-only", "gpl3-named"),
    ("GPL-3.0-only", "gpl3-licensed"),
    ("CC-BY-NC-4.0", "ccbync-named"),
    ("CC-BY-NC-4.0", "ccbync-work"),
    ("CC-BY-SA-4.0", "ccbysa-named"),
    ("CC-BY-4.0", "ccby-named"),
    ("LicenseRef-all-rights-reserved", "reserved"),
)
#: Lines that name a licence by its identifier, for all licences above that have one.
IDENTIFIED = {name: f"spdx-{name}" for name, _ in RULES if not name.startswith("LicenseRef")}
SENTENCES |= {sentence: re.sub("[^a-z0-9]+", " ", f"spdx license identifier {name.lower()}") for name, sentence in IDENTIFIED.items()}
RULES += tuple(IDENTIFIED.items())
#: Every known sentence holds one of these words; texts without any aren't cut up.
TELLTALE = r"(?i)licen[sc]e|permission|warrant|redistribut|endorse|rights\s+reserved|public\W+(?:\w+\W+)?domain"
#: Where a known sentence may begin or end: after punctuation, at blank lines, and before lines with a capital or a comment sign.
SENTENCE_END = r"""(?<=[.;:!?])\s+|\n\s*\n|\n(?=\s*[A-Z*#/%;!'"|<>-])"""
#: Comment signs that are words.
COMMENT_WORD = r"(?m)^[ \t]*(?:dnl|@?rem|REM)(?=\s)"
#: An identifier ends with its line.
IDENTIFIER_LINE = r"(?im)(SPDX-License-Identifier:[^\n]*)$"
MARK = "\x1e"
#: A comma, where a sentence may end but not begin.
PAUSE = "\x1f"


def sentence_ids(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences in a text, in order; of two that begin at one place, the longer."""
    known = F.create_map(*(F.lit(part) for name, wording in sentences.items() for part in (wording, name)))
    longest_first = sorted(sentences.values(), key=len, reverse=True)
    wordings = "|".join(wording.replace(" ", f"[ {MARK}{PAUSE}]") for wording in longest_first)
    lines = F.regexp_replace(F.regexp_replace(text, COMMENT_WORD, "#"), IDENTIFIER_LINE, "$1\n\n")
    marked = F.regexp_replace(F.regexp_replace(lines, SENTENCE_END, MARK), r",\s+", PAUSE)
    plain = F.regexp_replace(F.lower(F.concat(F.lit(MARK), marked, F.lit(MARK))), f"[^a-z0-9{MARK}{PAUSE}]+", " ")
    plain = F.regexp_replace(plain, f"[ {PAUSE}]*+{MARK}[ {MARK}{PAUSE}]*+", MARK)
    plain = F.regexp_replace(plain, f" ?{PAUSE}[ {PAUSE}]*+", PAUSE)
    found = F.regexp_extract_all(plain, F.lit(f"(?<={MARK})(?:{wordings})(?=[{MARK}{PAUSE}])"), F.lit(0))
    names = F.transform(found, lambda sentence: F.element_at(known, F.translate(sentence, MARK + PAUSE, "  ")))
    return F.when(text.rlike(TELLTALE), names).otherwise(F.array().cast("array<string>"))


def matched_licences(ids: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Licences whose rules match, in the order of the rules; a match takes its sentences away from later rules."""
    listed = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f" {wanted.replace(' ', '  ')} ").alias("wanted")) for name, wanted in rules))
    text = F.array_join(F.transform(ids, lambda name: F.concat(F.lit(" "), name, F.lit(" "))), "")
    start = F.struct(text.alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(done: Column, rule: Column) -> Column:
        holds = F.contains(done["left"], rule["wanted"])
        return F.struct(
            F.when(holds, F.replace(done["left"], rule["wanted"], F.lit("|"))).otherwise(done["left"]).alias("left"),
            F.when(holds, F.concat(done["found"], F.array(rule["name"]))).otherwise(done["found"]).alias("found"),
        )

    return F.array_distinct(F.aggregate(listed, start, apply, lambda done: done["found"]))


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and the ``sentences`` that show them, for every row.

    Both lists are empty for null and empty texts and for those without a known sentence. Repeated rows give repeated
    results.
    """
    found = docs.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentences"))
    return found.select("doc_id", matched_licences(F.col("sentences")).alias("licences"), "sentences")


def document_licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document."""
    return find_licences(read_table(spark, folder, "documents"))
