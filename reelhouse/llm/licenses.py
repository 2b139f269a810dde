"""Find licences in texts by their sentences.

A text is normalised and searched for known licence sentences, which may run over lines and
stand inside longer sentences.  The identifiers found, in order, are matched against licence
rules; a rule that matches uses its sentences up, so that a full licence text isn't reported
again by one of its sentences.  SPDX lines name their licences themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import documents

#: Known licence sentences: letters and digits only, in lower case.
SENTENCES = {
    "apache-short": "licensed under the apache license version 2 0",
    "apache-use": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-distributed": "distributed under the mit license",
    "mit-available": "available under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation the "
                 "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
                 "persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
                  "of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                 "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-use": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
               "following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission",
    "gpl3-short": "licensed under the gnu general public license version 3",
    "gpl3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
                  "free software foundation either version 3 of the license or at your option any later version",
    "gpl2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
                  "free software foundation either version 2 of the license or at your option any later version",
    "gpl2-only": "under the terms of the gnu general public license version 2 as published by the free software foundation",
    "lgpl2-terms": "you can redistribute it and or modify it under the terms of the gnu library general public license as published "
                   "by the free software foundation either version 2 of the license or at your option any later version",
    "lgpl21-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published "
                    "by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl3-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published "
                   "by the free software foundation either version 3 of the license or at your option any later version",
    "agpl3-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published "
                   "by the free software foundation either version 3 of the license or at your option any later version",
    "mpl2-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-short": "licensed under cc by 4 0",
    "cc-by-sa-short": "licensed under cc by sa 4 0",
    "cc-by-nc-short": "licensed under cc by nc 4 0",
    "cc-by-full": "licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-full": "licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nc-full": "licensed under a creative commons attribution noncommercial 4 0 international license",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}

#: The start of "bsd-names" as licensors fill it in.
NAMED = r"\bneither the names? of .{1,300}? (?:nor|or) the names of (?:its|their|any|other|the) ?(?:other )?contributors may be used"

#: Sentences that a copyright notice stands before; its "all rights reserved" is part of them.
AFTER_NOTICE = ["bsd-use", "mit-grant", "isc-grant", "apache-use"]

#: Licences and the sentences that state them, in the order in which rules are tried.
RULES = [
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-use", "apache-copy"]),
    ("Apache-2.0", ["apache-use"]),
    ("Apache-2.0", ["apache-short"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-distributed"]),
    ("MIT", ["mit-available"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0", ["gpl3-short"]),
    ("GPL-3.0", ["gpl3-terms"]),
    ("GPL-2.0", ["gpl2-terms"]),
    ("GPL-2.0", ["gpl2-only"]),
    ("LGPL-2.0", ["lgpl2-terms"]),
    ("LGPL-2.1", ["lgpl21-terms"]),
    ("LGPL-3.0", ["lgpl3-terms"]),
    ("AGPL-3.0", ["agpl3-terms"]),
    ("MPL-2.0", ["mpl2-terms"]),
    ("CC-BY-4.0", ["cc-by-short"]),
    ("CC-BY-4.0", ["cc-by-full"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-full"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-full"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["reserved"]),
]


#: An SPDX line: licence identifiers joined by AND, OR and WITH, perhaps in brackets.
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known sentences in a text, in order.

    Only letters and digits count, so line breaks, comment signs and punctuation inside a
    sentence don't matter.  Of sentences that start at the same word the longest is taken.
    A sentence that forbids advertising with a name is known whoever it names.
    """
    known = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])
    longest_first = "|".join(sorted(SENTENCES.values(), key=len, reverse=True))
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+", " ")
    plain = F.regexp_replace(plain, NAMED, "neither the name of the copyright holder nor the names of its contributors may be used")
    return F.transform(F.regexp_extract_all(plain, F.lit(rf"\b({longest_first})\b"), F.lit(1)),
                       lambda sentence: F.element_at(known, sentence))


def spdx_licences(text: Column) -> Column:
    """Licences named in the SPDX lines of a text, without exceptions and "only" or "or later"."""
    names = F.create_map(*[F.lit(x) for name in dict(RULES) for x in (name.lower(), name)])
    lines = F.transform(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)),
                        lambda line: F.split(F.regexp_replace(line, r"(?i)\s+WITH\s+[\w.+-]+", ""), r"(?i)\s+(?:AND|OR)\s+"))
    found = F.transform(F.flatten(lines), lambda name: F.regexp_replace(name, r"(?i)[()]|(?:-only|-or-later)?[.+-]*\)*$", ""))
    found = F.transform(found, lambda name: F.coalesce(F.try_element_at(names, F.lower(name)), name))
    return F.when(F.contains(F.lower(text), F.lit("spdx-license-identifier:")), F.filter(found, lambda name: name != "")).otherwise(
        F.array().cast("array<string>"))


def match_rules(names: Column) -> Column:
    """Licences that a sequence of sentence identifiers states, in the order of the rules."""
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit(f" {'  '.join(parts)} ").alias("parts"))
                      for licence, parts in RULES])
    told = F.concat(F.lit(" "), F.array_join(names, "  "), F.lit(" "))
    start = F.struct(F.regexp_replace(told, rf"(?: reserved )+(?= (?:{'|'.join(AFTER_NOTICE)}) )", "").alias("rest"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        # A bar stays where sentences were used, so that those around it don't become neighbours.
        return F.struct(
            F.replace(state["rest"], rule["parts"], F.lit("|")).alias("rest"),
            F.when(F.contains(state["rest"], rule["parts"]), F.array_append(state["found"], rule["licence"]))
            .otherwise(state["found"]).alias("found"))

    return F.when(F.size(names) == 0, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.aggregate(rules, start, apply, lambda state: state["found"])))


def find_licences(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, sentences, licences``; both lists are empty where none is known."""
    found = docs.select("doc_id", licence_sentences(F.col("text")).alias("sentences"), spdx_licences(F.col("text")).alias("spdx"))
    return found.select("doc_id", "sentences", F.array_union(match_rules(F.col("sentences")), "spdx").alias("licences"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return find_licences(documents(spark, folder))
