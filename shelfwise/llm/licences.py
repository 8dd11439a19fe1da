"""Licences named or quoted in documents.

Texts are folded to plain lower-case words and the marks that end a sentence.
Known sentences of licence texts and notices have an identifier each; what a
document says is then a short sequence of identifiers, and each licence is a
rule about their order.  The longest rule wins, so a full licence text is not
reported again for the notice inside it.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import table_path

# Sentences of public licence texts and notices, in words as `known_sentences` folds them.
SENTENCES = {
    "all rights reserved": "rights",
    "licensed under the apache license version 2.0": "apache_ref",
    "licensed under the apache license version 2.0 the license": "apache_notice",
    "you may not use this file except in compliance with the license": "apache_use",
    "you may obtain a copy of the license at": "apache_copy",
    "released under the mit license": "mit_ref",
    "licensed under the mit license": "mit_ref",
    "this project is licensed under the mit license": "mit_ref",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit_notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to "
    "the warranties of merchantability fitness for a particular purpose and noninfringement": "mit_warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd_binary",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "bsd_advertising",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd_names",
    "the name of the author may not be used to endorse or promote products derived from this software without "
    "specific prior written permission": "bsd_names",
    "licensed under the bsd license": "bsd_ref",
    "this work is licensed under the gnu general public license version 3": "gpl3_ref",
    "licensed under the gnu general public license version 3": "gpl3_ref",
    "this work is licensed under the gnu general public license version 2": "gpl2_ref",
    "licensed under the gnu general public license version 2": "gpl2_ref",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation either version 3 of the license or at your option "
    "any later version": "gpl3_notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation either version 2 of the license or at your option "
    "any later version": "gpl2_notice",
    "this program is distributed in the hope that it will be useful but without any warranty without even the "
    "implied warranty of merchantability or fitness for a particular purpose": "gpl_warranty",
    "licensed under cc by 4.0": "cc_by",
    "licensed under cc by sa 4.0": "cc_by_sa",
    "licensed under cc by nc 4.0": "cc_by_nc",
    "licensed under cc by nd 4.0": "cc_by_nd",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc_by",
    "this work is licensed under a creative commons attribution sharealike 4.0 international license": "cc_by_sa",
    "this work is licensed under a creative commons attribution noncommercial 4.0 international license": "cc_by_nc",
    "this work is in the public domain": "public_domain",
}

# Licence and the identifiers that stand one after the other for it, longest first.
RULES = (
    ("BSD-4-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_names")),
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")),
    ("Apache-2.0", ("apache_notice", "apache_use", "apache_copy")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("GPL-3.0-or-later", ("gpl3_notice", "gpl_warranty")),
    ("GPL-2.0-or-later", ("gpl2_notice", "gpl_warranty")),
    ("MIT", ("mit_notice", "mit_warranty")),
    ("Apache-2.0", ("apache_notice",)),
    ("Apache-2.0", ("apache_ref",)),
    ("MIT", ("mit_ref",)),
    ("BSD", ("bsd_ref",)),
    ("GPL-3.0-or-later", ("gpl3_notice",)),
    ("GPL-2.0-or-later", ("gpl2_notice",)),
    ("GPL-3.0", ("gpl3_ref",)),
    ("GPL-2.0", ("gpl2_ref",)),
    ("CC-BY-4.0", ("cc_by",)),
    ("CC-BY-SA-4.0", ("cc_by_sa",)),
    ("CC-BY-NC-4.0", ("cc_by_nc",)),
    ("CC-BY-ND-4.0", ("cc_by_nd",)),
    ("public-domain", ("public_domain",)),
    ("all-rights-reserved", ("rights",)),
)


# Where a sentence may begin or end: at "|", which stands for its end or a blank
# line, and also at a line break, colon or semicolon, which may as well be inside.
_EDGE, _GAP = r"[|\n:;!?]", r"[ \n:;!?]++"
_KNOWN = rf"(?:^|{_EDGE}) ?(" + "|".join(
    _GAP.join(map(re.escape, s.split())) for s in sorted(SENTENCES, key=len, reverse=True)) + rf")(?= ?(?:{_EDGE}|$))"
# The BSD licences name their holder here.
_HOLDER = (r"neither\s++the\s++names?\s++of\s(?s:.){1,200}?\snor\s++the\s++names\s++of\s++(?:its|their|the)\s++"
           r"contributors")


def known_sentences(text: Column) -> Column:
    """The known sentences of a text in order of appearance, as lower-case
    words with one space between them, however their lines are wrapped."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.:;!?\n]+", " ")
    plain = F.regexp_replace(plain, r"[.!?][.:;!?]*+(?=\s|$)|\n(?: ?\n)++", "|")
    plain = F.regexp_replace(plain, _HOLDER, "neither the name of the copyright holder nor the names of its contributors")
    return F.transform(F.regexp_extract_all(plain, F.lit(_KNOWN), F.lit(1)), lambda s: F.regexp_replace(s, _GAP, " "))


def find_licences(docs: DataFrame) -> DataFrame:
    """Recognise licences in whole texts.

    Needs ``text``; keeps all columns and adds ``licence_sentences``, the
    identifiers in order of appearance, and ``licences``, the distinct licences
    in the order of the rules (columns of these names are replaced).
    Null and empty texts have neither.
    """
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(SENTENCES.items())])
    known = known_sentences(F.coalesce(F.col("text").cast("string"), F.lit("")))
    said = docs.withColumn("licence_sentences", F.transform(known, lambda s: F.element_at(table, s)))
    # Each rule takes its identifiers out of the sequence, so shorter rules see only the rest.
    left, found = F.concat(F.lit(" "), F.array_join("licence_sentences", "  "), F.lit(" ")), []
    for licence, order in RULES:
        needle = F.lit("".join(f" {x} " for x in order))
        found.append(F.when(F.contains(left, needle), F.lit(licence)))
        if len(order) > 1:
            left = F.replace(left, needle, F.lit(" | "))
    return said.withColumn("licences", F.array_distinct(F.array_compact(F.array(*found))))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in each document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return find_licences(docs.select("doc_id", "text")).drop("text")
