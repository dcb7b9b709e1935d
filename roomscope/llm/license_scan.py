"""Recognise licences by their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences, which gives the text's sequence of sentence identifiers.  Ordered
rules then claim parts of that sequence: a longer licence comes before the
shorter one that it contains, and what a rule has claimed is gone for the
rules after it.  Sentences that belong to no complete rule are reported as
leftovers, so that a cut or altered licence can be looked at.

Everything runs as Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _under(*names: str) -> list[str]:
    """The sentences that put something under a licence with these names."""
    return [f"Licensed under the {name}{end}." for name in names for end in ("", " License")]


# Known licence sentences: identifier -> wordings.  The wordings are those of
# the published licences and of the usual notices that point to them.  Each is
# one sentence by ``SENTENCE_END``, which also cuts at colons and semicolons.
LICENSE_SENTENCES = {
    "mit_ref": [*_under("MIT", "Expat", "MIT (Expat)"), "MIT License", "The MIT License (MIT)"],
    "mit_grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    ],
    "mit_notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software.",
    ],
    "as_is": ['THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.'],
    "isc_grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "isc_ref": [*_under("ISC"), "ISC License"],
    "bsd_grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd_source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd_binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd_endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "bsd_ref": [*_under("BSD 3-Clause", "BSD-3", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"), "BSD 3-Clause License"],
    "bsd2_ref": [*_under("BSD 2-Clause", "BSD-2", "2-Clause BSD", "Simplified BSD"), "BSD 2-Clause License"],
    "apache_text": ["Version 2.0, January 2004", "Apache License Version 2.0, January 2004"],
    "apache_ref": [
        *_under("Apache License, Version 2.0", "Apache 2.0", "Apache Software License 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'The holder licenses this file to you under the Apache License, Version 2.0 (the "License");',
    ],
    "apache_comply": ["you may not use this file except in compliance with the License."],
    "mpl2_ref": [
        *_under("Mozilla Public License, version 2.0", "Mozilla Public 2.0", "MPL 2.0"), "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    **{name: [*_under(f"CC {short} 4.0", f"Creative Commons {long} 4.0", f"Creative Commons {long} 4.0 International"),
              f"Creative Commons {long} 4.0 International Public License", f"{long} 4.0 International"]
       for name, short, long in [("cc_by", "BY", "Attribution"), ("cc_by_sa", "BY-SA", "Attribution-ShareAlike"),
                                 ("cc_by_nc", "BY-NC", "Attribution-NonCommercial")]},
    "cc0": [
        *_under("CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"), "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain.", *_under("Unlicense")],
    "spdx_tag": ["SPDX-License-Identifier:"],
    "reserved": ["All rights reserved."],
}
# The GNU licences: SPDX name and version, full name, and the date in the title of the text.
GNU_LICENSES = [
    ("GPL", "3.0", "General Public License", "29 June 2007"), ("GPL", "2.0", "General Public License", "June 1991"),
    ("LGPL", "3.0", "Lesser General Public License", "29 June 2007"),
    ("LGPL", "2.1", "Lesser General Public License", "February 1999"),
    ("AGPL", "3.0", "Affero General Public License", "19 November 2007"),
]
# Names that stand as a sentence of their own behind an SPDX tag.
SPDX_NAMES = [
    "MIT", "ISC", "BSD-3-Clause", "BSD-2-Clause", "Apache-2.0", "GPL-3.0-or-later", "GPL-3.0-only", "GPL-2.0-or-later",
    "GPL-2.0-only", "LGPL-3.0-or-later", "LGPL-3.0-only", "LGPL-2.1-or-later", "LGPL-2.1-only", "AGPL-3.0-or-later",
    "AGPL-3.0-only", "MPL-2.0",
    "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC-BY-4.0", "CC0-1.0", "Unlicense",
]
# A text that keeps all rights has this name, unless it also grants a licence:
# many licences follow a copyright line that ends in the same words.
RESERVED = "LicenseRef-All-Rights-Reserved"


def _gnu(family: str, version: str, title: str, date: str) -> tuple[dict[str, list[str]], list[tuple[str, list[str]]]]:
    """The known sentences and the rules of one GNU licence.

    The text of a licence names one version.  The notice at its end is an
    example for programs, and no offer of later versions.
    """
    number, key = version.removesuffix(".0"), family.lower()
    own, any_ = f"{key}{number.replace('.', '')}", f"v{number.replace('.', '')}"
    offer = "you can redistribute it and/or modify it under the terms of"
    published = "as published by the Free Software Foundation"
    later = [f"version {number} of the License, or (at your option) any later version", f"version {number}, or (at your option) any later version"]
    names = [f"{gnu}{name}{number}" for gnu in ("GNU ", "") for name in (f"{title} version ", f"{family} ", f"{family}v")]
    names += [f"version {number} of the GNU {title}", f"GNU {family} License {number}"]
    sentences = {
        f"{own}_text": [f"GNU {title} Version {number}, {date}"],
        f"{key}_offer": [f"{offer} the GNU {title} {published};"],
        f"{any_}_later": [f"either {end}." for end in later],
        f"{any_}_only": [f"version {number} of the License."],
        f"{own}_later": [
            *[f"{offer} the GNU {title} {published}, either {end}." for end in later],
            *_under(*[f"{name} {end}" for name in names for end in ("or later", "or any later version", "or (at your option) any later version")]),
        ],
        f"{own}_ref": [
            *_under(*names, *[f"{name} only" for name in names]), f"{offer} the GNU {title} version {number} {published}.",
            f"{offer} version {number} of the GNU {title} {published}.", f"{offer} the GNU {title} {published}, version {number} of the License.",
        ],
    }
    only, or_later = f"{family}-{version}-only", f"{family}-{version}-or-later"
    return sentences, [
        (only, [f"{own}_text", f"{key}_offer", f"{any_}_later"]), (only, [f"{own}_text", f"{own}_later"]), (only, [f"{own}_text"]),
        (or_later, [f"{own}_later"]), (or_later, [f"{key}_offer", f"{any_}_later"]),
        (only, [f"{own}_ref"]), (only, [f"{key}_offer", f"{any_}_only"]),
    ]


GNU_RULES = []
for sentences_and_rules in [_gnu(*names) for names in GNU_LICENSES]:
    LICENSE_SENTENCES |= sentences_and_rules[0]
    GNU_RULES += sentences_and_rules[1]

# Ordered rules: SPDX name and the sentence identifiers that must follow one
# another.  Unknown sentences between them don't count.
LICENSE_RULES = [
    ("MIT", ["mit_grant", "mit_notice", "as_is"]),
    ("ISC", ["isc_grant"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("BSD-3-Clause", ["bsd_ref"]),
    ("Apache-2.0", ["apache_ref", "apache_comply"]),
    ("Apache-2.0", ["apache_ref"]),
    ("Apache-2.0", ["apache_text"]),
    ("BSD-2-Clause", ["bsd2_ref"]),
    ("ISC", ["isc_ref"]),
    *GNU_RULES,
    ("MPL-2.0", ["mpl2_ref"]),
    ("MIT", ["mit_ref"]),
    ("CC-BY-NC-4.0", ["cc_by_nc"]),
    ("CC-BY-SA-4.0", ["cc_by_sa"]),
    ("CC-BY-4.0", ["cc_by"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
    *[(name, ["spdx_tag", f"={name}"]) for name in SPDX_NAMES],
    (RESERVED, ["reserved"]),
]

# A sentence ends after one of these marks and white space, but not between "v."
# and a version number, or at a line without letters and digits: an empty line,
# also within a comment, or a ruled one.
SENTENCE_END = r"(?<=[.!?:;])(?<!\sv\.)\s+|\n[^\p{L}\p{N}]*\n"
# What may stand between the words of a sentence: anything but letters,
# digits, and a full stop inside a number.
BETWEEN_WORDS = r"(?:(?!(?<=[0-9])\.[0-9])[^\p{L}\p{N}])+"
# Parts of a sentence that vary from text to text, and what stands for them.
VARIABLE_PARTS = [
    # "Version 2.0", "v2.0" and "2" are one version.
    (r"\bv(?:ersion)? ?(?=[0-9])", ""),
    (r"(?<![0-9.])([0-9])\.0(?![0-9.])", "$1"),
    # Titles and copyright lines without a full stop, before the sentence itself.
    (r"^.* (?=(?:permission is hereby granted free of charge|permission to use copy modify|redistribution and use in source"
     r"|redistributions (?:of source|in binary)|licenses this file to you under|this source code form is subject"
     r"|you can redistribute it and or modify it under) )", ""),
    # Holders and works with names.
    (r"^.*\bused to endorse or promote products derived from th(?:is|e) software without ", "no endorsement without "),
    (r"^.*\bwaived all copyright and related or neighboring rights to .*$", "all copyright waived"),
    # "This project is licensed under the terms of the X license, see the file LICENSE".
    (r"^(?:(?:(?!(?:not?|none|nothing|neither|if|unless|whether|when) )[^ ]+ ){1,5}(?:is|are) )?"
     r"(?:licensed|released|distributed|available|made available|provided|published)(?: to you)? under "
     r"(?:(?:the )?terms (?:and conditions )?of )?(?:(?:the|an?) )?(.+?)"
     r"(?: (?:see|as found|found|which|that can be|included|for details|for more) .*)?$", "licensed under $1"),
]


def _normal(text: str) -> str:
    """The normal form of a known sentence, as ``_normalised`` gives it in Spark."""
    words = re.sub(r"(?<=[0-9])\+", " or later", text.lower())
    words = re.sub(r"(?:(?!(?<=[0-9])\.[0-9])[^a-z0-9])+", " ", words).strip().replace("licence", "license")
    for pattern, constant in VARIABLE_PARTS:
        words = re.sub(pattern, constant.replace("$", "\\"), words)
    return words


def _normalised(sentence: Column) -> Column:
    words = F.regexp_replace(F.lower(sentence), r"(?<=[0-9])\+", " or later")
    words = F.replace(F.trim(F.regexp_replace(words, BETWEEN_WORDS, " ")), F.lit("licence"), F.lit("license"))
    for pattern, constant in VARIABLE_PARTS:
        words = F.regexp_replace(words, pattern, constant)
    return words


def _identified(text: Column) -> Column:
    """The identifiers of a text's known sentences, in order.

    A sentence may run over several lines; where it isn't known as a whole,
    each of its lines is looked up, for notices after text without a stop.
    """
    names = {_normal(wording): name for name, wordings in LICENSE_SENTENCES.items() for wording in wordings}
    names |= {_normal(name): f"={name}" for name in SPDX_NAMES}
    known = F.create_map(*[F.lit(value) for pair in names.items() for value in pair])

    def ids(sentence: Column) -> Column:
        whole = F.element_at(known, _normalised(sentence))
        lines = F.array_compact(F.transform(F.split(sentence, "\n"), lambda line: F.element_at(known, _normalised(line))))
        return F.when(whole.isNotNull(), F.array(whole)).when(F.contains(sentence, F.lit("\n")), lines).otherwise(
            F.expr("cast(array() as array<string>)"))

    return F.flatten(F.transform(F.split(text, SENTENCE_END), ids))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` with its ``licenses`` (SPDX names, each once, in
    rule order), the identified ``sentences`` and the ``leftover`` ones that no
    rule claimed.  A bare licence name, such as ``=MIT``, is never left over.

    Texts that are null, empty or free of licence sentences have empty arrays.
    Repeated rows stay; other columns are ignored.
    """
    anchor = "|".join(["licen[cs]e", "permission", "redistribution", "warranty", "software", "cc0", "rights", "endorse", "attribution",
                       r"(released|distributed|available|provided|published)\W+under"])
    text = F.coalesce("text", F.lit(""))
    sentences = F.when(F.regexp_like(text, F.lit(f"(?i){anchor}")), _identified(text)).otherwise(
        F.expr("cast(array() as array<string>)"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in ids)).alias("ids"))
                      for name, ids in LICENSE_RULES])
    sequence = F.array_join(F.transform("sentences", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    start = F.struct(sequence.alias("rest"), F.expr("cast(array() as array<string>)").alias("names"))

    def claim(acc, rule):
        alone = (rule["name"] != RESERVED) | (F.size(acc["names"]) == 0)
        found = F.contains(acc["rest"], rule["ids"]) & alone
        return F.struct(
            F.replace(acc["rest"], rule["ids"], F.lit("|")).alias("rest"),
            F.when(found, F.array_append(acc["names"], rule["name"])).otherwise(acc["names"]).alias("names"),
        )

    matched = docs.select("doc_id", sentences.alias("sentences"))
    return matched.withColumn("claims", F.aggregate(rules, start, claim)).select(
        "doc_id", F.array_distinct("claims.names").alias("licenses"), "sentences",
        F.regexp_extract_all("claims.rest", F.lit("<([a-z0-9_]+)>"), F.lit(1)).alias("leftover"),
    )


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every stored document names or quotes."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
