"""Recognise licences by their sentences.

Wrapped lines of a text are joined and its sentences normalised; the known sentences of
licences and short notices that occur in them, also with other words around, make the
document a sequence of their numbers. A licence is found where the sequence holds its
sentences in the order of one of its rules, with other text allowed between them.
A tag such as ``SPDX-License-Identifier: MIT`` counts with the first identifier behind it,
and a licence's bare name where it stands alone, as a heading does. Everything is a
DataFrame expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names by which short notices call a licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache Software License, Version 2.0", "Apache 2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL 3", "GPL 3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL 2", "GPL 2"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL 3", "LGPL 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL 2.1", "LGPL 2.1"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL 3", "AGPL 3"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "CC-BY-3.0": ["CC BY 3.0", "Creative Commons Attribution 3.0"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0", "Creative Commons Attribution-Share Alike 3.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-Share Alike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0", "Creative Commons Attribution-Non Commercial 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
}


class NotNext(str):
    """A sentence that must not be the next known one after those before it in a rule."""


class Alone(str):
    """Words that count only as a whole sentence, such as a heading."""


_GNU = "redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation"
_GNU_HEAD = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed"

_BSD = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"]
_BSD_NAMES = "contributors may be used to endorse or promote products derived from this software without specific prior written permission"

#: Each rule is the licence's name and its sentences, or parts of sentences, in order. A
#: licence may have several rules.
RULES = [
    *((licence, [f"licensed under the {name}"]) for licence, names in NAMES.items() for name in names),
    *((licence, [f"SPDX-License-Identifier: {licence}"]) for licence in [*NAMES, "Unlicense"]),
    *((licence, [Alone(words)]) for licence, names in NAMES.items() for name in names
      for words in (f"{name.removesuffix(' License')} License", f"The {name.removesuffix(' License')} License", f"License: {name}")),
    ("Apache-2.0", ["Apache License Version 2.0, January 2004", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"]),
    *((licence, [_GNU.format(name) + f"{either} version {number} of the License"])
      for licence, name, number in (("GPL-3.0", "General Public License", 3), ("GPL-2.0", "General Public License", 2),
                                    ("LGPL-3.0", "Lesser General Public License", 3),
                                    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("AGPL-3.0", "Affero General Public License", 3))
      for either in (", either", ",")),
    ("GPL-2.0", [_GNU.format("General Public License version 2")]),
    ("GPL-3.0", [_GNU.format("General Public License version 3")]),
    ("GPL-3.0", ["GNU General Public License Version 3, 29 June 2007", _GNU_HEAD]),
    ("GPL-2.0", ["GNU General Public License Version 2, June 1991", _GNU_HEAD]),
    ("LGPL-3.0", ["GNU Lesser General Public License Version 3, 29 June 2007", _GNU_HEAD]),
    ("LGPL-2.1", ["GNU Lesser General Public License Version 2.1, February 1999", _GNU_HEAD]),
    ("AGPL-3.0", ["GNU Affero General Public License Version 3, 19 November 2007", _GNU_HEAD]),
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
             "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
             "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"]),
    ("BSD-3-Clause", [*_BSD, _BSD_NAMES]),
    ("BSD-2-Clause", [*_BSD, NotNext(_BSD_NAMES)]),
    *(("ISC", [f"Permission to use, copy, modify, {word} distribute this software for any purpose with or without fee is hereby granted, "
               "provided that the above copyright notice and this permission notice appear in all copies"]) for word in ("and", "and/or")),
    *((licence, [f"bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License"])
      for licence, name in (("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"), ("CC-BY-NC-4.0", "Attribution-NonCommercial"))),
    ("CC0-1.0", ["CC0 1.0 Universal", "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain"]),
]

#: Applied in order to lower-case text, by Spark and by Python alike.
_STEPS = [
    ("[\"'`‘’“”]+", ""),
    (r"(?m)^[^a-z0-9\n]+", ""),  # indents and comment marks before a line
    (r"\n\s*\n", " . "),  # an empty line ends a sentence, other line feeds don't
    (r"(?:\b|(?<=gpl))v(?:er|ersion)?\.?\s*(?=[0-9])", " "),  # 'v. 2.0', 'version 2' and 'gplv2' are '2'
    (r"(?<=[0-9])\.0(?!\.?[0-9])", ""),
    (r"\s+", " "),
    (r"[.!?]+(?![a-z0-9])", "\n"),
    (r"[^a-z0-9.\n]+", " "),
    (r"\blicence", "license"),
    (r"\b(?:licensed|released|distributed|available|published|provided) under (?:(?:the )?terms (?:and conditions )?of )?(?:(?:the|an?) )?", "licensed under "),
]

#: Texts without any of these words hold no known sentence.
_HINT = r"(?i)licen[sc]e|released|distributed|available|published|provided|redistribut|permission|waives|public\s"
#: Words before a notice that take it back.
_DENIED = r"(?<!\b(?:not|never|no longer|formerly|previously)(?: be| been| yet)?)"


def normalised(text: Column) -> Column:
    """Lower-case words with single spaces; every sentence ends with a line feed."""
    text = F.lower(text)
    for pattern, new in _STEPS:
        text = F.regexp_replace(text, pattern, new)
    return text


def _normalised(sentence: str) -> str:
    """What ``normalised`` makes of a known sentence; bars stand for a sentence's ends."""
    text = sentence.lower()
    for pattern, new in _STEPS:
        text = re.sub(pattern, new, text)
    return f"| {text.strip()} |" if isinstance(sentence, Alone) else text.strip()


def _in_order(sentences: list[str], known: dict[str, int]) -> str:
    """Pattern of a rule in a sequence of sentence numbers."""
    pattern = ""
    for sentence in sentences:
        number = f",{known[_normalised(sentence)]},"
        pattern += f"(?!{number})" if isinstance(sentence, NotNext) else f".*{number}"
    return pattern


def known_sentences() -> dict[str, int]:
    """Number of every distinct sentence of the rules, normalised."""
    return {s: k for k, s in enumerate(dict.fromkeys(_normalised(s) for _, sentences in RULES for s in sentences))}


def find_licences(documents: DataFrame) -> DataFrame:
    """``(doc_id, licences, sentences)`` for every document.

    ``sentences`` lists the known licence sentences of the text, in order, as
    ``(place, sentence)`` with the place counted in sentences; ``licences`` lists the
    licences with a matching rule, in alphabetical order. Both are empty for NULL and
    empty texts and for texts without a licence.
    """
    known = known_sentences()
    numbers = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    # found without using up text, as known sentences may overlap; of those with the same start, the longest
    wanted = "|".join(re.escape(s).replace(r"\ ", " ") for s in sorted(known, key=len, reverse=True))
    pattern = F.lit(f"(?= ({wanted})(?: |$)){_DENIED}")
    plain = F.when(F.col("text").rlike(_HINT), normalised(F.col("text"))).otherwise("")
    parts = F.filter(F.split(plain, "\n"), lambda s: F.trim(s) != "")
    found = F.flatten(F.transform(parts, lambda s, i: F.transform(
        F.regexp_extract_all(F.concat(F.lit(" | "), F.trim(s), F.lit(" |")), pattern, F.lit(1)),
        lambda m: F.struct(i.alias("place"), F.element_at(numbers, m).alias("sentence")))))
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), found.alias("sentences"))
    # a rule holds if its numbers occur in the sequence in its order
    sequence = F.concat(F.lit(","), F.array_join(F.transform("sentences", lambda s: s["sentence"].cast("string")), ",,"), F.lit(","))
    names = [F.when(F.col("sequence").rlike(_in_order(sentences, known)), F.lit(name)) for name, sentences in RULES]
    return (found.withColumn("sequence", sequence)
            .select("doc_id", F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))).alias("licences"), "sentences"))


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
