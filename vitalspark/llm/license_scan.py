"""License scan by ordered signature rules.

Texts are reduced to lower-case words. A rule is a regular expression with a
keyword that must occur before it runs, a priority and a confidence; each
license has rules for its tag, its address, grants under its name and its
name alone, and some have rules for sentences of their text. A detection that
lies inside another of higher priority, or inside a longer one of the same,
is dropped, so "Lesser General Public License" is not also reported as the
General Public License.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import slices, texts_of

# Phrases that name a license for certain, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# label | pattern of the name | pattern of the tag | pattern of the address | keywords, one of which a text must hold
LICENSES = """
mit | mit | mit | opensource org licenses mit | mit
apache-2 | apache(?: software)?(?: license)? (?:version |v)?2(?: 0)? | apache 2(?: 0)? | apache org licenses license 2 0 | apache
apache-1.1 | apache(?: software)?(?: license)? (?:version |v)?1 1 | apache 1 1 | apache org licenses license 1 1 | apache
bsd-2 | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) | bsd 2 clause | opensource org licenses bsd 2 clause | bsd
bsd-3 | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) | bsd 3 clause | opensource org licenses bsd 3 clause | bsd
bsd-4 | (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd) | bsd 4 clause | directory fsf org wiki license bsd 4clause | bsd
bsd | bsd | bsd | opensource org licenses bsd license | bsd
0bsd | (?:zero clause bsd|0bsd) | 0bsd | opensource org licenses 0bsd | bsd
gpl-2 | (?:gnu )?(?:gpl|general public license) ?(?:version |v)?2(?: 0)? | gpl 2 0(?: only| or later)? | gnu org licenses (?:old licenses )?gpl 2 0 | gpl, general public
gpl-3 | (?:gnu )?(?:gpl|general public license) ?(?:version |v)?3(?: 0)? | gpl 3 0(?: only| or later)? | gnu org licenses gpl 3 0 | gpl, general public
gpl | (?:gnu )?(?:gpl|general public license) | gpl | gnu org licenses gpl | gpl, general public
lgpl-2.1 | (?:gnu )?(?:lgpl|lesser general public license) ?(?:version |v)?2 1 | lgpl 2 1(?: only| or later)? | gnu org licenses (?:old licenses )?lgpl 2 1 | lgpl, lesser
lgpl-3 | (?:gnu )?(?:lgpl|lesser general public license) ?(?:version |v)?3(?: 0)? | lgpl 3 0(?: only| or later)? | gnu org licenses lgpl 3 0 | lgpl, lesser
lgpl | (?:gnu )?(?:lgpl|(?:lesser|library) general public license) | lgpl | gnu org licenses lgpl | lgpl, lesser, library general
agpl-3 | (?:gnu )?(?:agpl|affero general public license) ?(?:version |v)?3(?: 0)? | agpl 3 0(?: only| or later)? | gnu org licenses agpl 3 0 | agpl, affero
agpl | (?:gnu )?(?:agpl|affero general public license) | agpl | gnu org licenses agpl | agpl, affero
gfdl | (?:gfdl|gnu free documentation license) | gfdl 1 [123](?: only| or later)? | gnu org licenses fdl | gfdl, free documentation
mpl-1.1 | mozilla public license (?:version |v)?1 1 | mpl 1 1 | mozilla org mpl mpl 1 1 | mozilla
mpl-2 | mozilla public license(?: version| v)?(?: ?2(?: 0)?)? | mpl 2 0 | mozilla org (?:en us )?mpl 2 0 | mozilla
epl-1 | eclipse public license (?:version |v)?1(?: 0)? | epl 1 0 | eclipse org legal epl v10 | eclipse
epl-2 | eclipse public license(?: version| v)?(?: ?2(?: 0)?)? | epl 2 0 | eclipse org legal epl (?:2 0|v20) | eclipse
cddl-1 | common development and distribution license | cddl 1 [01] | opensource org licenses cddl | common development
cpl-1 | common public license | cpl 1 0 | opensource org licenses cpl | common public
eupl-1.2 | european union public licen[cs]e | eupl 1 2 | joinup ec europa eu collection eupl | european
isc | isc | isc | opensource org licenses isc | isc
zlib | zlib(?: libpng)? | zlib | opensource org licenses zlib | zlib
boost-1 | boost software license | bsl 1 0 | boost org license 1 0 | boost
artistic-1 | artistic license 1(?: 0)? | artistic 1 0 | opensource org licenses artistic 1 0 | artistic
artistic-2 | artistic license(?: 2(?: 0)?)? | artistic 2 0 | opensource org licenses artistic 2 0 | artistic
psf-2 | (?:python software foundation|psf) license | psf 2 0 | docs python org 3 license | python, psf
php-3 | php license | php 3 0 1? | php net license 3 | php
ruby | ruby license | ruby | ruby lang org en about license | ruby
postgresql | postgresql licen[cs]e | postgresql | opensource org licenses postgresql | postgresql
openssl | openssl license | openssl | openssl org source license | openssl
ofl-1.1 | (?:sil )?open font license | ofl 1 1 | scripts sil org ofl | open font
wtfpl | (?:wtfpl|do what the fuck you want to public license) | wtfpl | wtfpl net | wtfpl, public license
unlicense | unlicense | unlicense | unlicense org | unlicense
upl-1 | universal permissive license | upl 1 0 | opensource org licenses upl | universal
ms-pl | microsoft public license | ms pl | opensource org licenses ms pl | microsoft
ms-rl | microsoft reciprocal license | ms rl | opensource org licenses ms rl | microsoft
odbl-1 | open database license | odbl 1 0 | opendatacommons org licenses odbl | open database
pddl-1 | public domain dedication and license | pddl 1 0 | opendatacommons org licenses pddl | public domain
cc0-1 | (?:cc0|cc zero|creative commons zero) | cc0 1 0 | creativecommons org publicdomain zero | cc0, cc zero, creative commons
cc-by | (?:cc by|creative commons attribution)(?: [1-4] [05])?(?: international| unported)? | cc by [1-4] [05] | creativecommons org licenses by [1-4] | cc by, creative commons
cc-by-sa | (?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?(?: international| unported)? | cc by sa [1-4] [05] | creativecommons org licenses by sa | cc by, creative commons
cc-by-nd | (?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?(?: international| unported)? | cc by nd [1-4] [05] | creativecommons org licenses by nd | cc by, creative commons
cc-by-nc | (?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?(?: international| unported)? | cc by nc [1-4] [05] | creativecommons org licenses by nc [1-4] | cc by, creative commons
cc-by-nc-sa | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?(?: international| unported)? | cc by nc sa [1-4] [05] | creativecommons org licenses by nc sa | cc by, creative commons
cc-by-nc-nd | (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?(?: international| unported)? | cc by nc nd [1-4] [05] | creativecommons org licenses by nc nd | cc by, creative commons
"""

# label | sentence of the license's own text | keyword
SENTENCES = """
mit | permission is hereby granted free of charge to any person obtaining a copy of this software | hereby
isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted | hereby
bsd-2 | redistribution and use in source and binary forms with or without modification are permitted | redistribution
bsd-3 | neither the name of .{1,120}? nor the names of its contributors may be used to endorse or promote products | endorse
bsd-4 | all advertising materials mentioning features or use of this software must display | advertising
zlib | altered source versions must be plainly marked as such and must not be misrepresented | misrepresented
gpl-3 | gnu general public license version 3 29 june 2007 | gnu
gpl-2 | gnu general public license version 2 june 1991 | gnu
gpl | you can redistribute it and or modify it under the terms of the gnu general public license | gnu
lgpl | you can redistribute it and or modify it under the terms of the gnu lesser general public license | gnu
agpl-3 | you can redistribute it and or modify it under the terms of the gnu affero general public license | gnu
mpl-2 | this source code form is subject to the terms of the mozilla public license | mozilla
unlicense | this is free and unencumbered software released into the public domain | unencumbered
boost-1 | permission is hereby granted free of charge to any person or organization obtaining a copy | hereby
apache-2 | you may not use this file except in compliance with the license | compliance
cc0-1 | has waived all copyright and related or neighboring rights | waived
"""


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float


def rules() -> list[Rule]:
    """All rules, highest priority first."""
    found = []

    def add(label: str, keywords: str, pattern: str, priority: int, confidence: float) -> None:
        found.append(Rule(label, tuple(k.encode() for k in keywords.split(", ")),
                          re.compile(rf"(?<![^ ]){pattern}(?![^ ])".encode()), priority, confidence))

    for line in LICENSES.strip().splitlines():
        label, name, tag, address, keyword = (x.strip() for x in line.split(" | "))
        add(label, "spdx", f"spdx license identifier {tag}", 5, 1.0)
        add(label, address.split()[0], address, 4, 0.95)
        add(label, keyword, f"(?:licensed|released|distributed|available|published|provided|covered) (?:under|by) "
                            f"(?:the )?(?:terms of )?(?:the )?(?:conditions of )?(?:the )?{name}(?: licen[cs]e)?", 3, 0.9)
        add(label, keyword, rf"licen[cs]e (?:is )?(?:the )?{name}(?: licen[cs]e)?", 2, 0.8)
        add(label, keyword, rf"{name} licen[cs]e" if "licen" not in name else name, 1, 0.7)
        if label.startswith("cc"):  # with its version the tag names the license by itself
            add(label, keyword, tag, 1, 0.7)
    for line in SENTENCES.strip().splitlines():
        label, sentence, keyword = (x.strip() for x in line.split(" | "))
        add(label, keyword, sentence, 4, 0.95)
    return sorted(found, key=lambda r: -r.priority)


_WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


class Scanner:
    def __init__(self) -> None:
        self.rules = rules()
        self.keywords = {k for r in self.rules for k in r.keywords}
        self.phrases = [(f" {p} ".encode(), label) for p, label in PHRASES.items()]

    def scan(self, text: str) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Number of words; (label, word) of each phrase; (label, start, end, confidence) in words of each detection."""
        words = text.encode().translate(_WORD_BYTES).split()
        joined = b" ".join(words)
        padded = b" " + joined + b" "
        spaces = np.flatnonzero(np.frombuffer(padded, np.uint8) == 32)
        word_at = lambda at: int(np.searchsorted(spaces, at))  # of a place in the padded text
        places = []
        for phrase, label in self.phrases:
            at = padded.find(phrase)
            while at >= 0:
                places.append((label, word_at(at)))
                at = padded.find(phrase, at + 1)
        held = {k for k in self.keywords if k in joined}
        hits = [(r.priority, m.start(), m.end(), r.label, r.confidence)
                for r in self.rules if not held.isdisjoint(r.keywords)
                for m in r.pattern.finditer(joined)]
        hits.sort(key=lambda h: (-h[0], h[1] - h[2], h[1], h[3]))
        kept = []
        reach = np.zeros(len(joined), np.int64)  # for each place the farthest end of a kept detection over it
        for _, start, end, label, confidence in hits:
            if reach[start] < end:
                kept.append((label, word_at(start), word_at(end + 1), confidence))
                np.maximum(reach[start:end], end, out=reach[start:end])
        return len(words), places, sorted(kept, key=lambda k: k[1:3])


SCHEMA = ("id long, n_words long, phrases array<struct<label: string, word: long>>, "
          "detections array<struct<label: string, start: long, end: long, confidence: double>>")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_words, phrases (label, word) and detections (label, start, end, confidence).

    Places count words from 0, ends are exclusive. A null or empty text has no
    words and empty lists; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
        detection = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                        ("confidence", pa.float64())]))
        for batch in batches:
            for part in slices(batch, "text"):
                n, places, hits = zip(*map(scanner.scan, texts_of(part, "text")))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(n, pa.int64()),
                    pa.array([[dict(zip(("label", "word"), x)) for x in p] for p in places], place),
                    pa.array([[dict(zip(("label", "start", "end", "confidence"), x)) for x in h] for h in hits],
                             detection)], ["id", "n_words", "phrases", "detections"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)
