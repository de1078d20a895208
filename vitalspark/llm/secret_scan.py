"""Secret scan: known credential forms, and strings that are new to a primed compressor.

Besides assignments, access keys and long hexadecimal runs, every long
string near a word such as "key" or "auth" is a candidate. It is compressed
together with the text around it by a zstandard compressor primed with common
identifiers; the bytes it adds per character tell how new it is. Names and
words repeat what the dictionary or the surroundings hold and add little,
random keys do not compress and are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import slices, texts_of

SPANS = "array<struct<kind: string, start: long, end: long>>"
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "novel"]

WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SHORTEST = 16    # characters of a candidate
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
PART = re.compile(r"[^=]+(?:=+$)?")  # of a candidate: a name before "=", or a value with its padding
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
SENSITIVE = re.compile(r"(?i:key|secret|token|passw|pwd|credential|auth|bearer|private|signature|session|webhook|access)", re.ASCII)
REACH = 48       # characters before a candidate in which a sensitive word counts
AROUND = 256     # characters on each side that the candidate is compressed with
NOVELTY = 0.85    # compressed bytes a character adds from which a string is reported

# Names and settings common in source code and configuration files.
IDENTIFIERS = """
import from return function const class public private static void string integer boolean float
true false null none undefined default example sample changeme placeholder localhost username user
password passwd secret token api_key apikey access_key secret_key private_key public_key client_id
client_secret auth_token refresh_token session_id bearer authorization credentials signature webhook
http:// https:// www. .com .org .net /api/v1/ /usr/local/bin /home/user index.html application/json
config settings environment production development staging database connection host port timeout
request response header content-type content-length user-agent cookie redirect callback handler
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 1234567890 00000000 11111111 xxxxxxxx
document element attribute property parameter argument variable expression statement identifier
version release license copyright author description keywords dependencies repository package module
"""


class Scanner:
    """Finds the spans of one text; the primed compressor is built once per task."""

    def __init__(self, identifiers: str = IDENTIFIERS, novelty: float = NOVELTY):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=6, dict_data=primed, write_content_size=False,
                                                 write_dict_id=False).compress
        self.novelty = novelty

    def added(self, text: str, start: int, end: int) -> float:
        """Compressed bytes per character that a string adds to its surroundings, other places of it blanked out."""
        string, size = text[start:end], end - start
        # Far enough to hold whole a place that the edge of the surroundings cuts.
        before = text[max(0, start - AROUND - size):start].replace(string, " " * size)[-AROUND:]
        after = text[end:end + AROUND + size].replace(string, " " * size)[:AROUND]
        whole = self.compress((before + after + string).encode())
        return (len(whole) - len(self.compress((before + after).encode()))) / size

    def is_novel(self, text: str, start: int, end: int) -> bool:
        """Whether a string has letters and digits, follows a sensitive word and is new to the compressor."""
        return bool(DIGIT.search(text, start, end) and LETTER.search(text, start, end) and SENSITIVE.search(text, max(0, start - REACH), start)
                    and self.added(text, start, end) >= self.novelty)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start and then kind."""
        found = []
        low = text.lower()
        if any(w in low for w in WORDS):
            found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        if "AKIA" in text:
            found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        known = sorted((s, e) for _, s, e in found)
        at = 0
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            while at < len(known) and known[at][1] <= start:
                at += 1
            if at < len(known) and known[at][0] < end:
                continue
            # In NAME=value the name tells what the value is; only the value is measured.
            parts = [(start + p.start(), start + p.end()) for p in PART.finditer(m[0]) if len(p[0]) >= SHORTEST]
            novel = [p for p in parts if self.is_novel(text, *p)]
            if not novel and parts != [(start, end)] and self.is_novel(text, start, end):
                novel = [(start, end)]
            found += [("novel", *p) for p in novel]
        return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identifiers: str = IDENTIFIERS, novelty: float = NOVELTY) -> DataFrame:
    """One row per input row: id and spans (kind, start, end; code points, end exclusive).

    A null or empty text has an empty list of spans; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(identifiers, novelty)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in slices(batch, "text"):
                found = [[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(t)]
                         for t in texts_of(part, "text")]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, kind)], ["id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id long, spans {SPANS}")


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """The text with each stretch that spans cover, overlapping ones together, replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of the input, with secrets in the text replaced by a mark; null texts stay null."""
    schema, name = docs.schema, text_col

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            for part in slices(batch, name):
                clean = [t if t is None else redact(t, scanner.spans(t)) for t in part.column(name).to_pylist()]
                at = part.schema.get_field_index(name)
                yield part.set_column(at, part.schema.field(at), pa.array(clean, part.schema.field(at).type))

    return docs.mapInArrow(run, schema)
