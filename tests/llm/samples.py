"""Small document tables made up for the tests, odd rows included."""

import random
import re

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("", "da", "fo", "gi", "ha", "ju", "lan", "mer")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    lines = [" ".join(draw.choices(WORDS, k=12)) for _ in range(n // 12 + 1)]
    return "\n".join(lines)


SHARED = prose(99, 70)
TEXTS = [
    (1, prose(1, 300)), (2, prose(2, 200)), (3, prose(1, 300)), (3, prose(1, 300)),   # a copy, entered twice
    (4, prose(1, 300).replace("bada", "badag", 1)), (5, None), (6, ""), (7, "  \n\t "), (8, "ba"),
    (None, prose(1, 300)), (None, None), (9, f"{prose(3, 90)}\n{SHARED}\n{prose(4, 60)}"),
    (10, f"{prose(5, 30)}\n{SHARED.upper()}"), (11, "ke " * 400), (12, "Été ñandú | 東京 🙂 " * 30),
    (13, prose(6, 30_000)), (-14, prose(7, 80)), (15, "z" * 30_000),
]
# Names that the operators use inside must not disturb them.
SCHEMA = "doc_id long, text string, source string, lang string, id string, row string, doc string, digest string, salt string"


def table(spark, texts=TEXTS):
    rows = [(i, t, None if i == 2 else "host", "en", "x", "x", "x", "x", "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain(rows=TEXTS):
    return [(i, t or "") for i, t in rows]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)
