"""Rules, scans, tokens, packing, placement and the classifier on small tables."""

import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import TEXTS, folded, plain, prose, table, words
from vitalspark.llm import cotraining, license_scan, line_rules, packing, secret_scan, sharding, word_bpe


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


SPECIAL = [(20, "<|endoftext|>one <|startoftext|>"), (21, "  a   b\n\n  c\t\t"), (22, "ΑΣ İ\x1c\x1dáb it's I'LL"),
           (23, "aaaaaaa aaaa 12345"), (24, "é ́x \x85\xa0y")]


def test_word_counts(spark):
    def measure(text):
        w = words(text)
        grams = Counter(zip(w, w[1:], w[2:]))
        repeat = {k + j for k in range(len(w) - 2) if grams[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeat), len(w) < 50 or 100 * len(repeat) > 50 * len(w))

    found = line_rules.quality_rules(table(spark)).collect()
    assert Counter((r.id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in found) == Counter((i, *measure(t)) for i, t in plain())


def test_lines_that_many_documents_share(spark):
    banner = "Menu  Home About 2024"
    docs = [(i, f"{banner}\n{prose(i, 100)}") for i in range(40)] + [(50, "\n".join([banner] * 30))]
    found = {r.id: r for r in line_rules.quality_rules(table(spark, docs)).collect()}
    assert all(found[i].kept and len(found[i].removed_lines) == 1 for i in range(40) if i != 2)
    assert found[2].removed_lines is None  # alone on its host
    assert not found[50].kept and found[50].left_share == 0
    clean = {r.doc_id: r.text for r in line_rules.apply_quality_rules(table(spark, docs)).collect()}
    assert clean == {i: prose(i, 100) if i != 2 else docs[2][1] for i in range(40)}


def test_near_copies_are_not_boilerplate(spark):
    def copy(i):
        lines = prose(500, 200).split("\n")
        lines[i % len(lines)] += f" edit{i}"
        return "\n".join(lines)

    banner = "Menu Home About"
    others = [(i, f"{banner}\n{prose(i, 100)}") for i in range(100, 160)]
    found = {r.id: r for r in line_rules.quality_rules(table(spark, [(i, copy(i)) for i in range(200, 260)] + others)).collect()}
    assert all(found[i].kept and found[i].removed_lines is None for i in range(200, 260))
    assert all(found[i].kept and len(found[i].removed_lines) == 1 for i, _ in others)


def test_secrets(spark):
    # The credentials below are made up for the test.
    key = "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=40))
    text = f"token: abc password = 'hunter22' AKIA{'Q7' * 9} and {'0af1' * 7}, 🙂 auth key {key} but name getUserAuthHandler2Default"
    spans = secret_scan.Scanner().spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", "password = 'hunter22"), ("access", "AKIA" + "Q7" * 9), ("hex", "0af1" * 7), ("novel", key)]
    assert secret_scan.redact(text, spans).count("[SECRET]") == 4 and key not in secret_scan.redact(text, spans)
    docs = [*TEXTS, (30, text)]
    found = {r.id: r.spans for r in secret_scan.find_secrets(table(spark, docs)).collect() if r.spans}
    assert {i: [tuple(s) for s in v] for i, v in found.items()} == {30: spans}
    clean = secret_scan.redact_secrets(table(spark, docs))
    assert clean.columns == table(spark).columns
    assert Counter(r.text for r in clean.collect()) == Counter(
        secret_scan.redact(text, spans) if i == 30 else t for i, t in docs)


def test_secrets_set_without_spaces():
    # The credentials below are made up for the test.
    key = "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=40))
    scan = secret_scan.Scanner().spans
    for name in ("ENCRYPTION_KEY", "private_key", "MY_SERVICE_2_ENCRYPTION_KEY"):
        for value in (key, key + "=="):
            text = f"export {name}={value}\n"
            assert [(k, text[a:b]) for k, a, b in scan(text)] == [("novel", value)]
    assert scan("export MY_SERVICE_2_ENCRYPTION_KEY=default_user_name_version2") == []


def test_secrets_that_stand_twice():
    # The credential below is made up for the test.
    key = "".join(random.Random(3).choices(string.ascii_letters + string.digits, k=40))
    for gap in (1, 190, 215, 230, 300):  # the edge of the surroundings may cut the other place
        text = f"auth key {key}\n{'and so on ' * 40}"[:50 + gap] + f" auth key {key}"
        assert [(k, text[a:b]) for k, a, b in secret_scan.Scanner().spans(text)] == [("novel", key)] * 2


def test_licenses(spark):
    docs = [*TEXTS, (40, "Released under the MIT License. UNDER THE MIT-LICENSE"), (41, "Apache License, Version 2.0"),
            (42, "GNU Lesser General Public License v3"), (43, "SPDX-License-Identifier: BSD-3-Clause"), (44, "a mit of licence")]
    found = {r.id: r for r in license_scan.find_licenses(table(spark, docs)).collect()}
    assert len(found) == len({i for i, _ in docs})
    assert [tuple(p) for p in found[40].phrases] == [("mit", 1), ("mit", 5)]
    labels = {i: {d.label for d in r.detections} for i, r in found.items() if r.detections}
    assert labels == {40: {"mit"}, 41: {"apache-2"}, 42: {"lgpl-3"}, 43: {"bsd-3"}}
    for i, t in docs:
        if i is not None:
            assert found[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(t or "")))


def test_licenses_named_without_other_license_words():
    scan = license_scan.Scanner().scan
    for text, label in (("Distributed under the terms of the GPL v2", "gpl-2"), ("https://www.mozilla.org/MPL/MPL-1.1", "mpl-1.1"),
                        ("http://scripts.sil.org/OFL", "ofl-1.1"), ("Licensed under the GFDL", "gfdl"),
                        ("Altered source versions must be plainly marked as such, and must not be misrepresented", "zlib")):
        assert [d[0] for d in scan(text)[2]] == [label]


def test_token_round_trip(spark):
    path = vocabulary("word_bpe_49k.json")
    library, docs = Tokenizer.from_file(path), [*TEXTS, *SPECIAL]
    expected = Counter()
    for i, t in plain(docs):
        ids = library.encode(t, add_special_tokens=False).ids
        expected[i, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    found = word_bpe.encode_decode(table(spark, docs), path).collect()
    assert Counter((r.id, bytes(r.ids), r.decoded) for r in found) == expected


def test_packing(spark):
    path = vocabulary("byte_bpe_50k.json")
    library, docs = Tokenizer.from_file(path), [*TEXTS, *SPECIAL]
    expected = Counter()
    for i, t in plain(docs):
        ids = np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 1024):
            piece = ids[start:start + 1024]
            expected[i, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    found = packing.pack(table(spark, docs), path).collect()
    assert Counter((r.id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024


def test_packed_histogram_places_every_piece_with_little_padding():
    draw = random.Random(5)
    counts = Counter(min(1024, int(draw.expovariate(1 / 400)) + 1) for _ in range(20_000))
    patterns = packing.pack_histogram(dict(counts))
    placed = Counter()
    for pattern, n in patterns.items():
        assert sum(pattern) <= 1024
        for length in pattern:
            placed[length] += n
    assert placed == counts
    assert sum(k * n for k, n in counts.items()) > 0.99 * 1024 * sum(patterns.values())


def test_placement(spark):
    shards = [f"s{i}" for i in range(10)]
    owner = sharding.lookup_table(shards, 10_007)
    sizes = Counter(owner)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = sharding.lookup_table(shards[:-1], 10_007)
    moved = sum(a != b for a, b in zip(owner, fewer) if a != 9)
    assert moved < 0.1 * 10_007
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 10_000)
    found = sharding.place(table(spark), shards).collect()
    assert Counter(r.id for r in found) == Counter(i for i, _ in TEXTS)
    assert len({(r.id, r.shard) for r in found}) == len({i for i, _ in TEXTS})


def test_classifier_on_held_out_documents(spark):
    junk = lambda i: " ".join(w + "%$#"[i % 3] * 3 for w in prose(i, 80).split()) if i % 2 else "ke " * 90
    docs = [(i, junk(i) if i % 4 == 0 or i % 4 == 1 and i % 3 == 0 else prose(i, 80)) for i in range(400)]
    bad = {i: i % 4 == 0 or i % 4 == 1 and i % 3 == 0 for i in range(400)}
    labels = spark.createDataFrame([(i, int(not bad[i])) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, quality int")
    found = cotraining.score_quality(table(spark, docs), labels).collect()
    assert len(found) == 400
    right = [(r.score >= 0.5) != bad[r.id] for r in found if r.id >= 200]
    assert sum(right) > 0.97 * len(right)
    assert all(r.score is None for r in cotraining.score_quality(table(spark), labels.limit(0)).collect())
    assert all(0 <= r.score <= 1 for r in cotraining.score_quality(table(spark, docs + TEXTS), labels).collect())


@pytest.mark.parametrize("text", ["ab " + " " * 1_000_000 + "c", "\n" * 1_000_000, " \n" * 20_000 + "<|endoftext|> x", "a" + "\t" * 20_000 + " b" + "\u2003" * 10_000])
def test_long_white_space_is_encoded(text):
    path = vocabulary("byte_bpe_50k.json")
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert list(packing.encode(packing.byte_encoding(path), text)) == expected


def test_long_words_are_merged_in_time():
    path, draw = vocabulary("word_bpe_49k.json"), random.Random(8)
    library, bpe = Tokenizer.from_file(path), word_bpe.load(path)
    texts = ["".join(draw.choices("abcdeing", k=200_000)), "ab" * 2_000 + " cd " + "a" * 3_001 + " ef", "the" * 900, "e" * 1_000_000]
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_runs_are_scanned_in_time():
    draw = random.Random(9)
    letters = "key = " + "".join(draw.choices("ACGT", k=1_000_000))  # made up
    assert secret_scan.Scanner().spans(letters) == []
    n, places, hits = license_scan.Scanner().scan("under the mit license " * 50_000)
    assert n == 200_000 and [w for _, w in places] == [*range(0, n, 4)] and len(hits) >= 49_999


@pytest.mark.parametrize("text, label", [
    ("This work is under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa"), ("Text: CC BY-SA 4.0", "cc-by-sa"),
    ("Photo (CC BY 2.0) by me", "cc-by"), ("Licensed under the BSD license.", "bsd"), ("the 3-clause BSD license", "bsd-3"),
    ("Licensed under the GPL.", "gpl"), ("released under the GNU General Public License", "gpl"), ("licensed under the GPLv3", "gpl-3"),
    ("under the GNU Lesser General Public License", "lgpl"), ("the GNU Affero General Public License", "agpl"),
    ("GNU General Public License, version 2", "gpl-2"), ("a general license to publish", None)])
def test_usual_license_wording(text, label):
    assert {h[0] for h in license_scan.Scanner().scan(text)[2]} == ({label} if label else set())


def test_empty_tables(spark):
    none = table(spark, TEXTS[:1]).limit(0)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for run in (line_rules.quality_rules, line_rules.apply_quality_rules, secret_scan.find_secrets,
                secret_scan.redact_secrets, license_scan.find_licenses, lambda d: sharding.place(d, ["a"]),
                lambda d: word_bpe.encode_decode(d, vocabulary("word_bpe_49k.json")),
                lambda d: packing.pack(d, vocabulary("byte_bpe_50k.json")),
                lambda d: cotraining.score_quality(d, labels)):
        assert run(none).collect() == []
