from itertools import permutations

from vitalspark.llm.filter_audit import audit_filters

from tests.llm.samples import TEXTS, table, words

LABELS = [(1, 1, 0), (2, 0, 1), (4, 1, None), (11, 1, 1), (77, 1, 1), (None, 1, 1)]  # made up for the test
LANGS = {1: "en", 3: "de", 4: None, 9: ""}


def failures(rows):
    """The filters that each (id, text, part) fails, one row at a time."""
    ids = {}
    for i, text, _ in rows:
        ids.setdefault(text, []).append(float("inf") if i is None else i)
    for i, text, _ in rows:
        found = words(text)
        caps = sum("A" <= c <= "Z" for c in text)
        yield {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found), "C": 100 * caps > 3 * len(text),
               "D": any(c in "#$%&*|" for c in text),
               "E": min(ids[text]) < (float("inf") if i is None else i)}


def plain_audit(rows):
    good, toxic = {i for i, q, _ in LABELS if q == 1 and i}, {i for i, _, t in LABELS if t == 1 and i}
    fails, out = list(failures(rows)), {}
    for part in {r[2] for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, fails) if r[2] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = mine, []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if r[1][name]]
                redundant = sum(f[name] for _, f in gone)
                left, gone = [r for r in left if not r[1][name]], gone + removed
                total[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(f[name] and sum(f.values()) == 1 for _, f in mine),
                    sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
        for key in [k for k in out if k[0] == part]:
            out[key].append(total[key[1][key[2] - 1]])
    return out


def test_every_order_matches_filtering_row_by_row(spark):
    texts = TEXTS + [(20, "AB " * 250), (21, "AB " * 250), (19, "AB " * 250), (22, "a#b " + TEXTS[1][1])]
    rows = [(i, t, LANGS.get(i, "en"), "x", "x", 0) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, n string, quality int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {(r[0], r[1], r[2]): list(r[3:]) for r in audit_filters(docs.repartition(3), labels).collect()}
    assert found == plain_audit([(i, t or "", p or "") for i, t, p, *_ in rows])


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert audit_filters(table(spark).limit(0), labels).count() == 0
