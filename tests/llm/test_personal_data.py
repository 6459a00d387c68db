"""Personal data in texts. All names, addresses and numbers are made up for these tests."""

import random
import re

from sortlake.llm.personal_data import KINDS, entities, sanitise


def digits(text):
    return re.sub("[^0-9]", "", text)


def valid_card(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return 14 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: valid_card(digits(t))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
)


def test_entities_equal_plain_patterns():
    rng = random.Random(1)
    texts = ["".join(rng.choices("a1.@+ -(2%é9", k=rng.randint(0, 40))) for _ in range(20_000)]
    texts += ["4111 1111-1111 1111 and +1 (555) 010-9999, a.b@c.de@f.gh 1.2.3.400 001.2.3.4.5", "1" * 16, "0" * 19]
    for text in texts:
        plain = [(m.start(), k, m.end()) for k, (_, p, valid) in enumerate(PLAIN) for m in re.finditer(p, text) if valid(m[0])]
        assert [s[:3] for s in entities(text)] == sorted(plain)
    assert [p[0] for p in PLAIN] == list(KINDS[:4])


def test_long_runs_take_linear_time():
    assert entities("a" * 2_000_000 + "@" + "1" * 2_000_000 + "+1" + " " * 2_000_000) == []


def test_words_that_reveal_an_address_are_removed(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    some = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, f"{some(20)} é {some(1)} Zorbelia {some(1)} wrote to z@example.com {some(20)}") for i in range(12)]
    rows += [(i, f"{some(30)} é wrote to {some(20)}") for i in range(12, 60)]
    rows += [(60, f"{some(10)} Zorbelia {some(10)}")]
    rows += [(i, "copied text with rareword by y@example.com in it") for i in range(61, 90)]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, spans string, row_key long")
    found = {r.doc_id: r for r in sanitise(docs).collect()}
    texts = dict(rows)
    for i in range(12):
        terms = [texts[i][s.start : s.end] for s in found[i].spans if s.kind == "term"]
        assert terms == ["Zorbelia"] and "Zorbelia" not in found[i].text and "<email>" in found[i].text
    assert "Zorbelia" not in found[60].text
    assert all(found[i].text == texts[i] and not found[i].spans for i in range(12, 60))
    assert all([s.kind for s in found[i].spans] == ["email"] for i in range(61, 90))
    assert found[1].row_key == 1


def test_odd_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a@b.c"), (4, "x" * 300_000), (4, "\x00 1.1.1.1")], "doc_id long, text string")
    found = sorted((str(r.doc_id), len(r.text or ""), len(r.spans)) for r in sanitise(docs).collect())
    assert found == [("1", 0, 0), ("2", 0, 0), ("4", 6, 1), ("4", 300_000, 0), ("None", 7, 1)]
    assert sanitise(docs.limit(0)).count() == 0
    assert sanitise(docs.select("text")).columns == ["text", "spans"]
