"""The filter audit against a plain run of every order on small made-up documents."""

from __future__ import annotations

import math
import random
import re
from itertools import permutations

from estatepulse.llm import filter_audit


def made_up_documents():
    dice = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(120):
        few = dice.random() < 0.4
        text = " ".join(dice.sample(words, 120) if dice.random() < 0.5 else dice.choices(words[:90], k=130))
        text = text[:80] if few else text
        text = text.upper() if dice.random() < 0.3 else text
        rows.append((i, text + dice.choice(["", " #", "\n\t", " 5%"]), dice.choice(["en", "de", None, ""])))
    rows += [(200 + i, rows[i % 7][1], dice.choice(["en", "fr"])) for i in range(30)]
    return rows + [(300, None, "en"), (301, "", "fr"), (302, "", None), (5, rows[5][1], "en"), (None, rows[2][1], "de"), (None, "no id", "de")]


def failures(rows):
    first = {}
    for i, text, _ in rows:
        at = math.inf if i is None else i
        first[text or ""] = min(first.get(text or "", math.inf), at)
    for i, text, lang in rows:
        text, at = text or "", math.inf if i is None else i
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": at > first[text],
        }
        yield i, lang or "", {f for f, bad in fails.items() if bad}


def test_every_order_equals_a_plain_run(spark):
    rows = made_up_documents()
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 240, 2)]
    good, toxic = {i for i, g, _ in labels if g}, {i for i, _, t in labels if t}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    marks = spark.createDataFrame([(i, int(g), int(t)) for i, g, t in labels], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failure_counts(filter_audit.failed_filters(docs, "lang"), marks), "ABCDE")
    wanted, shapley = {}, {}
    judged = list(failures(rows))
    for part in {lang for _, lang, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, fails) for i, lang, fails in judged if lang == part]
            everyone = list(left)
            for step, f in enumerate(order, 1):
                removed = [(i, fails) for i, fails in left if f in fails]
                left = [(i, fails) for i, fails in left if f not in fails]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
                wanted[part, order, step] = (
                    len(left),
                    len(removed),
                    sum(f in fails for _, fails in everyone) - len(removed),
                    sum(fails == {f} for _, fails in everyone),
                    sum(i in good for i, _ in removed),
                    sum(i in toxic for i, _ in removed),
                )
    found = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in got.collect()}
    assert found == {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in wanted.items()}


def test_orders_through_the_lattice_are_counted():
    reaching, leaving = filter_audit.paths_through(4)
    assert reaching[-1] == leaving[0] == 24 and reaching[0b101] == 2 and leaving[0b101] == 2
    assert sum(orders for _, i, orders in filter_audit.lattice_edges(4) if i == 2) == 24


def test_no_documents_have_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failure_counts(filter_audit.failed_filters(docs, "lang"), labels), "ABCDE").count() == 0
