"""Tokens, rules, classifiers, leaks and revisits on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatepulse.llm import bpe, decontamination, quality_classifier, quality_rules, toxicity, warc


def test_tokens_equal_the_library(spark, docs, texts, no_docs):
    definition = bpe.read_tokenizer()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    extra = [(1, "It's 12 o'clock<|endoftext|>now ΣΑΣ é \x1c x"), (2, "<|startoftext|> ＡＢ ½ 漢字!!")]
    more = docs.unionAll(spark.createDataFrame(extra, "doc_id long, text string"))
    wanted = Counter()
    for i, text in texts + extra:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted[i, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    coded = bpe.encode(more, definition)
    got = coded.withColumn("back", bpe.decoded(F.col("token_ids"), definition)).collect()
    assert Counter((r.doc_id, tuple(r.token_ids), r.back) for r in got) == wanted
    assert bpe.encode(no_docs, definition).count() == 0


def test_rules_count_repeats_once(spark):
    text = "a b c a b c a\n\nx #1\n \nx #1"
    row = quality_rules.with_measures(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    assert [row[0][c] for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")] == [11, 13, 2, 3, 1, 7]
    assert row[1]["n_words"] == 0 and row[1]["n_repeat_words"] == 0


def test_quality_model_tells_prose_from_junk(spark, vocabulary):
    good = [(2 * i, " ".join(vocabulary[i : i + 40]), 1) for i in range(120)]
    junk = [(2 * i + 1, " ".join(w + "%%%" for w in vocabulary[i : i + 40]), 0) for i in range(60)]
    model = quality_classifier.fit(spark.createDataFrame(good + junk, "doc_id long, text string, label int"))
    fresh = spark.createDataFrame([(" ".join(vocabulary[200:260]),), ("%%% ".join(vocabulary[200:260]),), (None,), ("",)], "text string")
    scores = [r[0] for r in fresh.select(quality_classifier.quality_score(F.col("text"), model)).collect()]
    assert scores[0] > 0.7 > 0.3 > scores[1] and scores[2] == scores[3] and 0 <= scores[3] <= 1


def test_misspelled_terms_are_found_and_quotation_counts_less():
    automaton = toxicity.LexiconAutomaton(["grobian", "scum"])
    found = [automaton.find(w) for w in ("grobian", "grobians", "grobin", "gropian", "grobbian", "gobin", "scam", "")]
    assert found == [(0, 0), (0, 0), (0, 1), (0, 1), (0, 1), None, None, None]
    plain, quoted = toxicity.hits_of(["you are a grobian today", 'they called him a "grobian" once'], automaton)
    assert plain == {0: 1.0} and quoted == {0: toxicity.QUOTED_WEIGHT}


def test_misspelled_long_short_and_inflected_terms_are_found():
    # Deliberately misspelled for the test.
    automaton = toxicity.LexiconAutomaton(["disgustin", "idiot", "scum"])
    long = ["disgsting", "disgustng", "disgusitng", "disgustimg", "dissgustingly"]
    assert [automaton.find(w) for w in long] == [(0, 1)] * len(long)
    assert [automaton.find(w) for w in ("idoit", "idoits", "idioot", "idio", "idiotic")] == [(1, 1)] * 4 + [(1, 0)]
    assert [automaton.find(w) for w in ("sucm", "scuum", "csums")] == [(2, 1)] * 3
    assert [automaton.find(w) for w in ("scam", "sum", "idiom", "idiosyncratic", "disguise")] == [None, None, (1, 1), None, None]


def test_copies_of_a_toxic_text_leave_rare_terms_in_the_lexicon(vocabulary):
    # Made-up texts with made-up terms.
    plain = [" ".join(vocabulary[i : i + 30]) for i in range(300)]
    toxic = [f"{text} {'grobian' if i % 10 else 'quaxwicht'}" for i, text in enumerate(plain[:40])]
    copies = ["such a grobian"] * 400
    labels = np.array([True] * 440 + [False] * 300)
    assert {"grob", "quax"} <= {stem[:4] for stem in toxicity.learn_stems(toxic + copies + plain, labels)}


def test_leaks_survive_replaced_words(spark, vocabulary, no_docs):
    item = vocabulary[:20]
    changed = [w if i not in (4, 11) else "other" for i, w in enumerate(item)]
    docs = [(1, " ".join(vocabulary[50:80] + item)), (2, " ".join(changed).upper().replace("É", "é").replace("Ü", "ü")),
            (3, " ".join(vocabulary[90:200])), (4, " ".join(item[:9])), (5, None), (6, "")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.item_id, r.first_token, r.n_tokens, r.n_equal) for r in decontamination.leaks(frame, items).collect()}
    assert found == {1: (7, 30, 20, 20), 2: (7, 0, 20, 18)}
    assert decontamination.leaks(no_docs, items).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day):
        return dt.datetime(2026, 1, day)

    rows = [
        (1, "http://www.Site.example:80/a/?b=2&a=1&utm_source=x#top", at(1), "response", {"ETag": '"1"', "Content-Type": "text/html"}, "old"),
        (2, "https://site.example/a?a=1&b=2", at(3), "response", {"ETag": '"2"', "Content-Type": "text/html", "Date": "3"}, "new"),
        (3, "http://site.example/a?a=1&b=2", at(5), "revisit", {"etag": 'W/"2"', "Date": "5", "Content-Type": "none"}, None),
        (4, "http://site.example/a?a=1&b=2", at(2), "revisit", {"etag": '"2"'}, None),
        (5, "http://site.example/b", at(9), "revisit", None, None),
        (6, None, None, "revisit", {}, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string"
    found = {r.record_id: r for r in warc.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.source_id, r.resolution, r.body) for k, r in found.items()} == {
        3: (2, "resolved", "new"), 4: (1, "changed", None), 5: (None, "missing", None), 6: (None, "missing", None)
    }
    assert found[3].headers == {"etag": 'W/"2"', "date": "5", "content-type": "text/html"}
