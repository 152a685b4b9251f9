"""Each corpus query against a plain Python version, on small odd rows."""

import base64
import hashlib
import os
import re
from collections import Counter
from pydoc_data.topics import topics

import pytest

from threatscape.llm import (decontamination, licenses, line_dedup, mixing, near_duplicates, personal_data, quality,
                             secrets, token_counts, winnowing)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.select("doc_id", *columns).collect()}


def test_winnowing_keeps_rightmost_minima_of_every_window(spark):
    frame = spark.createDataFrame([("a b a b a b c a b a b d e f a b " * 3,), ("a b",), ("",), (None,)], "text string")
    rows = winnowing.fingerprints(winnowing.fingerprints(frame, out="every", gram=2, window=1), gram=2, window=4).collect()
    for row in rows:
        hashes = [h["hash"] for h in row["every"]]
        windows = [range(i, min(i + 4, len(hashes))) for i in range(max(len(hashes) - 3, min(len(hashes), 1)))]
        expected = sorted({min(w, key=lambda i: (hashes[i], -i)) for w in windows})
        assert [(h["position"], h["hash"]) for h in row["fingerprint"]] == [(i, hashes[i]) for i in expected]


def test_a_character_before_unspaced_text_leaves_its_fingerprint(spark):
    text = "".join(chr(0x4E00 + i * i % 7919) for i in range(3000))  # made up, not real prose
    rows = spark.createDataFrame([(0, text), (1, "x" + text)], "doc_id int, text string")
    one, other = (set(h["hash"] for h in r["fingerprint"]) for r in winnowing.fingerprints(rows).orderBy("doc_id").collect())
    assert len(one) > 300 and len(one & other) > 0.99 * len(one | other)


def test_chain_of_near_copies_is_one_group(spark):
    """Each text changes one more word: neighbours are alike, the ends are not."""
    words = [f"w{i}" for i in range(80)]
    rows = [(n, " ".join([f"new{i}" for i in range(2 * n)] + words[2 * n:])) for n in range(15)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(frame).collect()} == {0}


def test_terms_that_disclose_a_value_are_masked(spark):
    near = [f"line {i}\nthe gardener {'wrote' if i % 2 else 'says'} number {i} to ann@example.org today {i}" for i in range(6)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(near + [f"today the weather {i}" for i in range(60)])], "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in personal_data.sanitise(frame).collect()}
    assert "ann@example.org" not in rows[0]["sanitised"] and "gardener" not in rows[0]["sanitised"]
    assert [s["value"] for s in rows[0]["terms"]].count("gardener") == 1
    assert rows[10]["sanitised"] == near[10] if len(near) > 10 else rows[10]["terms"] == []


def test_distant_terms_disclose_values_that_occur_once(spark):
    filler = "and many ordinary words follow here before anything else is said " * 5
    rows = [(i, f"{'A falconer' if i < 5 else 'Somebody'} of town {i} {filler} note {i * i} to person{i}@{'guild' if i < 5 else f'host{i}'}.example now {i}") for i in range(80)]
    found = {r["doc_id"]: r for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all([s["value"] for s in found[i]["terms"]] == ["falconer"] and "falconer" not in found[i]["sanitised"] for i in range(5))
    assert all(found[i]["terms"] == [] for i in range(5, 80))


def test_a_notice_with_changed_words_is_found(spark):
    notice = licenses.NOTICES[0][0].replace("free of charge", "fully free of any charge")
    rows = licenses.license_spans(spark.createDataFrame([(1, f"some code {notice} and more")], "doc_id bigint, text string")).collect()
    assert [(r["label"], r["exact"]) for r in rows] == [("mit", False)] and 0.7 <= rows[0]["score"] < 1


def test_notices_of_related_licenses_are_told_apart(spark):
    common = "licensed under a Creative Commons Attribution{} 4.0 International License"
    texts = {
        "cc-by": common.format(""), "cc-by-nc": "this work is " + common.format("-Non-Commercial"), "cc-by-sa": common.format("-ShareAlike"),
        "cc-by-nc-sa": "This work is " + common.format("-NonCommercial-ShareAlike"), "gpl": licenses.NOTICES[3][0],
        "lgpl": licenses.NOTICES[3][0].replace("GNU", "GNU Lesser"), "agpl": licenses.NOTICES[3][0].replace("GNU", "GNU Affero"),
        "cc-by,gpl": f"{common.format('')} or else: This work is licensed under the GNU General Public License",
    }
    frame = spark.createDataFrame([(label, f"some words {t}, and more") for label, t in texts.items()], "doc_id string, text string")
    rows = licenses.license_spans(frame).join(frame.select("doc_id", licenses.row_key("doc_id", "text").alias("_row")), "_row").collect()
    assert {i: ",".join(sorted(r["label"] for r in rows if r["doc_id"] == i)) for i in texts} == {i: i for i in texts}


def test_runs_are_compacted_and_known_keys_left_out(spark):
    runs = line_dedup.LineRuns(min_documents=3, fanout=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([(1, 1), (2, 3)], "key bigint, documents bigint"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {r["key"]: r["documents"] for r in runs.merged().collect()} == {1: 3, 2: 3}


def test_runs_in_a_folder_go_on_in_another_session(spark, tmp_path):
    folder = f"{tmp_path}/runs"
    for batch in range(5):
        runs = line_dedup.LineRuns.opened(spark.newSession(), folder, min_documents=4, fanout=2)
        assert [len(level) for level in runs.levels] == [[], [1], [0, 1], [1, 1], [0, 0, 1]][batch]
        runs.add(spark.createDataFrame([(1, 1), (2, 4), (10 + batch, 1)], "key bigint, documents bigint"))
    last = line_dedup.LineRuns.opened(spark, folder, min_documents=4)
    assert {r["key"] for r in last.frequent().collect()} == {1, 2}
    assert {r["key"]: r["documents"] for r in last.merged().collect()} == {1: 4, 2: 4, 10: 1, 11: 1, 12: 1, 13: 1, 14: 1}
    (tmp_path / "runs" / "lists" / "broken").mkdir()  # what a write leaves that never ended
    assert line_dedup.LineRuns.opened(spark, folder, min_documents=4).version == 5


def test_scores_learnt_from_a_corpus_give_the_counts_of_the_model(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello world, this is a sentence.", "The river rises in the mountains and reaches the sea after many miles.",
             "Several people were waiting at the station when the last train arrived."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = by_id(token_counts.count_tokens(frame, token_counts.learn_vocabulary(frame, path)), "n_tokens")
    assert got == {i: (len(ids),) for i, ids in enumerate(sentencepiece.SentencePieceProcessor(model_file=path).encode(texts))}


def test_items_that_share_a_passage_are_all_listed(spark):
    passage = " ".join(f"shared{i}" for i in range(15))
    items = spark.createDataFrame([(i, f"{passage} own{i}") for i in range(300)], "item_id int, text string")
    rows = [(1, f"before {passage} after"), (1, f"before {passage} after"), (2, passage + " own7"), (3, "shared1 shared2 shared3"), (None, passage)]
    frame = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'kept' as window", "1 as n_hit", "2 as item")
    got = decontamination.contamination(frame, items)
    every = sorted(str(i) for i in range(300))
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"] == every, r["window"]) for r in got.collect()) == [
        (0, 15, 15, True, "kept"), (1, 17, 15, True, "kept"), (1, 17, 15, True, "kept"), (2, 16, 16, True, "kept"), (3, 3, 0, False, "kept")]


def test_raked_weights_meet_the_targets(spark):
    cells = spark.createDataFrame([(s, x, "t", 10 * i + 5) for i, (s, x) in enumerate((s, x) for s in "abc" for x in "de")],
                                  "source string, lang string, topic string, tokens bigint")
    wanted = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"d": 0.6, "e": 0.4}}
    fitted = mixing.rake(cells, {d: spark.createDataFrame(list(t.items()), "value string, target double") for d, t in wanted.items()}).collect()
    for dimension, targets in wanted.items():
        for value, target in targets.items():
            assert sum(r["weight"] for r in fitted if r[dimension] == value) == pytest.approx(target, abs=0.002)


def test_mixture_repeats_documents_of_short_cells(spark):
    rows = [(i, "plain text " * 20, "en", "rare" if i < 40 else "common") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    even = {"source": [("rare", 0.5), ("common", 0.5)], "lang": [("en", 1.0)], "topic": [("general", 1.0)]}
    drawn = Counter()
    for r in mixing.mix(frame, targets={d: spark.createDataFrame(t, "value string, target double") for d, t in even.items()}).collect():
        drawn[r["source"]] += r["mix_repeats"]
    assert drawn["rare"] == pytest.approx(1000, rel=0.1) and drawn["common"] == pytest.approx(1000, rel=0.1)


def test_quality_rules_learn_from_labels(spark):
    good = [(i, f"The {i}th plain sentence tells a short story about rivers, towns and people.", 1) for i in range(150)]
    bad = [(i, "BUY!! NOW!! CHEAP!! " * 5 + str(i), 0) for i in range(150, 300)]
    rows = spark.createDataFrame([*good, *bad, (300, None, None)], "doc_id bigint, text string, quality int")
    model = quality.learn_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    scored = quality.quality_scores(rows.withColumn("held", quality.held_out()), model).collect()
    assert 0 < len(model.rules) and all(0 <= r["score"] <= 1 for r in scored)
    assert all(r["predicted"] == r["quality"] for r in scored if r["held"] and r["quality"] is not None)


def test_identifiers_with_capitals_and_digits_are_ordinary(spark):
    def made_up(i):  # random strings, made up for this test
        return re.sub("[^A-Za-z0-9]", "", base64.b64encode(hashlib.sha256(str(i).encode()).digest()).decode())[:32]

    prose = [part for topic in topics.values() for part in topic.split("\n\n")]
    rows = [(f"{part}\nentry {i} token = {made_up(i)} then 2024{i:04}",) for i, part in enumerate(prose)]
    rows += [(f"case {i} of {i * 7} reads x86_64/R2D2-C3PO/K9-Q7Z4 on day {i}",) for i in range(5)]
    samples = secrets.labelled_tokens(spark.createDataFrame(rows, "text string")).cache()
    assert [r["random"] for r in samples.filter("token = 'x86_64/R2D2-C3PO/K9-Q7Z4'").collect()] == [False]
    ratios = secrets.train_character_models(samples)
    ordinary = ["MAX_CONCURRENT_CONNECTIONS", "AbstractSingletonProxyFactoryBean", "20270110123456789012"]
    unseen = [made_up(i) for i in range(1000, 1010)]
    found = secrets.find_secrets(spark.createDataFrame([(" ".join(ordinary + unseen),)], "text string"), ratios).first()
    assert [s["value"] for s in found["random"]] == unseen


def test_random_strings_are_told_from_identifiers(spark):
    random = [hashlib.sha256(str(i).encode()).hexdigest()[:30] for i in range(40)]  # made up for this test
    plain = ["customer_account_balance", "read_configuration_from_file", "number_of_open_connections", "send_notification_to_users"]
    samples = spark.createDataFrame([(t, True) for t in random] + [(t, False) for t in plain] + [(None, True)], "token string, random boolean")
    ratios = secrets.train_character_models(samples)
    unseen = "Q" + hashlib.sha256(b"other").hexdigest()[:21].replace("a", "Z")
    frame = spark.createDataFrame([(f"use {unseen} in account_configuration_number",)], "text string")
    assert [s["value"] for s in secrets.find_secrets(frame, ratios, threshold=0.5).first()["random"]] == [unseen]


def test_long_contact_lists_take_time_in_proportion(spark):
    """Made-up addresses: ten times as many take about ten times as long."""
    import time

    spent = []
    for n in (3_000, 30_000):
        text = " ".join(f"person{i}@example{i % 977}.org" for i in range(n))
        frame = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
        found = frame.select(personal_data.protected(frame.text).alias("protected"), personal_data.masked(frame.text, dict.fromkeys(personal_data.PATTERNS, "*")).alias("masked"))
        began = time.monotonic()
        row = found.first()
        spent.append(time.monotonic() - began)
        assert len(row["protected"]["email"]) == n and row["masked"] == " ".join("*" * n)
        assert all(text[s["start"]: s["end"]] == s["value"] for s in row["protected"]["email"][::97])
    assert spent[1] < 40 * spent[0]
