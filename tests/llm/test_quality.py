"""Quality rules, the learned score, license notices and shards."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import SCHEMA, documents, key, words

from versionist.llm.licenses import NOTICES, PHRASES, LicenseScanner, with_licenses
from versionist.llm.quality_model import AttentionModel, document_quality, fit_quality_model, with_quality_score
from versionist.llm.quality_rules import document_verdicts, estimate_rules, judge_quality
from versionist.llm.shards import balanced_shards


def _counts(text):
    w, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
    runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    repeated = {i + j for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for j in range(5)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_match_plain_counts(spark):
    # Made-up noise: repeated runs that overlap, repeated lines, symbols.
    noise = ["a b c d e f a b c d e f g", "x " * 40, "l m\nl m\n\n \nl m ", "### a||b <c> 5%", "a a a a a a"]
    rows = documents() + [(100 + i, t, None, 0) for i, t in enumerate(noise)]
    found = judge_quality(spark.createDataFrame(rows, SCHEMA), keep=["doc_id", "kept"]).collect()
    assert sorted((key(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == sorted((key(r[0]), *_counts(r[1])) for r in rows)
    assert not any(r.passes for r in found if r.n_words < 10)
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rules_are_weighed_by_how_often_they_are_right():
    rng = np.random.default_rng(2)
    good = rng.random(4000) < 0.8
    votes = np.stack([np.where(rng.random(4000) < right, good, ~good) * 2 - 1 for right in (0.95, 0.9, 0.85, 0.55)], axis=1)
    _, weights = estimate_rules(list(Counter(map(tuple, votes.tolist())).items()))
    strength = [w[1] - w[-1] for w in weights]
    assert strength[0] > strength[2] > 4 * abs(strength[3])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_both_quality_measures_agree_with_held_out_labels(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropna().dropDuplicates(["doc_id"])
    scored = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.9
    kept = document_verdicts(spark, folder).where("n_words >= 10 AND NOT base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in kept]) > 0.95


def test_fitting_reads_every_passage_of_whole_documents(spark, monkeypatch):
    read = []
    monkeypatch.setattr(AttentionModel, "fit", lambda self, features, first, labels: read.append((len(features), np.diff(first).tolist())))
    docs = spark.createDataFrame([(1, "word " * 6400), (2, "a b"), (3, "word " * 640)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id long, quality int")
    fit_quality_model(docs, labels)
    fit_quality_model(docs, labels, passages=50)
    assert read == [(111, [100, 1, 10]), (11, [1, 10])]


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = AttentionModel()
    model.weights = {k: v + rng.normal(0, 0.3, v.shape) for k, v in model.weights.items()}
    first, labels = np.array([0, 1, 4, 9]), np.array([1.0, 0.0, 1.0])
    features = rng.normal(size=(9, len(model.mean)))
    loss = lambda: -np.mean(np.log(np.where(labels == 1, p := model.predict(features, first), 1 - p)))
    for name, gradient in model._gradients(features, first, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-3)
        model.weights[name][at] += 1e-5


def test_plain_texts_of_any_script_pass(spark):
    texts = {
        "English": "The old bridge was closed in spring, and the ferry now carries people over the river.",
        "Polish": "Stary most został zamknięty wiosną, więc ludzie przeprawiają się promem przez szeroką rzekę.",
        "Russian": "Старый мост закрыли весной, и теперь люди переправляются через широкую реку на пароме.",
        "Greek": "Η παλιά γέφυρα έκλεισε την άνοιξη και τώρα ο κόσμος περνά το ποτάμι με πλοίο.",
        "Arabic": "أُغلق الجسر القديم في الربيع، والآن يعبر الناس النهر الواسع بالعبّارة كل صباح.",
        "Hebrew": "הגשר הישן נסגר באביב, ועכשיו אנשים חוצים את הנהר הרחב במעבורת בכל בוקר.",
        "Hindi": "पुराना पुल वसंत में बंद कर दिया गया और अब लोग नाव से नदी पार करते हैं।",
        "Bengali": "পুরানো সেতুটি বসন্তকালে বন্ধ করা হয়েছে এবং এখন মানুষ নৌকায় নদী পার হয়।",
        "Tamil": "பழைய பாலம் வசந்த காலத்தில் மூடப்பட்டது, இப்போது மக்கள் படகில் ஆற்றைக் கடந்து தினமும் செல்கிறார்கள்.",
        "Korean": "오래된 다리는 봄에 폐쇄되었고 이제 사람들은 매일 아침 배를 타고 넓은 강을 건넌다.",
        "Armenian": "Հին կամուրջը փակվեց գարնանը, և այժմ մարդիկ ամեն առավոտ լաստանավով անցնում են լայն գետը։",
    }
    # Made-up noise, so that the rules have something to tell apart.
    noise = [" ".join(f"#{i * j}$%{i} <|>" for j in range(30)) for i in range(1, 9)]
    rows = [(name, text) for name, text in texts.items()] + [(f"long {name}", f"{text}\n{text[::2]} {text[1::2]} {text[::3]} {text[::5]}") for name, text in texts.items() if name != "English"]
    corpus = 40 * (rows + [("noise", n) for n in noise])
    found = judge_quality(spark.createDataFrame(corpus, "doc_id string, text string")).collect()
    assert {r.doc_id for r in found if not r.passes} == {"noise"}
    assert any(r.n_words > 40 for r in found if r.doc_id.startswith("long"))


def _best_share(text, sections, shortest, gap):
    """The largest share of a section that any chain of matching runs covers, by trying all chains."""
    def places(run):
        return [(s, i + len(run)) for s, section in enumerate(sections) for i in range(len(section) - len(run) + 1) if section[i : i + len(run)] == run]

    spans = [(b, e) for b in range(len(text)) for e in range(b + shortest, len(text) + 1) if places(text[b:e])]
    runs = [(b, e) for b, e in spans if not any((c, d) != (b, e) and c <= b and e <= d for c, d in spans)]
    best = 0.0

    def follow(section, total, section_end, text_end, rest):
        nonlocal best
        best = max(best, total / len(sections[section]))
        for i, (b, e) in enumerate(rest):
            gains = [(min(e - b, end - section_end, e - text_end), end) for s, end in places(text[b:e]) if s == section]
            for gained, end in gains:
                if gained > 0 and b - text_end <= gap:
                    follow(section, total + gained, end, e, rest[i + 1 :])

    for i, (b, e) in enumerate(runs):
        for section, end in places(text[b:e]):
            follow(section, e - b, end, e, runs[i + 1 :])
    return best


def test_license_chains_match_all_chains_tried():
    rng = np.random.default_rng(7)
    shares = []
    for _ in range(60):
        sections = [rng.choice(list("abcdefg"), 22).tolist() for _ in range(2)]
        sections[0][10:16] = sections[0][:6]
        text = sections[0][:8] + rng.choice(list("abxy"), rng.integers(0, 24)).tolist() + sections[0][4:14] + sections[1][8:15] + sections[0][:5]
        data = np.frombuffer(" ".join(text).encode(), dtype=np.uint8)
        scanner = LicenseScanner({}, {"one": " ".join(sections[0]), "two": " ".join(sections[1])})
        share = next(scanner.scan(data, np.array([0, len(data)])))[6]
        assert share == pytest.approx(_best_share(text, sections, 4, 20))
        shares.append(share)
    assert len(set(shares)) > 5


def test_a_phrase_counts_once_however_often_a_section_has_it():
    section = "a b c d x1 a b c d y1 a b c d z1 e f g h i j k l m"
    share = lambda text: next(LicenseScanner({}, {"one": section}).scan(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])))[6]
    assert share(b"a b c d") == 4 / 24
    assert share(b"a b c d q a b c d") == 8 / 24
    text = b"see the conditions for copying distribution and modification"
    assert next(LicenseScanner().scan(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])))[5] == ""


def test_columns_named_like_results_are_replaced(spark):
    text = "the river is wide and the ferry is slow in the morning"
    docs = spark.createDataFrame([(1, text, "x", "x", "x", "x")], "doc_id long, text string, n_words string, labels string, score string, probability string")
    licensed = with_licenses(docs)
    assert licensed.columns == ["doc_id", "text", "probability", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    assert licensed.first().n_words == 12
    assert judge_quality(docs, keep=docs.columns).select("doc_id", "n_words", "labels", "probability").first()[:3] == (1, 12, "x")
    assert with_quality_score(docs, AttentionModel()).first().score == 0.5


def test_license_phrases_and_changed_notices(spark):
    changed = NOTICES["mit"].replace("person", "individual").replace("associated ", "").replace("including without limitation ", "")
    texts = ["Under the MIT license. under THE mit-license", changed, NOTICES["bsd"], "the license of the software is to the " * 30, "CC BY-NC; apache license, version 2", NOTICES["gpl"][:20]]
    rows = documents() + [(200 + i, t, None, 0) for i, t in enumerate(texts)]
    found = with_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    for row, (_, text, *_) in zip(found, rows):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert [r.labels for r in found[-6:]] == ["mit", "mit", "bsd", "", "apache-2,cc-by-nc", ""]
    assert all(r.labels == "" and 0 <= r.score < 0.5 for r in found[:-6])


def test_licenses_are_known_by_statements_and_by_parts_of_their_texts():
    scanner = LicenseScanner()

    def labels(text):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        return next(scanner.scan(data, np.array([0, len(data)])))[5]

    mit, isc, gpl = (NOTICES[name].split("\n\n") for name in ("mit", "isc", "gpl"))
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Distributed under the terms of the GNU Lesser General Public License.": "lgpl",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        "SPDX-License-Identifier: MIT": "mit",
        "Licensed under ISC.": "isc",
        "They studied under the MIT program.": "",
        "The General Public debated the license of the GNU herd.": "",
        "\n".join(mit[1:]): "mit",
        isc[-1]: "isc",
        "\n".join(gpl[:6]): "gpl",
        NOTICES["agpl"]: "agpl",
    }
    assert {text: labels(text) for text in expected} == expected
    assert {name: labels(text) for name, text in NOTICES.items()} == {name: name for name in NOTICES}


def test_shards_are_contiguous_and_near_equal(spark):
    rows = documents()
    sized = spark.createDataFrame(rows, SCHEMA).select("doc_id", "kept", F.octet_length("text").alias("size"))
    found = balanced_shards(sized, "size", ["doc_id", "size"], 4).collect()
    assert len(found) == len(rows)
    by_shard = {s: [r for r in found if r.shard == s] for s in range(4)}
    total, largest = sum(r.size or 0 for r in found), max(r.size or 0 for r in found)
    for shard, members in by_shard.items():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.size or 0 for r in members) - total / 4) <= largest
    ordered = [key(r.doc_id) for s in range(4) for r in sorted(by_shard[s], key=lambda r: r.slot)]
    assert ordered == sorted(ordered)
    assert balanced_shards(sized.withColumn("size", F.lit(0)), "size", ["doc_id"], 4).where("shard > 0").count() == 0
    assert balanced_shards(sized.limit(0), "size", ["doc_id"], 4).count() == 0
