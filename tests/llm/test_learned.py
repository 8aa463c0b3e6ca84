"""Operators that learn from labelled rows: exact parts against plain Python, learned parts on held-out rows."""

import itertools
import random

import numpy as np
import plain

from flowgraph.llm.crf import LinearChainCrf, fit_crf
from flowgraph.llm.personal_data import find_personal_data, pattern_spans, tagged_spans, word_features
from flowgraph.llm.secret_scan import assigned_values, common_words, covered_share, scan_secrets
from flowgraph.llm.toxicity import fit_logistic, score_toxicity
from flowgraph.llm.url_filter import UrlRule, filter_urls, train_url_model

# All addresses, numbers, keys and insults below are made up for the tests.


def test_viterbi_finds_the_best_of_all_labellings():
    draw = np.random.default_rng(4)
    names, labels = ["a", "b", "c"], ["O", "X", "Y"]
    for _ in range(20):
        model = LinearChainCrf(labels, {n: i for i, n in enumerate(names)}, draw.normal(size=(3, 3)), draw.normal(size=(3, 3)))
        texts = [[[str(draw.choice(names))] for _ in range(size)] for size in (4, 1, 6, 4)]

        def score(tokens, path):
            full = [0, *path, 0]
            moves = sum(model.move[a, b] for a, b in itertools.pairwise(full))
            return moves + sum(model.scores(token)[label] for token, label in zip(tokens, path))

        for tokens, found in zip(texts, model.decode(texts)):
            best = max(score(tokens, path) for path in itertools.product(range(3), repeat=len(tokens)))
            assert np.isclose(score(tokens, [labels.index(label) for label in found]), best)
            for token, label in zip(tokens, found):
                assert label == "O" or not model.surely_outside(token)


def test_field_learns_neighbours():
    """``x`` is inside a span after ``start`` only."""
    draw = random.Random(1)
    rows = [[draw.choice(["start", "x", "y"]) for _ in range(8)] for _ in range(80)]
    tags = [["S" if a == "start" and b == "x" else "O" for a, b in zip(["", *row], row)] for row in rows]
    seen = [[[f"is {b}", f"after {a}"] for a, b in zip(["", *row], row)] for row in rows]
    model = fit_crf(seen[:60], tags[:60])
    found = model.decode(seen[60:])
    right = [a == b for one, other in zip(found, tags[60:]) for a, b in zip(one, other)]
    assert np.mean(right) > 0.95


def test_patterns_match_plain_search():
    texts = [
        None, "", "a@b.c", "a@b", "@b.c x@y.z@q.r", "a.b+c%d@mail.example.org.", "a@b.c@d.e", "é@b.c", "..@-.-",
        "1.2.3.4", "256.1.1.1", "01.002.3.4", "1.2.3.4.5.6.7.8", "1.2.3", "0000.0.0.0", "1" * 4000 + ".1.1.1",
        "4111 1111 1111 1111", "4111-1111-1111-1112", "x4111111111111111y", "4  1", "5 5", "411111111111 1111 9",
        "+1 (017) 555-7713", "+1 2", "+49 30 555 0123 45678901", "++1234567890", "+1234567890+1234567890", "+1 555 0123 45\t6",
        "🙂 +1 (017) 555-7713 ann@example.org 10.0.0.1",
    ]
    draw = random.Random(2)
    texts += ["".join(draw.choices("01.@-+ a(", k=60)) for _ in range(300)]
    for text in texts:
        assert pattern_spans(text or "") == plain.pattern_spans(text), text


def labelled_phones(spark, count, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(count):
        words = draw.choices("call me under the number or write to my office after lunch today".split(), k=8)
        value = f"{draw.randint(100, 999)}-{draw.randint(100, 999)}-{draw.randint(1000, 9999)}"
        other = draw.choice([str(draw.randint(1900, 2100)), "12:30", "", ""])
        before = " ".join(words[:4]) + " "
        kind = draw.random() < 0.7
        text = before + (value if kind else other) + " " + " ".join(words[4:])
        rows.append((text, [(len(before), len(before) + len(value), "phone")] if kind else []))
    return spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int,kind:string>>")


def test_field_adds_spans_and_keeps_patterns(spark, odd_docs, no_docs):
    labelled = labelled_phones(spark, 150, 1)
    held_out = labelled_phones(spark, 60, 2).collect()
    rows = [(i, row["text"]) for i, row in enumerate(held_out)]
    rows += [(1000, None), (1001, ""), (1002, "mail ann@example.org or call 212-555-0123")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row["spans"] for row in find_personal_data(docs, labelled).collect()}
    right = [
        [(s["start"], s["end"], s["kind"]) for s in found[i]] == [tuple(s) for s in row["spans"]]
        for i, row in enumerate(held_out)
    ]
    assert np.mean(right) > 0.9
    assert found[1000] == found[1001] == []
    assert [(s["kind"], s["by_pattern"]) for s in found[1002]] == [("email", True), ("phone", False)]
    assert find_personal_data(odd_docs, labelled).count() == odd_docs.count()
    assert find_personal_data(no_docs, labelled).collect() == []


def test_short_sequences_give_the_labels_of_whole_texts(spark, monkeypatch):
    from flowgraph.llm.personal_data import train_tagger

    tagger = train_tagger(labelled_phones(spark, 150, 1))
    draw = random.Random(3)
    pieces = ["call", "me", "under", "1999", "212-555-0123", "a@b", "x", "12", "(3)"]
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(200)]
    short = tagged_spans(texts, tagger)
    monkeypatch.setattr(LinearChainCrf, "surely_outside", lambda self, token: False)
    assert short == tagged_spans(texts, tagger)
    assert word_features([]) == []


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    draw = random.Random(6)
    calm = "river mill market bridge wheel flour meadow duck spring water village autumn".split()

    def table(count):
        rows = []
        for _ in range(count):
            rude, threat = draw.random() < 0.3, draw.random() < 0.2
            words = draw.choices(calm, k=20) + ["blockhead"] * rude + ["destroyed"] * threat
            draw.shuffle(words)
            rows.append((len(rows), " ".join(words).upper() if draw.random() < 0.2 else "!! ".join(words), int(rude), int(threat), int(rude or threat)))
        return spark.createDataFrame([*rows, (None, None, None, 1, 1)], "doc_id long, text string, rude int, threat int, toxic int")

    labelled, new = table(600), table(200).where("doc_id IS NOT NULL")
    names = ["rude", "threat", "toxic"]
    scores = {row["doc_id"]: row["probabilities"] for row in score_toxicity(new.select("doc_id", "text"), labelled, names).collect()}
    right = [(scores[row["doc_id"]][name] > 0.5) == row[name] for row in new.collect() for name in names]
    assert np.mean(right) > 0.97
    odd = score_toxicity(odd_docs, labelled, names).collect()
    assert len(odd) == odd_docs.count() and all(row["probabilities"]["toxic"] < 0.5 for row in odd)
    assert score_toxicity(no_docs, labelled, names).collect() == []


def test_logistic_regression_reaches_the_optimum():
    draw = np.random.default_rng(5)
    x, y = draw.normal(size=(200, 3)), draw.integers(0, 2, 200).astype(float)
    weights = fit_logistic(x, y)
    p = 1 / (1 + np.exp(-(x @ weights[:3] + weights[3])))
    assert np.allclose(x.T @ (y - p), weights[:3], atol=1e-4) and abs((y - p).sum()) < 1e-3


def test_secrets_are_told_from_checksums(spark, odd_docs, no_docs):
    draw = random.Random(8)
    code = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    rows = []
    for i in range(300):
        secret = i % 2
        near = draw.choice([["api", "key", "="], ["my", "token", ":"]] if secret else [["sha", "sum", "of"], ["in", "commit"]])
        rows.append((code(), near, ["then", "more"], "settings" if secret else "changelog", secret))
    labelled = spark.createDataFrame(rows, "value string, before array<string>, after array<string>, path string, is_secret int")
    texts = [(i, f"we set {'api key = ' if i % 2 else 'in commit '}{code()} then more words", None) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    words = common_words(docs, 10)
    assert {"then", "more", "words"} <= set(words)
    found = scan_secrets(docs, labelled, words).collect()
    assert len(found) == 40 and all(texts[row["doc_id"]][1][row["start"] : row["end"]] == row["value"] for row in found)
    assert np.mean([(row["probability"] > 0.5) == row["doc_id"] % 2 for row in found]) > 0.9
    assert scan_secrets(no_docs, labelled, words).collect() == []
    assert scan_secrets(odd_docs, labelled, words).collect() == []
    assert covered_share("xxwatermill", frozenset({"water", "mill", "waters"})) == 9 / 11


def test_assigned_values_are_found_whatever_their_length_and_signs(spark):
    cases = {
        "password = hun!t&r now": ["hun!t&r"], '{"api_key": "four plain words"}': ["four plain words"], "DB_PASSWORD=ab!c;": ["ab!c"],
        'token: str = "abcXYZ"': ["str", "abcXYZ"], "(secret: Zq)": ["Zq"], "the lock: open": [], "password =": [], "": [],
    }
    for text, values in cases.items():
        assert [text[start:end] for start, end in assigned_values(text)] == values, text

    draw = random.Random(10)
    weak = lambda: "".join(draw.choices("abcdefgh", k=4)) + draw.choice("!&#") + "".join(draw.choices("23456789", k=3))
    plain_words = ["river", "market", "bridge", "village"]
    rows = [(weak() if i % 2 else draw.choice(plain_words), ["password", "="], ["then"], "", i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "value string, before array<string>, after array<string>, path string, is_secret int")
    values = [weak() if i % 2 else draw.choice(plain_words) for i in range(40)]
    docs = spark.createDataFrame([(i, f"passwd = {value} then", "") for i, value in enumerate(values)], "doc_id long, text string, source string")
    found = {row["doc_id"]: row for row in scan_secrets(docs, labelled, plain_words).collect()}
    assert [found[i]["value"] for i in range(40)] == values
    assert np.mean([(found[i]["probability"] > 0.5) == i % 2 for i in range(40)]) > 0.9


RULES = [("net/", "block"), ("shop.net/en/", "allow"), ("shop.com/de/", "block"), ("org/fr/", "allow")]


def test_address_rules_match_plain_version_and_trees_do_the_rest(spark):
    draw = random.Random(9)
    hosts = ["win-cash-now99.shop.com", "free-pills24.site.info", "library.town.com", "www.museum.info"]
    make = lambda host: f"https://{draw.choice(['', 'm.', 'www.'])}{host}/{draw.choice('ab')}/{draw.randint(1, 999)}"
    labelled = spark.createDataFrame([(make(host), int(host[0] in "wf" and "-" in host)) for host in hosts * 40] + [(None, 1)], "url string, blocked int")
    urls = [
        None, "", "no address", "http://", "http://SHOP.net/en/x?y#z", "http://shop.net", "http://shop.net/", "http://a.shop.net/en/",
        "http://xshop.net/en/", "http://net/", "https://a.org/fr/1", "https://a.org/FR/1", "https://b.shop.com/de/?q=://c/d",
        "ftp://h:80/p", "http://h?x/y", "http://h#x/y", "//h/p", "http://é.net/\nä", "a://b://c/d", *[make(host) for host in hosts],
    ]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    model = train_url_model(labelled)
    found = {row["page_id"]: row for row in filter_urls(pages, [UrlRule(*rule) for rule in RULES], model).collect()}
    for i, url in enumerate(urls):
        host, path = plain.split_url(url)
        rule = plain.longest_rule(host, path, RULES)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule and rule[0]), url
        assert found[i]["verdict"] == rule[1] if rule else found[i]["verdict"] in ("allow", "block")
    assert [found[len(urls) - 4 + i]["verdict"] for i in range(4)] == ["block", "block", "allow", "allow"]
    assert filter_urls(pages.where("false"), [], model).collect() == []


def test_nothing_labelled_gives_no_scores_and_no_crash(spark, odd_docs, no_docs):
    findings = spark.createDataFrame([], "value string, before array<string>, after array<string>, path string, is_secret int")
    # Made up for the test: a credential in a text.
    docs = spark.createDataFrame([(1, "password = aB3dE6gH9jK2mN5p", "src")], "doc_id long, text string, source string")
    assert {row["probability"] for row in scan_secrets(docs, findings, []).collect()} == {None}
    assert scan_secrets(no_docs, findings, common_words(no_docs)).collect() == []
    pages = spark.createDataFrame([(1, "http://a.example/x"), (2, None)], "page_id long, url string")
    model = train_url_model(spark.createDataFrame([], "url string, blocked int"))
    assert {row["verdict"] for row in filter_urls(pages, [], model).collect()} == {"allow"}
    spans = spark.createDataFrame([], "text string, spans array<struct<start:int,end:int,kind:string>>")
    assert len(find_personal_data(odd_docs, spans).collect()) == odd_docs.count()


def test_one_labelled_class_is_enough(spark):
    rows = [(f"aB3dE6gH9jK2mN5p{n}", ["password", "="], ["x"], "", 0) for n in range(9)]
    findings = spark.createDataFrame(rows, "value string, before array<string>, after array<string>, path string, is_secret int")
    docs = spark.createDataFrame([(1, "password = aB3dE6gH9jK2mN5p", "src")], "doc_id long, text string, source string")
    assert all(row["probability"] == 0 for row in scan_secrets(docs, findings, []).collect())
    labelled = spark.createDataFrame([(f"http://a{n}.example/x", 0) for n in range(9)], "url string, blocked int")
    pages = spark.createDataFrame([(1, "http://a.example/x")], "page_id long, url string")
    assert [row["verdict"] for row in filter_urls(pages, [], train_url_model(labelled)).collect()] == ["allow"]
