"""Line dedup and quality rules against plain Python."""

import random

import plain
from pyspark.sql import functions as F

from flowgraph.llm.line_runs import LineRuns, dedup_lines, kept_text, mark_repeated_lines
from flowgraph.llm.quality import apply_quality_rules, judge_documents


def test_repeated_lines_match_plain_version(odd_docs, odd_texts):
    marked = mark_repeated_lines(odd_docs, min_chars=20, min_docs=3)
    rows = marked.select("row.doc_id", F.size("lines"), F.size("removed"), kept_text()).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == plain.repeated_lines(odd_texts)


def test_dedup_keeps_rows_columns_and_untouched_texts(odd_docs, odd_texts):
    result = dedup_lines(odd_docs)
    assert result.columns == odd_docs.columns
    texts = {row["doc_id"]: row["text"] for row in result.collect()}
    assert len(texts) == len(odd_texts)
    assert texts[1] is None and texts[2] == "" and texts[10] == odd_texts[10]


def test_repeated_ids_count_once_and_rows_without_id_stay(spark):
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(1, line), (1, line), (1, line + "\nmore"), (2, line), (None, line)], "doc_id long, text string")
    assert sorted(row["text"] for row in dedup_lines(docs).collect()) == sorted([line, line, line + "\nmore", line, line])
    texts = [(row["doc_id"], row["text"]) for row in dedup_lines(docs, min_docs=2).collect()]
    assert sorted(texts, key=str) == sorted([(1, ""), (1, ""), (1, "more"), (2, line), (None, line)], key=str)


def test_no_documents(no_docs):
    assert dedup_lines(no_docs).collect() == []
    assert judge_documents(no_docs).collect() == []
    assert apply_quality_rules(no_docs).collect() == []


def test_runs_compact_and_survive_a_new_session(spark, scratch):
    def lines(numbers, doc):
        return spark.createDataFrame([(n, n, doc) for n in numbers], "hash_a long, hash_b long, doc_id long")

    runs = LineRuns(spark, f"{scratch}/runs", fanout=2)
    runs.add(lines([1, 2], 90))
    runs.add(lines([2, 3], 80))
    runs.add(lines([3, 4, 4], 70))
    assert len(runs.runs) == 2  # the first two were compacted
    later = LineRuns(spark, f"{scratch}/runs", fanout=2)
    later.add(lines([1, 5], 60))
    assert len(later.runs) == 1
    owners = {row["hash_a"]: row["doc_id"] for row in later.owners().collect()}
    assert owners == {1: 90, 2: 90, 3: 80, 4: 70, 5: 60}


def test_measures_match_plain_version(odd_docs, odd_texts):
    rows = judge_documents(odd_docs).select("doc_id", "measures.*", "base_failed").collect()
    expected = {}
    for doc, text in odd_texts.items():
        found = plain.measures(text)
        expected[doc] = (*found, found[0] < 50 or 100 * found[4] > 50 * found[0])
    assert {row[0]: tuple(row[1:]) for row in rows} == expected


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    notice = [f"We use cookies on this site, see section {n} of our terms for the details." for n in range(9)]
    page = lambda n: "\n".join([*notice, f"only {n}"])  # nearly all boilerplate
    article = lambda n: "\n".join([notice[0], *(f"Part{word} weighs {n * word + word} grams" for word in range(10, 40))])
    rows = [(n, page(n), "shop") for n in range(30)] + [(100 + n, article(n), "shop") for n in range(30)]
    rows += [(200 + n, article(777), "news") for n in range(30)]  # copies of one text are no boilerplate
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {row["doc_id"]: row["text"] for row in apply_quality_rules(docs).collect()}
    assert set(kept) == {row[0] for row in rows if row[0] >= 100}
    assert kept[100] == article(0).split("\n", 1)[1]
    assert kept[200] == article(777)


def test_long_notices_are_boilerplate_and_edited_copies_of_an_article_are_not(spark):
    # Made-up pages: a notice of one long line, and an article whose versions differ in their last line.
    notice = " ".join(f"Clause{n} of these terms covers item{n}." for n in range(60))
    article = " ".join(f"Mill{n} grinds {n} sacks in week{n}." for n in range(60))
    rows = [(n, f"{notice}\nonly {n}", "shop") for n in range(30)]
    rows += [(100 + n, f"{article}\nversion {n}", "news") for n in range(30)]
    rows += [(1000 + n, f"note {n}", "news") for n in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {row["doc_id"]: row for row in judge_documents(docs).where("doc_id < 1000").collect()}
    assert all(judged[n]["depleted"] and not judged[n]["kept"] and judged[n]["removed"] == [0] for n in range(30))
    assert all(judged[100 + n]["kept"] for n in range(30))


def test_verdicts_match_plain_version(spark):
    # Made-up hosts with footers of 5 to 400 characters, held by some or by most of their pages.
    chance = random.Random(4)
    footers = [" ".join(f"{word}{n}" for n in range(words)) for word, words in [("a", 2), ("legal", 60), ("menu", 9)]]
    rows = []
    for doc in range(300):
        own = [f"Page {doc} tells of item {doc * line} and no other" for line in range(chance.choice([0, 1, 8]))]
        parts = own + [f"  {footer.upper()}\t" for footer in footers if chance.random() < 0.4]
        rows.append((doc, "\n".join(parts), f"host{doc % 3}"))
    rows += rows[:20]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"min_words": 5, "min_line_docs": 10, "line_share": 0.35}
    judged = {row["doc_id"]: row["kept"] for row in judge_documents(docs, **options).collect()}
    expected = plain.quality_verdicts({row[0]: row[1:] for row in rows}, **options)
    assert judged == expected and 50 < sum(judged.values()) < 250


def test_repeated_rows_count_their_lines_once(spark):
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(n, line) for n in (1, 1, 2, 3)], "doc_id long, text string")
    removed = [(row["row"]["doc_id"], row["removed"]) for row in mark_repeated_lines(docs).collect()]
    assert sorted(removed) == [(1, [0]), (1, [0]), (2, [0]), (3, [])]
