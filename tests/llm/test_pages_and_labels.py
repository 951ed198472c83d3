"""Archives as an exact round trip, main text on written-out pages, and classifiers on held-out texts."""

import random
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from courtsync.llm import quality, toxicity
from courtsync.llm.common import BATCH_SETTING
from courtsync.llm.html import extract_text
from courtsync.llm.learning import labelled_sample
from courtsync.llm.warc import archive_pages, merge_runs


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(((rng.randrange(9), n), n) for n in range(rng.randrange(6))) for _ in range(k)]
        assert [key for key, _ in merge_runs(runs)] == sorted(key for run in runs for key, _ in run)


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a.example/x", "<p>é</p>"), (2, "http://b.example", "<p>é</p>"), (3, None, None), (4, "http://a.example/\n", ""), (5, "http://a.example/a", "z"),
            (None, "http://c.example", "own")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, sha string")
    got = archive_pages(pages, f"file://{tempfile.mkdtemp(prefix='warc-')}").collect()
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got} == {
        (1, "revisit", 2, 9), (2, "response", None, 9), (3, "revisit", 4, 0), (4, "response", None, 0), (5, "response", None, 1), (None, "response", None, 3)}
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    assert archive_pages(pages.limit(0), f"file://{tempfile.mkdtemp(prefix='warc-')}").count() == 0


def test_main_text_leaves_out_everything_else(spark):
    article = "The first   paragraph of a long story, with &amp; and words enough to read."
    page = f"""<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul></nav>
      <article><h1>A headline</h1><p>{article}</p><p>Another<br>paragraph, just as <b>long</b> and just as full of words as the first one.</p></article>
      <div class="comments"><p>I disagree.</p></div><footer>&copy; someone</footer></body></html>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<p <"), (5, "<div>" * 3000)], "page_id long, html string")
    got = {r.page_id: r.main_text for r in extract_text(rows).collect()}
    assert got[1] == ("A headline\nThe first paragraph of a long story, with & and words enough to read.\n"
                      "Another paragraph, just as long and just as full of words as the first one.")
    assert got[2] == got[3] == got[5] == ""


def made_up(rng, marked):
    # Made-up texts: some hold a word that stands for an insult.
    text = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(5, 300))]
    if marked:
        for _ in range(3):
            text.insert(rng.randrange(len(text)), "grumblefink")
    return " ".join(text)


def test_classifiers_tell_held_out_texts_apart():
    rng = random.Random(3)
    labels = np.arange(400) % 2
    texts = [made_up(rng, y) for y in labels]
    net = toxicity.train(texts[:300], labels[:300])
    assert ((net.scores(texts[300:]) >= toxicity.CUT) == labels[300:]).mean() > 0.9
    odd = ["", "!", "word " * 50_000]
    model = quality.train(["GREAT!! " * n if y else "plain words here " * n for n, y in zip(range(1, 201), labels)], 1 - labels[:200])
    assert ((model.scores(["plain words " * 9, "GREAT!! BUY!! " * 9]) >= 0.5) == [True, False]).all()
    for scores in (net.scores(odd), model.scores(odd), toxicity.train([], np.zeros(0)).scores(odd), quality.train([], np.zeros(0)).scores(odd)):
        assert ((scores >= 0) & (scores <= 1)).all()


def test_gradients_equal_differences():
    net, rng = toxicity.Network(1), np.random.default_rng(2)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, filled = rng.normal(size=(toxicity.WINDOW, 3, toxicity.DIM)), np.arange(toxicity.WINDOW)[:, None] < [64, 9, 1]
    target, weight = np.array([1.0, 0, 1]), np.ones(3)

    def loss():
        odds = net.forward(x, filled)
        return (np.logaddexp(0, odds) - target * odds).sum()

    gradients, _ = net.gradients(x, filled, target, weight)
    for name in ("input", "state", "bias", "attend", "out"):
        spot = tuple(s // 2 for s in net.p[name].shape)
        net.p[name][spot] += 1e-2
        up = loss()
        net.p[name][spot] -= 2e-2
        slope = (up - loss()) / 2e-2
        net.p[name][spot] += 1e-2
        assert abs(slope - gradients[name][spot]) < 1e-2 + 0.05 * abs(slope)


def test_samples_are_bounded_and_leave_out_contradictions(spark):
    documents = spark.createDataFrame([(k, f"text {k}") for k in range(50)] + [(None, "x"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(50)] + [(4, 1), (None, 1), (5, None)], "doc_id long, quality int")
    got = labelled_sample(documents, labels, "quality", F.lit(True), 10)
    assert sorted(got.y.value_counts().tolist()) == [10, 10] and "text 4" not in set(got.text)


def test_half_a_window_of_words_lies_whole_in_some_window():
    found = toxicity.Words([" ".join(f"w{k}" for k in range(300))])
    half = toxicity.WINDOW // 2
    assert all(((found.start <= k) & (k + half <= found.start + found.length)).any() for k in range(300 - half + 1))


def test_long_texts_are_scored_in_small_batches(spark, monkeypatch):
    @F.pandas_udf("double")
    def wary(texts: pd.Series) -> pd.Series:  # takes every text for toxic that comes with over 8 MB of others
        return pd.Series(float(texts.str.len().sum() > 8 << 20), texts.index)

    monkeypatch.setattr(toxicity, "trained_on", lambda documents, labels: None)
    monkeypatch.setattr(toxicity, "toxicity_of", lambda spark, net: wary)
    documents = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long "), 2000).alias("text"))
    assert toxicity.without_toxic(documents, documents, documents).count() == 3000
    assert spark.conf.get(BATCH_SETTING, None) is None
