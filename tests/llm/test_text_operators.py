"""Operators on small made-up texts, against plain versions of the same rules."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seagrid.llm import (articles, decontaminate, fingerprints, jaccard, katz, language, mixing, substrings, toxicity,
                         warc, words)

ODD = [(100, None), (101, ""), (102, " \t\n"), (103, "x"), (104, "a b c\u0085d"), (105, "long " * 30_000)]


def _texts(n=60, seed=1):
    """Random texts with copies, near copies and shared passages."""
    r = random.Random(seed)
    made = [" ".join(r.choice(["red", "Blue", "sea", "über", "sky,", "of"]) + str(r.randrange(40)) for _ in range(80))
            for _ in range(n)]
    made[5], made[6] = made[4], made[4].replace("sea", "lake", 1)
    for i in (10, 20, 30):
        made[i] = made[i] + "\n" + " ".join(made[0].split()[10:40])
    return list(enumerate(made)) + ODD


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_depend_on_the_word_alone():
    found = words.split_words(pa.array(["ab  cd", None, "", "cd\nab é"]))
    a, b, c, d, e = found.hash.tolist()
    assert (a, b) == (d, c) and len({a, b, e}) == 3 and found.first.tolist() == [0, 2, 2, 2, 5]


def test_repeated_passages_are_cut(docs):
    rows = _texts()
    first = {}
    for i, t in rows:
        w = _words(t)
        for a in range(len(w) - 12):
            first.setdefault(tuple(w[a:a + 13]), i)
    want = {}
    for i, t in rows:
        w = _words(t)
        gone = {k for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < i for k in range(a, a + 13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r[0]: tuple(r[1:]) for r in substrings.drop_repeats(docs(rows)).collect()}
    assert got == want and sum(v[1] for v in want.values()) > 100
    assert substrings.drop_repeats(docs([])).count() == 0


def test_near_copies_are_linked_exactly(docs):
    rows = _texts()
    sets = {}
    for i, t in rows:
        w = [x.lower() if x.isascii() else x for x in _words(t)]
        sets[i] = {tuple(w[a:a + 4]) for a in range(len(w) - 3)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    got = {r[0]: (r[1], r[2]) for r in jaccard.join_near(docs(rows), 4, 85).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets} and label[6] == label[5] == 4


def test_regions_over_several_cells_keep_all_links(docs, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL", 4)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1:]])) for i in range(30)]
    got = jaccard.join_near(docs(rows), 4, 85).select("component_id").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_mix_reaches_its_targets(docs):
    rows = docs(_texts()).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3)))
    got = rows.select("doc_id", "source").join(mixing.plan_mix(rows), "doc_id")
    assert got.where("taken > 3 * size").isEmpty()
    for r in got.groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("t")).collect():
        assert abs(r["n"] - r["t"]) <= 1
    drawn = mixing.draw(rows).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert drawn == got.agg(F.sum("taken")).first()[0]
    assert mixing.plan_mix(docs([])).count() == 0


def test_backoff_rows_add_up_to_one():
    counts = np.random.default_rng(0).poisson(0.7, (30, 30))
    counts[3], counts[4] = 0, 9
    assert np.allclose((10.0 ** katz.backoff_table(counts)).sum(1), 1, atol=1e-5)


def test_scores_of_odd_texts(docs):
    got = {r["doc_id"]: r for r in katz.score(docs(_texts()), F.col("doc_id") % 7 > 0).collect()}
    assert len(got) == 66 and got[100]["n_tokens"] == 1 and got[105]["n_tokens"] == 30_001
    assert all(r["score"] < 0 and np.isfinite(r["score"]) for r in got.values())


def _plain_katz(rows, learn):
    """Score of each text by word bigrams that back off to single words, and the sum of P(word | previous) over all words."""
    tokens = {i: ["", *[w.lower() for w in _words(t)], ""] for i, t in rows}  # "" is the start and the end
    single = Counter(w for i, t in tokens.items() if learn(i) for w in t[1:])
    pairs = Counter(p for i, t in tokens.items() if learn(i) for p in zip(t, t[1:]))

    def discounts(counts):
        types = Counter(min(n, katz.DISCOUNTED + 2) for n in counts.values())
        factor = katz.good_turing(np.array([types[r] for r in range(katz.DISCOUNTED + 3)]))
        return types, lambda n: n * (factor[n] if n <= katz.DISCOUNTED else 1)

    types, off = discounts(single)
    total, left = sum(single.values()), sum(n - off(n) for n in single.values())
    unknown = 1 + types[1] ** 2 / (2 * max(types[2], 1))
    chance = {w: off(n) / (total if left else total + 1) for w, n in single.items()}
    new = (left / total if left else 1 / (total + 1)) / unknown
    _, off = discounts(pairs)
    after = defaultdict(dict)
    for (a, b), n in pairs.items():
        after[a][b] = n

    def p(a, b):
        if a not in after:
            return chance.get(b, new)
        left = sum(n - off(n) for n in after[a].values())
        total = sum(after[a].values()) + (left == 0)
        if b in after[a]:
            return off(after[a][b]) / total
        return (left or 1) / total * chance.get(b, new) / (1 - sum(chance[w] for w in after[a]))

    sums = [sum(p(a, b) for b in single) + unknown * p(a, "never seen") for a in ["", "never seen", *list(single)[:20]]]
    return {i: sum(np.log10(p(a, b)) for a, b in zip(t, t[1:])) for i, t in tokens.items()}, sums


def test_scores_equal_a_plain_word_bigram_model(docs):
    rows = _texts() + [(200 + i, "always so") for i in range(9)]
    want, sums = _plain_katz(rows, lambda i: i % 7 > 0)
    assert np.allclose(sums, 1)
    # All words common, few of them, or none but the most frequent; with and without pairs dealt to all tasks.
    for min_share, common_bytes in ((5e-4, 8 << 20), (2.0, 8 << 20), (0.01, 20_000), (2.0, 100)):
        got = katz.score(docs(rows), F.col("doc_id") % 7 > 0, min_share, common_bytes).select("doc_id", "score").collect()
        assert dict(map(tuple, got)) == pytest.approx(want)


def test_fingerprints(docs):
    rows = dict(_texts())
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs(list(rows.items()))).collect()}
    order = sorted(rows, reverse=True)
    for k, i in enumerate(order):
        text, after = rows[i] or "", rows[order[(k + 1) % len(order)]] or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[4]["fingerprint"] == got[5]["fingerprint"] != got[6]["fingerprint"]
    assert got[7]["near_edited"] > 0.5 > got[7]["near_next"]


def test_edits_are_located_in_texts_without_spaces():
    r = random.Random(7)
    for signs in (range(0x4E00, 0x5600), range(0x3041, 0x3090), b"0123456789abcdef"):
        text = "".join(chr(r.choice(signs)) for _ in range(1200))
        pieces = fingerprints.PIECE.findall(text)
        assert "".join(pieces) == text and max(map(len, pieces)) <= 65
        tree = fingerprints.build(text)
        assert fingerprints.likeness(tree, fingerprints.build(text[:800] + text[:400])) > 0.5
        assert fingerprints.likeness(tree, fingerprints.build(text[:100] + "-" + text[100:])) > 0.8


def test_languages_are_told_apart(spark, docs):
    r = random.Random(2)
    made = {"aa": ["kala", "tora", "mina"], "bb": ["zwix", "brux", "quex"]}
    rows = [(i, " ".join(r.choices(made[k], k=9)), k) for i, k in enumerate(["aa", "bb"] * 60)] + [(900, "12 !", "aa")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {x["doc_id"]: x for x in language.identify(table, F.col("doc_id") % 4 > 0).collect()}
    assert all(got[i]["lang_pred"] == k for i, _, k in rows[:-1]) and got[900]["lang_pred"] == "und"
    assert language.identify(docs([(1, "a b")], lang=None), F.lit(True)).first()["lang_pred"] == "und"


def test_reworded_benchmark_passages_are_found(spark, docs):
    r = random.Random(3)
    item = [f"q{i}" for i in range(30)]
    filler = [" ".join(f"f{r.randrange(999)}" for _ in range(90)) for _ in range(40)]
    changed = " ".join(w if k % 8 else "other" for k, w in enumerate(item)).upper()
    rows = [*enumerate(filler), (50, filler[0] + " " + " ".join(item) + "."), (51, filler[1] + " " + changed), *ODD]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id bigint, text string")
    got = {(x["doc_id"], x["item_id"]) for x in decontaminate.find_leaks(docs(rows), benchmark).collect()}
    assert got == {(50, 1), (51, 1)}


def test_copies_of_all_items_of_a_large_benchmark_are_found(spark, docs):
    r = random.Random(5)
    items = [" ".join(f"w{int(r.paretovariate(0.3)) % 5000}" for _ in range(r.randrange(15, 60))) for _ in range(1000)]
    filler = [" ".join(f"w{int(r.paretovariate(0.3)) % 5000}" for _ in range(40)) for _ in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = [(i, f"{a} {b} {a}") for i, (a, b) in enumerate(zip(filler, items))]
    got = decontaminate.find_leaks(docs(rows), benchmark).where("doc_id = item_id and common = 1").count()
    assert got == 1000


def test_word_weights_count_a_word_once_for_each_text(docs):
    weights = decontaminate.word_weights(docs([(1, "One one, two"), (2, "one"), (2, "one"), (3, None), (4, " ")]))
    feature = decontaminate._features(words.split_words(pa.array(["one two other"]), lower=True, plain=True))[0]
    assert weights[feature] == pytest.approx([np.log(6 / (n + 1)) + 0.01 for n in (3, 1, 0)])


def test_products_of_steps_add_up_their_known_words():
    rng = np.random.default_rng(4)
    columns = np.where(np.arange(decontaminate.FEATURES) < 40, np.arange(decontaminate.FEATURES), -1)
    space = decontaminate.Space([], columns, rng.normal(size=(40, 7)).astype(np.float32))
    feature, sign = rng.integers(0, 80, 500), rng.choice([-1.0, 1.0], 500)
    feature[16:48] = 50  # two steps without a known word
    first = np.concatenate([np.arange(0, 480, 16), [480, 481, 490]])
    plain = np.zeros((len(first), 7), np.float32)
    for step, (a, b) in enumerate(zip(first, np.append(first[1:], 500))):
        for f, plus in zip(feature[a:b], sign[a:b]):
            if f < 40:
                plain[step] += space.nearness[f] * np.float32(plus)
    assert np.array_equal(decontaminate._products(space, feature, sign, first), plain)
    assert not decontaminate._products(space, np.full(9, 50), np.ones(9), np.array([0, 5])).any()


def test_latent_space_is_fitted_on_whole_documents(docs):
    """Products with all documents equal those of one matrix, also for words far behind a text's beginning."""
    rows = docs([(i, f"{'start ' * 100} {t}") for i, t in _texts(2500)[:2500]] + ODD)
    weights = decontaminate.word_weights(rows)
    texts = pa.array([r["text"] for r in rows.select("text").collect()])
    found = words.split_words(texts, lower=True, plain=True)
    own = np.unique(decontaminate._features(found)[0])[::3]
    columns = np.full(decontaminate.FEATURES, -1, np.int32)
    columns[own] = np.arange(len(own))
    basis = np.eye(len(own), 7, dtype=np.float32)
    some = found.first[:-1][np.diff(found.first) > 0]
    matrix = decontaminate._vectors(found, some, weights, columns).astype(float)
    got, = decontaminate.corpus_products(rows, weights, [(columns, basis)])
    assert np.allclose(got, matrix.T @ (matrix @ basis) / len(some), atol=1e-5)


def test_copies_of_long_items_are_found(spark, docs):
    r = random.Random(6)
    items = [" ".join(f"w{int(r.paretovariate(0.3)) % 5000}" for _ in range(n)) for n in [70, 200, 300, 2000] * 5]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    # The other documents hold only the first half of an item each, which is no copy of it.
    rows = [(i, "some words before " + t) for i, t in enumerate(items)] + [
        (100 + i, t[:len(t) // 2]) for i, t in enumerate(items)]
    found = decontaminate.find_leaks(docs(rows), benchmark).select("doc_id", "item_id", "common").collect()
    assert {tuple(x) for x in found} == {(i, i, 1.0) for i in range(20)}


def test_toxicity_is_learnt_from_labels(spark, docs):
    rows = [(i, t + (" vilethings" if i % 3 == 0 else "")) for i, t in _texts()[:60]]  # a made-up insult
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    got = toxicity.score(docs(rows + ODD), labels, F.col("doc_id") % 5 > 0).collect()
    assert {x["doc_id"] for x in got if x["predicted"]} == {i for i, _ in rows if i % 3 == 0}


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 60 + "</p>\r\n\r\nWARC/1.1\r\n"
    rows = [(3, "http://b.a/x", page), (1, "http://a.b/y?z", page), (2, None, None), (4, "http://a.b/y?z", "short"),
            (5, "http://a.b/", "short")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    run = warc.write_archive(pages, str(tmp_path / "w"))
    got = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "w"), run).collect()}
    assert {i: r["record_type"] for i, r in got.items()} == {
        1: "response", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert got[1]["payload"] == page and got[3]["refers_to"] == 1


def test_loser_tree_merges_any_runs():
    r = random.Random(4)
    for k in range(9):
        runs = [sorted((r.randrange(20), i) for _ in range(r.randrange(7))) for i in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_main_text(spark):
    plain = ("<html><head><title>t</title></head><body><div><p>Same words</p></div><div class='side-menu'>m{0}</div>"
             "<div><p>Text {0} &amp; more<br>here</p><p>end</div><div id=comments>c{0}</div><form>f</form></body>")
    rows = [(i, f"http://h.x/{i}", plain.format(i)) for i in range(8)]
    rows += [(90, "http://h.y/", "<nav>n</nav><article><h1>A</h1><script>x='</p>'</script><p>b <b>c</article><footer>z"),
             (91, None, None), (92, "u", "a < b")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)
    got = {r["page_id"]: r["text"] for r in articles.extract(table).collect()}
    assert got[3] == "Text 3 & more here\nend" and got[90] == "A\nb c" and got[91] == "" and got[92] == "a < b"


def test_templates_are_learnt_from_all_pages_of_a_host(spark):
    plain = "<body><div><p>Same words</div>{1}<div><h2>Title {0}</h2><p>Text {0}</div></body>"
    story = "<body><article><div>Read on paper</div><h1>Title {0}</h1><p>Text {0}</article></body>"
    rows = [(i, f"http://h{i % 20}.x/{i}", (plain if i % 20 < 10 else story).format(i, "<ul><li>x</ul>" * (i % 3 == 0)))
            for i in range(400)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(40, "page_id")
    got = {r["page_id"]: r["text"] for r in articles.extract(table).collect()}
    assert {i: t.removeprefix("x\n") for i, t in got.items()} == {i: f"Title {i}\nText {i}" for i in range(400)}


def test_parts_of_an_article_are_kept_unless_their_whole_name_marks_them(spark):
    page = ('<nav>Menu</nav><article><h1 class="page-header">Title</h1><div class="share-price">Shares rose</div>'
            '<p class="related-work">Earlier work</p><section id="search-results"><p>Findings</p></section>'
            '<div class="share">Send to a friend</div><div class="big comments"><p>First!</p></div><p>End</p></article>')
    table = spark.createDataFrame([(1, "http://x.y/1", page), (2, None, None)], "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in articles.extract(table).collect()}
    assert got == {1: "Title\nShares rose\nEarlier work\nFindings\nEnd", 2: ""}
