"""Manifest, packing and fill-in-the-middle texts on small made-up rows, against plain versions and exact round trips."""

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from seagrid.llm import infill, manifest, packing, tokens


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _way_up(levels, at):
    way = []
    for nodes in levels[:-1]:
        begin = at - at % 3
        way.append((nodes[begin:at], nodes[at + 1:begin + 3]))
        at //= 3
    return way


def _manifest(rows):
    """(doc_id, leaf now) -> (leaf, subroot, root, proof, folded, verified) from rows of (doc_id, source, leaf, now)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: _levels([r[2] for r in members[s]]) for s in sources}
    top = _levels([trees[s][-1][0] for s in sources])
    found = {}
    for k, s in enumerate(sources):
        for i, (doc_id, _, leaf, now) in enumerate(members[s]):
            way, folded = _way_up(trees[s], i) + _way_up(top, k), now
            for left, right in way:
                folded = _h(*left, folded, *right)
            proof = _h(*(x for left, right in way for x in left + right))
            found[doc_id] = (leaf, trees[s][-1][0], top[-1][0], proof, folded, folded == top[-1][0])
    return found


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 2, "": 1}, {"hot": 800, None: 4, "é": 243, "b": 244, "c": 1}])
def test_rows_are_proved_against_the_manifest(spark, sizes):
    rows, r = [], random.Random(2)
    for source, n in sizes.items():
        for _ in range(n):
            leaf = _h("leaf", str(len(rows)))
            rows.append((len(rows) * 7 % 1301, source, leaf, leaf if r.random() < 0.7 else _h("changed", str(len(rows)))))
    given = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, now string").select(
        "doc_id", "source", F.unhex("leaf").alias("leaf"), F.unhex("now").alias("now"), F.lit(1).alias("height"))
    assert {x[0]: tuple(x[1:]) for x in manifest.verify_rows(given).collect()} == _manifest(rows)


def test_manifest_of_no_rows_and_of_repeated_rows(spark):
    rows = spark.createDataFrame([(None, None), (5, "s"), (5, "s")], "doc_id bigint, source string").select(
        "*", F.unhex(F.lit("00" * 32)).alias("leaf"), F.unhex(F.lit("00" * 32)).alias("now"))
    assert manifest.verify_rows(rows.where("false")).count() == 0
    assert [x.verified for x in manifest.verify_rows(rows).collect()] == [True] * 3


def test_fields_of_a_row_do_not_run_together(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("é", None), ("é", "-")], "x string, y string")
    found = [r[0] for r in rows.select(F.lower(F.hex(manifest.row_digest(F.col("x"), F.col("y"))))).collect()]
    assert found == [_h("2:ab", "1:c"), _h("1:a", "2:bc"), _h("2:é", "-"), _h("2:é", "1:-")]


def test_middles_come_last_and_texts_come_back(docs):
    r = random.Random(3)
    rows = [(i, "".join(r.choice("añ漢 \n🙂") for _ in range(r.randrange(60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "a <P> b"), (903, "long" * 50_000), (904, "x"), (None, "no id"), (904, "x")]
    found = infill.fill_in_middle(docs(rows)).collect()
    texts = {i: t or "" for i, t in rows}
    forms = {}
    for x in found:
        text = texts[x.doc_id]
        forms[x.form] = forms.get(x.form, 0) + 1
        if x.form == "plain":
            assert x.output == text and x.prefix_chars is None and x.middle_chars is None
        else:
            a, b = x.prefix_chars, x.prefix_chars + x.middle_chars
            parts = {"<P>": text[:a], "<M>": text[a:b], "<S>": text[b:]}
            order = ("<P>", "<S>", "<M>") if x.form == "psm" else ("<S>", "<P>", "<M>")
            assert x.output == "".join(mark + parts[mark] for mark in order)
        assert (x.n, x.output_sha256, x.restored_sha256) == (len(text), _h(x.output), _h(text))
    assert len(found) == len(rows) and forms["psm"] > 2 * forms["spm"] > 0 and forms["plain"] > 10
    assert infill.fill_in_middle(docs([]), texts=False).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_chunks_have_the_ids_of_whole_texts(tokenizer):
    with open(tokenizer, encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read())
    r = random.Random(4)
    signs = [chr(i) for i in range(128)] + list("éñßİΣσ’“…\u0085̸́­ﬁ½漢字🙂٣") + [
        "'s", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "word", "Words"]
    for _ in range(60):
        texts = [None, ""] + ["".join(r.choice(signs) for _ in range(r.randrange(30))) for _ in range(30)]
        ids, at = encoder.encode(pa.array(texts, pa.string()))
        want = [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == want


def test_every_token_has_one_place(docs, tokenizer):
    r = random.Random(5)
    rows = [(i, " ".join(r.choice(["sea", "Blue", "über", "7,"]) for _ in range(int(r.lognormvariate(3, 1.5))))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "x " * 2000), (None, "no id")]
    length = 128
    found = packing.pack(packing.cut_documents(docs(rows), tokenizer, length), length).collect()
    with open(tokenizer, encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read())
    for doc_id, text in rows:
        mine = sorted((x for x in found if x.doc_id == doc_id), key=lambda x: x.start)
        ids = np.concatenate([np.frombuffer(x.ids, "<u4") for x in mine]).tolist()
        assert ids == [*encoder.encode(pa.array([text], pa.string()))[0], packing.END_ID]
        assert [x.start for x in mine] == list(range(0, len(ids), length)) and {x.doc_tokens for x in mine} == {len(ids)}
    sequences = {}
    for x in sorted(found, key=lambda x: x.offset):
        assert sequences.get(x.sequence_id, 0) == x.offset
        sequences[x.sequence_id] = x.offset + x.length
    assert max(sequences.values()) <= length and sum(sequences.values()) > 0.97 * length * len(sequences)
    assert packing.pack(packing.cut_documents(docs([]), tokenizer)).count() == 0


def test_patterns_beat_filling_from_the_longest(spark):
    sizes, demand = np.array([30, 35, 45, 60]), np.array([300, 300, 300, 300])
    rooms = packing.plan(sizes, demand, 100)
    assert (sum(p * n for p, n in rooms) == demand).all() and all(p @ sizes <= 100 for p, _ in rooms)
    greedy, left = 0, demand.copy()
    while left.any():
        left = left - packing.fill(sizes, left, 100)
        greedy += 1
    assert sum(n for _, n in rooms) <= greedy


def test_pipeline_fits_its_benchmark_search_on_all_documents(spark, docs, tmp_path, monkeypatch):
    """The stage that drops leaks learns from every whole document that reaches it."""
    import corpus_pipeline
    from seagrid.llm import decontaminate

    item = "which made up question about tides and currents has this long and quite unusual answer in it"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = docs([(i, f"{'other words ' * 60} number{i} tides") for i in range(2500)] + [(9999, f"before {item} after")])
    learnt = []
    fit = decontaminate.corpus_products
    monkeypatch.setattr(decontaminate, "corpus_products", lambda d, *more: learnt.append(d.count()) or fit(d, *more))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, rows, str(tmp_path))
    assert kept.count() == 2500 and learnt == [2501]
