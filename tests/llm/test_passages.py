import hashlib
import random
from collections import Counter

from made_up import words
from vitrine.llm import chunk_dedup, line_templates, repeated_bytes


def passages():
    """Texts that share passages at shifted places, plus periodic, empty and null ones."""
    rng = random.Random(9)
    shared = [" ".join(words(rng, 60)) for _ in range(4)]
    texts = []
    for k in range(60):
        parts = [" ".join(words(rng, rng.randint(0, 80)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(shared)
            a = rng.randrange(0, 120)
            parts += [p[a : a + rng.randint(150, 420)], " ".join(words(rng, rng.randint(0, 30)))]
        texts.append(" ".join(parts))
    texts += [texts[3], texts[3], "ab" * 900, "abc" * 70, None, "", "é" * 150, "short", "z" * 199, "z" * 200, "y" * 201]
    return [(k + 5, t) for k, t in enumerate(texts)]


def plain_removal(rows, length):
    data = {k: (t or "").encode() for k, t in rows}
    seen = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[k] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    rows = passages()
    wanted = plain_removal(rows, 200)
    assert sum(w[1] > 0 for w in wanted.values()) > 20
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as context").repartition(3)
    for most in (20_000, 2):
        monkeypatch.setattr(repeated_bytes, "SORTED_TOGETHER", most)
        found = repeated_bytes.without_repeated_strings(docs, 200).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == wanted
        assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found)
    assert repeated_bytes.without_repeated_strings(docs.limit(0), 200).count() == 0


def test_texts_are_shuffled_once(spark):
    # The plan then shows what is reused, and joins as with large tables.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        docs = spark.createDataFrame(passages(), "doc_id long, text string")
        plan = repeated_bytes.without_repeated_strings(docs, 200)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "MapInArrow cut" in plan and sum("Scan ExistingRDD[doc_id" in line for line in plan.splitlines()) == 1


def test_chunks_keep_the_first_copy(spark):
    rng = random.Random(4)
    passage, own = " ".join(words(rng, 90)), [" ".join(words(rng, 50)) for _ in range(6)]
    rows = [(k, f"{o} {passage} {o[::-1]}") for k, o in enumerate(own)] + [(10, None), (11, ""), (12, own[0][:30]), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as chunk", "2 as seen")
    found = {r.doc_id: r for r in chunk_dedup.without_repeated_chunks(docs, 80).collect()}
    assert len(found) == len(rows)
    assert found[0].n_removed == 0 and found[0].text == rows[0][1]
    assert found[None].n_removed == 0
    for k in range(1, 6):
        assert found[k].n_removed > 0.6 * len(passage)
        assert own[k][:200] in found[k].text and found[k].n_bytes == len(rows[k][1])
    assert found[10].text == "" and found[11].n_removed == 0 and found[12].n_removed == 0
    assert chunk_dedup.without_repeated_chunks(docs.limit(0), 80).count() == 0


def test_an_insertion_shifts_chunks_without_changing_them():
    data = " ".join(words(random.Random(2), 900)).encode()
    moved = b"inserted " + data
    chunk_ends = chunk_dedup.chunk_ends(data)
    a = [digest for digest, *_ in chunk_dedup.passages(data, chunk_ends, 1)]
    b = [digest for digest, *_ in chunk_dedup.passages(moved, chunk_dedup.chunk_ends(moved), 1)]
    assert len(set(a) - set(b)) <= 2 and chunk_ends[-1] == len(data)


def test_recurring_templates_are_dropped_after_the_first(spark):
    rng = random.Random(6)
    line = "connection from host {} closed by the remote side after {} seconds of silence"
    notice = "all rights are reserved by the owner {} of this long notice text here"
    own = [" ".join(words(rng, 12)) for _ in range(8)]
    rows = [(k, f"{o}\n{line.format(k, k * 7)}\n\n{notice.format(n)}") for k, (o, n) in enumerate(zip(own, ["ann", "bob", "cleo", "dan", "eve", "fay", "gus", "hal"]))]
    rows += [(20, None), (21, ""), (None, notice.format("ida"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as template", "2 as n_lines")
    found = {r.doc_id: r for r in line_templates.without_recurring_lines(docs, 3).collect()}
    assert len(found) == len(rows)
    assert found[0].text == rows[0][1] and found[0].n_dropped == 0
    assert all(found[k].text == f"{own[k]}\n" and found[k].n_dropped == 2 for k in range(1, 8))
    assert found[20].text is None and found[21].text == "" and found[None].n_dropped == 0
    assert line_templates.without_recurring_lines(docs.limit(0), 3).count() == 0


def test_an_exact_line_is_dropped_from_its_second_document_on(spark):
    rng = random.Random(8)
    long, short, own = words(rng, 60), " ".join(words(rng, 40)), [" ".join(words(rng, 55)) for _ in range(3)]
    edited = " ".join([*long[:-1], "changed"])
    rows = [(1, f"{own[0]}\n{' '.join(long)} 17\n{short}"), (2, f"{own[1]}\n{' '.join(long)} 23\n{short}"), (3, f"{own[2]}\n{edited} 17")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.without_recurring_lines(docs.where("doc_id < 3"), 3).collect()}
    assert found == {1: (rows[0][1], 0), 2: (own[1], 2)}
    alike = {r.doc_id: r.n_dropped for r in line_templates.without_recurring_lines(docs.where("doc_id != 2"), 3).collect()}
    assert alike == {1: 0, 3: 0}


def test_nearly_every_repeated_passage_of_fifty_words_is_found():
    rng = random.Random(12)
    found = 0
    for _ in range(1_000):
        passage = " ".join(words(rng, 50))
        a, b = (f"{' '.join(words(rng, 20))} {passage} {' '.join(words(rng, 20))}".encode() for _ in range(2))
        seen = {digest for digest, *_ in chunk_dedup.passages(a, chunk_dedup.chunk_ends(a), 80)}
        found += bool(chunk_dedup.repeated_spans(chunk_dedup.passages(b, chunk_dedup.chunk_ends(b), 80), seen))
    assert found >= 995


def test_phrases_of_different_documents_in_a_row_stay(spark):
    """Every removed byte lies in a string of 80 bytes that stands elsewhere in one piece."""
    rng = random.Random(21)
    phrases = [" ".join(words(rng, 8)) for _ in range(12)]
    rows = [(k, f"{' '.join(words(rng, 20))} {p} {' '.join(words(rng, 20))}") for k, p in enumerate(phrases)]
    copied = " ".join(words(rng, 60))
    rows += [(50, " ".join(phrases)), (51, copied), (52, f"{phrases[3]} {copied} {phrases[5]}"), (53, "ab " * 200), (54, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in chunk_dedup.without_repeated_chunks(docs, 80).collect()}
    assert all(found[k].n_removed == 0 for k in [*range(12), 51, 54])
    assert found[50].text == rows[12][1]
    assert found[52].n_removed >= len(copied) - 120 and found[52].n_spans == 1
    assert phrases[3] in found[52].text and phrases[5] in found[52].text


def test_passage_digests_are_shuffled_once(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what is reused
    try:
        docs = spark.createDataFrame([(1, "a b c"), (2, "a b c")], "doc_id long, text string")
        plan = chunk_dedup.without_repeated_chunks(docs, 200)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert plan.count("MapInArrow chunk") == 1 and "ReusedExchange" in plan
