import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from made_up import documents
from vitrine.llm import mixing, packing, queries, quality_model, quality_rules, token_files, tokens
from vitrine.llm.tokens import PieceEncoder
from vitrine.plans.inputs import work_path

ODD = ["  a  b\n \n c", " x", "x \n y", "é ́a", "\x1c a\x1c \x1d b", "<|endoftext|> a<|endoftext|>", "a  b   c", "don't 's  'll x", " ", "   ", "a\r\n\t b ", "Σας ΣΑΣ Σ, İ I", "漢字 text 🙂 👩‍👩‍👧!"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer_library(name):
    path = queries.tokenizer_path(name)
    whole, pieces = Tokenizer.from_file(path), PieceEncoder(path)
    whole.encode_special_tokens = True
    for text in ODD + [r[1] for r in documents() if r[1]]:
        assert np.frombuffer(pieces.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:60]


def test_words_are_encoded_once_and_remembered(monkeypatch):
    path = queries.tokenizer_path("byte_bpe_50k.json")
    pieces, asked = PieceEncoder(path), []
    letters = pieces._letters
    monkeypatch.setattr(pieces, "_letters", lambda word: asked.append(word) or letters(word))
    monkeypatch.setattr(tokens, "GENERATION", 2)
    text = "a stone, a stone. a stone"
    assert pieces.encode([text, text]) == PieceEncoder(path).encode([text, text])
    assert sorted(asked) == [" a", " stone", "a"]


def test_marks_behind_a_word_are_encoded_on_their_own(monkeypatch):
    pieces, asked = PieceEncoder(queries.tokenizer_path("byte_bpe_50k.json")), []
    whole = pieces._whole
    monkeypatch.setattr(pieces, "_whole", lambda piece: asked.append(piece) or whole(piece))
    text = " stone$$$ stone!! moss$$$ $$$ 7$$$"
    assert pieces.encode([text])[0] == whole(text)
    assert sorted(asked) == [" $$$", " 7$$$", "!!", "$$$"]


def _ids(rows, name, end):
    whole = Tokenizer.from_file(queries.tokenizer_path(name))
    whole.encode_special_tokens = True
    return {r[0]: np.array(whole.encode(r[1] or "", add_special_tokens=False).ids + [end], "<u4") for r in rows}


def test_packing_is_a_round_trip_with_little_padding(docs, no_docs, rows):
    ids = _ids(rows, "byte_bpe_50k.json", 0)
    tokens = packing.encoded(docs, queries.tokenizer_path("byte_bpe_50k.json"), 0)
    for window in (64, 1_024):
        pieces = packing.packed(tokens, window).collect()
        back, filled = {}, {}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            assert len(back.setdefault(p.doc_id, b"")) == 4 * p.start and p.doc_tokens == len(ids[p.doc_id])
            back[p.doc_id] += p.ids
        for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
            assert filled.get(p.sequence_id, 0) == p.offset
            filled[p.sequence_id] = p.offset + p.length
        assert back == {k: v.tobytes() for k, v in ids.items()}
        assert sorted(filled) == list(range(len(filled)))
        assert sum(window - n for n in filled.values()) < window
    assert packing.packed(packing.encoded(no_docs, queries.tokenizer_path("byte_bpe_50k.json"), 0), 64).count() == 0


def test_plan_places_every_tail_once():
    histogram = np.zeros(256, np.int64)
    histogram[[3, 56, 100, 156, 200, 253]] = [10, 400, 900, 350, 5, 11]
    plan, filled = packing.make_plan(histogram), {}
    for length in np.flatnonzero(histogram).tolist():
        for rank in range(histogram[length]):
            for _, size, sequence, offset in plan.place(length, rank):
                filled.setdefault(sequence, []).append((offset, size))
    for sequence in filled.values():
        sequence.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(sequence, sequence[1:])) and sequence[0][0] == 0
    assert sum(256 - sum(n for _, n in s) for s in filled.values()) < 256
    assert plan.residual_sequence >= 350


def test_token_files_are_a_round_trip(spark, docs, no_docs, rows):
    ids = _ids(rows, "word_bpe_49k.json", 2)
    for table in (docs, no_docs):
        path = work_path(spark, "token-test")
        token_files.write_token_files(table, path, queries.tokenizer_path("word_bpe_49k.json"), 2)
        stored = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
        digests = {r.doc_id: r for r in token_files.token_digests(spark, path).collect()}
        assert len(stored) == len(digests) == table.count()
        at = 0
        for key in sorted(stored):
            assert stored[key].tokens == ids[key].tolist()
            assert digests[key][1:] == (at, len(ids[key]), zlib.crc32(ids[key].tobytes()))
            at += len(ids[key])


def test_mix_meets_capped_targets(docs, no_docs, rows):
    found = {r.doc_id: r for r in mixing.mix(docs.selectExpr("*", "1 as size", "2 as key"), [1, 2, 3], 3, 7).collect()}
    size = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    assert {k: r.size for k, r in found.items()} == size
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is None, s or ""))
    total = {s: sum(size[r[0]] for r in rows if r[3] == s) for s in sources}
    weight = dict(zip(sources, [1, 2, 3, 1, 2, 3]))
    capped = set()
    while True:
        level = (sum(total.values()) - sum(3 * total[s] for s in capped)) / sum(weight[s] for s in sources if s not in capped)
        more = {s for s in sources if s in capped or weight[s] * level > 3 * total[s]}
        if more == capped:
            break
        capped = more
    for s in sources:
        own = [found[r[0]] for r in rows if r[3] == s]
        target = 3 * total[s] if s in capped else weight[s] * level
        assert own[0].target == pytest.approx(target) and own[0].source_size == total[s]
        assert abs(sum(r.times * r.size for r in own) - target) <= max(0.05 * target, max(r.size for r in own) / 2)  # documents stay whole
    assert max(r.times for r in found.values()) <= 3
    assert mixing.mix(no_docs, [1, 2, 3], 3, 7).count() == 0
    again = {r.doc_id: r.times for r in mixing.mix(docs.repartition(5), [1, 2, 3], 3, 7).collect()}
    assert again == {k: r.times for k, r in found.items()}


def test_sampling_goes_on_behind_documents_that_do_not_fit(spark):
    sizes = {k: 1_000 if k % 50 == 0 else 10 for k in range(500)}
    rows = [(k, "w " * n, "a") for k, n in sizes.items()] + [(1_000, "w " * 14_815, "b")]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, source string")
    for seed in (1, 2):
        found = mixing.mix(docs, [2, 1], 3, seed).where("doc_id < 1000").collect()
        assert abs(sum(r.times * r.size for r in found) - found[0].target) <= 20
        assert len({(r.doc_id, r.times) for r in found}) == len(sizes)


def test_text_counts():
    window = " ".join("abcdefgh")
    text = f"{window} x {window}\n# one\n\n# one\n \n"
    assert quality_rules.text_counts(text) == (21, 16 + 1 + 8, 2, 1, 16)
    assert quality_rules.text_counts(None) == quality_rules.text_counts("") == (0, 0, 0, 0, 0)
    assert quality_rules.repeated_words([b"a"] * 12) == 12


def test_quality_on_held_out_rows(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    truth = {r.doc_id: r.quality for r in labels.collect() if r.quality is not None}
    scores = {r.doc_id: r for r in queries.quality_scores(spark, sf01).collect()}
    held = [k for k in truth if scores[k].held_out]
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores.values())
    assert sum(scores[k].predicted == truth[k] for k in held) >= 0.93 * len(held)
    model = quality_model.fit(docs.limit(0), labels.selectExpr("doc_id", "quality as label"), 10, 1)
    assert quality_model.scored(docs.limit(5), model).where("score = 0.5").count() == 5
    verdicts = {r.doc_id: r for r in queries.quality_rule_verdicts(spark, sf01).collect()}
    good = [k for k in truth if truth[k] == 1 and not verdicts[k].base_failed]
    assert sum(verdicts[k].kept for k in good) >= 0.97 * len(good)
    assert not any(r.kept and r.base_failed for r in verdicts.values())
    poor = [k for k in truth if truth[k] == 0]
    assert sum(verdicts[k].kept for k in poor) <= 0.05 * len(poor)


def test_stages_keep_columns_and_rows_apart(spark, sf01):
    """Extra columns with the operators' own names stay, and rows without an id, or with the same one, are mixed by themselves."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").selectExpr(
        "if(doc_id % 3 = 0, null, doc_id % 7) as doc_id", "text", "source", "doc_id as quality", "doc_id as n_lines", "doc_id as verdict", "doc_id as gone",
        "doc_id as mixed_row",
    )
    for name, stage in corpus_pipeline.STAGES[1:4:2]:
        out = stage(spark, docs, sf01)
        assert out.columns == docs.columns, name
        assert out.where("not (quality = n_lines and n_lines = verdict and verdict = gone and gone = mixed_row)").isEmpty(), name
    model = quality_rules.train([], [])
    kept = quality_rules.kept_documents(docs.limit(40), model)
    assert kept.columns == docs.columns and kept.where("quality != n_lines").isEmpty()
    small = docs.select("doc_id", "text", "source")
    sizes = {(r.source, r.target) for r in mixing.mix(small, [1, 2, 3], 3, 5).select("source_size", "target").withColumnRenamed("source_size", "source").collect()}
    mixed = mixing.mixed_documents(small, [1, 2, 3], 3, 5).selectExpr("source", r"regexp_count(text, '[^\\x20\\x09-\\x0D]+') as n")
    taken = sorted(r["sum(n)"] for r in mixed.groupBy("source").sum("n").collect())
    assert taken == [pytest.approx(target, rel=0.05) for target in sorted(t for _, t in sizes)]


def test_pipeline_stages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(work_path(spark, "stage-test"), "out")
        stage(spark, docs, sf01).write.parquet(path)
        docs = spark.read.parquet(path)
        sizes.append(docs.count())
        assert docs.columns == columns or name == "packing"
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > 0.5 * sizes[0] and sizes[5] > 0
