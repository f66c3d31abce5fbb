import random

import numpy as np
import xxhash

from made_up import groups, words
from vitrine.llm import simhash, tables, vector_dedup


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_brute_force(docs, rows):
    prints = [plain_fingerprint(r[1]) for r in rows]
    pairs = [(i, j) for j in range(len(rows)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert any(prints[i] != prints[j] for i, j in pairs)
    root = groups(pairs, len(rows))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs, 3, 3).collect()}
    assert found == {r[0]: (f"{p:016x}", rows[k][0]) for r, p, k in zip(rows, prints, root)}


def test_tiles_of_a_hot_group_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(1)
    base = int(rng.integers(0, 2**62))
    near = {base ^ sum(1 << int(b) for b in rng.choice(60, rng.integers(0, 6), replace=False)) for _ in range(150)}
    prints = sorted(near | {int(x) for x in rng.integers(0, 2**62, 100)})
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "bits long"), 3).collect()
    place = {p: k for k, p in enumerate(prints)}
    wanted = groups([(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3], len(prints))
    assert groups([(place[r.a], place[r.b]) for r in links], len(prints)) == wanted


def test_connected_groups_of_a_chain_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(60)] + [(100, 100 + k) for k in range(1, 80)] + [(500, 500)]
    found = tables.connected_groups(spark.createDataFrame(pairs, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len(roots) == 61 + 80
    assert len({roots[k] for k in range(61)}) == 1 and len({roots[k] for k in range(100, 180)}) == 1
    assert roots[0] != roots[100]


def test_no_documents_and_clashing_columns(docs, no_docs):
    assert simhash.near_duplicate_groups(no_docs, 3, 3).count() == 0
    odd = docs.selectExpr("*", "1 as bits", "2 as root", "3 as component_id", "4 as key")
    kept = simhash.one_per_group(odd, 3, 3)
    assert kept.columns == odd.columns
    groups_found = simhash.near_duplicate_groups(odd, 3, 3)
    assert kept.count() == groups_found.where("doc_id = component_id").count()


def vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=16)
    rows = [(rng.normal(size=16), k % 3) for k in range(60)]
    rows += [(base + rng.normal(size=16) * 0.06, 1) for _ in range(80)] + [(base * 2, 1)] * 30 + [(base, 2)] * 3
    made = [(7 * k, [float(x) for x in v], label) for k, (v, label) in enumerate(rows)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    return made + [(9_000 + k, v, 1) for k, v in enumerate(bad)] + [(9_100, made[70][1], None), (9_101, [1.0, 2.0], 1), (9_102, [2.0, 4.0], 1)]


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 16)
    rows = vectors()
    links, pairs = [0] * len(rows), []
    for j, (_, b, lb) in enumerate(rows):
        for i, (_, a, la) in enumerate(rows[:j]):
            if la is None or la != lb or not a or not b or len(a) != len(b) or None in a + b or not np.isfinite(a + b).all():
                continue
            size = np.linalg.norm(a) * np.linalg.norm(b)
            if size and np.dot(a, b) / size >= 0.98:
                links[i] += 1
                links[j] += 1
                pairs.append((i, j))
    root = groups(pairs, len(rows))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as vec", "2 as keys")
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table, 0.98).collect()}
    assert len(found) == len(rows)
    got = sum(found[r[0]].n_links for r in rows)
    assert 0.97 * sum(links) <= got <= sum(links)  # hashing may miss a link, but never invents or doubles one
    assert all(found[r[0]].n_links <= n for r, n in zip(rows, links))
    assert [found[r[0]].component_id for r in rows] == [rows[k][0] for k in root]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_no_vectors(spark):
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.98).count() == 0


def test_one_row_stays_of_each_group_whatever_its_doc_id(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join(words(rng, 80)) for _ in range(4))
    rows = [(7, a), (7, a), (3, a), (None, b), (None, b), (3, c), (9, c), (9, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in simhash.one_per_group(docs, 3, 3).collect()]
    assert sorted(kept, key=str) == sorted([(3, a), (None, b), (3, c), (9, d)], key=str)
    assert simhash.one_per_group(docs.limit(0), 3, 3).count() == 0
