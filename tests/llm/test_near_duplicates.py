"""SimHash and embedding near-duplicates against brute force."""

import numpy as np
import pytest
import xxhash

from panelcast.llm.components import connected_components
from panelcast.llm.embedding_dedup import COPIES, GROUP_ROWS, SPILL, TREES, link_embeddings, plant, route, unit
from panelcast.llm.simhash import drop_near_duplicates, near_duplicates, simhash


def components(n, links):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (7, 7), (200, 201)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components(300, links)
    nodes = {x for link in links for x in link}
    assert set(got) == nodes
    assert all((got[a] == got[b]) == (want[a] == want[b]) for a in nodes for b in nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 300)) for _ in range(6)]
    texts = [None, "", " \t\n", "One", "one two Three", "É é", base[0]]
    for text in base:
        for _ in range(25):
            edited = text.split()
            edited[rng.integers(300)] = "changed"
            texts.append(" ".join(edited))
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(6, base[0], "x", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, bits string, component_id string")
    got = near_duplicates(df).collect()
    assert len(got) == len(rows)
    prints = [slow_simhash(t or "") for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = components(len(texts), links)
    for r in got:
        assert int(r.fingerprint, 16) == prints[r.doc_id] and len(r.fingerprint) == 16
        assert r.component_id == want[r.doc_id]
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_simhash_of_empty_tables_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "alone in the world today"), (None, "the same text again here"), (3, "the same text again here")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(kept, key=str) == sorted([(None, "alone in the world today"), (3, "the same text again here")], key=str)


def test_unlike_texts_under_one_id_are_both_kept(spark):
    words = [f"w{i}" for i in range(400)]
    one, other = " ".join(words[:200]), " ".join(words[200:])
    df = spark.createDataFrame([(1, one), (1, other), (1, one), (2, other), (3, None), (3, "")], "doc_id long, text string")
    kept = [(r.doc_id, r.text or "") for r in drop_near_duplicates(df).collect()]
    assert sorted(kept) == sorted([(1, one), (1, other), (3, "")])


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(f"w{i % 37}" for i in range(900)).encode()
    whole = simhash(text, 4)
    monkeypatch.setattr("panelcast.llm.simhash.BLOCK", 64)
    assert simhash(text, 4) == whole


@pytest.mark.parametrize("leaf_rows", [40, 512])
def test_embedding_links_against_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr("panelcast.llm.embedding_dedup.LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = [(c + 0.12 * rng.normal(size=16)).tolist() for c in centres for _ in range(8)] + [centres[0].tolist()] * 30
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [], 1),
           (905, vectors[0], None), (906, [1.0, 2.0], 1), (907, [1e200] * 16, 1), (908, [float("inf")] * 16, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in link_embeddings(df).collect()}
    assert len(got) == len(rows) + len(odd)
    near = unit(np.array(vectors)) @ unit(np.array(vectors)).T >= 0.93
    labels = np.arange(len(rows)) % 2
    near &= labels[:, None] == labels
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.9 * near.sum()
    if leaf_rows == 512:
        want = components(len(rows), np.argwhere(near).tolist())
        assert [got[i].component_id for i in range(len(rows))] == want and (found == near.sum(1)).all()
    for vec_id, _, _ in odd:
        assert (got[vec_id].n_links, got[vec_id].component_id, got[vec_id].kept) == (0, vec_id, True)
    assert link_embeddings(df.limit(0)).count() == 0


def test_dense_groups_of_distinct_vectors_are_linked_whole(spark, monkeypatch):
    """5,000 vectors with pairwise cosines near 0.97, more than one block holds."""
    monkeypatch.setattr("panelcast.llm.embedding_dedup.GROUP_ROWS", 1000)
    rng = np.random.default_rng(5)
    centre, around = unit(rng.normal(size=(1, 64))), unit(rng.normal(size=(5000, 64)))
    vectors = unit(np.sqrt(0.97) * centre + np.sqrt(0.03) * around)
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())],
                               "vec_id long, embedding array<double>, label int")
    got = sorted(link_embeddings(df, 0.97).collect())
    assert [r.n_links for r in got] == ((vectors @ vectors.T >= 0.97).sum(1) - 1).tolist()
    assert {r.component_id for r in got if r.n_links} == {0}


def test_dense_groups_cost_few_copies_and_bounded_blocks():
    rng = np.random.default_rng(6)
    centre, around = unit(rng.normal(size=(1, 64))), unit(rng.normal(size=(8000, 64)))
    vectors = np.concatenate([unit(np.sqrt(0.96) * centre + np.sqrt(0.04) * around[:4000]), around[4000:]])
    margin = SPILL * np.sqrt(0.14 / 64)
    for tree in plant(vectors, 1e6, margin, TREES):
        leaves = list(route(tree, np.arange(len(vectors)), vectors, margin))
        assert sum(len(rows) for *_, rows in leaves) <= COPIES * len(vectors)
        assert all(len(rows) / len(vectors) * 1e6 / blocks <= GROUP_ROWS * 1.01 for _, blocks, rows in leaves)
