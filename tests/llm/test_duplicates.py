"""Near-duplicate and repeated-passage removal against brute force. Texts and vectors are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from counterflow.llm.components import components
from counterflow.llm.embedding_dedup import near_vectors
from counterflow.llm.simhash import fingerprint, simhash_groups
from counterflow.llm.suffix_dedup import remove_repeats


def reachable(ids, linked):
    """Smallest id reachable from each."""
    labels = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(labels[a], labels[b])
            changed |= labels[a] != low or labels[b] != low
            labels[a] = labels[b] = low
    return labels


def test_components_of_chains_and_stars(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(300, 300)]
    links += [(pick.randrange(400, 500), pick.randrange(400, 500)) for _ in range(60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = reachable({i for link in links for i in link}, links)
    assert found == {i: low for i, low in expected.items() if i != low}


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    pick, texts = random.Random(4), [None, "", " \t", "One", "one", "two words", "\xa0 x", "x " * 50_000]
    for _ in range(40):
        words = [pick.choice("abcdefghij") * pick.randint(1, 3) for _ in range(300)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[pick.randrange(300)] = "changed"
    rows = [(i, text, 1, "clash") for i, text in enumerate(texts)]
    marks = {i: plain_fingerprint(text) for i, text, *_ in rows}
    assert all(fingerprint(text) % 2**64 == marks[i] for i, text, *_ in rows)
    linked = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    expected = reachable(marks, linked)
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, id int, fingerprint string")
    found = simhash_groups(frame).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{marks[i]:016x}", expected[i]) for i in marks}
    assert simhash_groups(frame.limit(0)).count() == 0


def test_near_vectors(spark):
    draw, rows = np.random.default_rng(5), []
    for i in range(60):
        centre = draw.normal(size=24)
        for k in range(5):
            vector = (centre + draw.normal(size=24) * 0.12 * (k > 1)) * (1 if k < 4 else 1e-3)
            rows.append([5 * i + k, [float(x) for x in vector], i % 3 if k < 4 else None if i % 2 else i % 3])
    rows += [[900, None, 1], [901, [0.0] * 24, 1], [902, [float("nan")] * 24, 1], [903, [None] + [1.0] * 23, 1],
             [904, [float("inf")] * 24, 1], [905, [1.0, 1.0], 1], [906, [2.0, 2.0], 1], [907, [], 1]]
    usable = {i: np.array(v) for i, v, label in rows if v and label is not None and None not in v
              and np.isfinite(v).all() and np.any(v)}
    labels = {i: label for i, _, label in rows}
    linked = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b] and len(usable[a]) == len(usable[b])
              and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.98]
    expected = reachable(labels, linked)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_vectors(frame).collect()}
    assert len(linked) > 100 and found.keys() == labels.keys()
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in link for link in linked) for i in labels}
    assert all(r.component_id == expected[i] and r.kept == (expected[i] == i) for i, r in found.items())
    assert near_vectors(frame.limit(0)).count() == 0


def without_repeats(rows, length=100):
    seen, kept = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for start in range(len(data) - length + 1):
            if data[start:start + length] in seen:
                gone[start:start + length] = 1
            seen.add(data[start:start + length])
        kept[i] = (bytes(b for b, g in zip(data, gone) if not g), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()))
    return kept


@pytest.mark.parametrize("part_rows", [2, 50_000])
def test_repeated_passages(spark, part_rows):
    pick = random.Random(6)
    passages = ["".join(pick.choices("abcé ", k=pick.choice([60, 99, 100, 101, 130, 400]))) for _ in range(12)]
    rows = []
    for i in range(250):
        parts = [pick.choice([pick.choice(passages), "".join(pick.choices("abcdefgh ", k=pick.randint(0, 150))),
                              "=" * pick.randint(0, 230), "ab" * pick.randint(0, 90)]) for _ in range(pick.randint(0, 7))]
        rows.append((i, "".join(parts)))
    rows += [(1000 + i, rows[i][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "long " * 20_000)]
    frame = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, id string, low int")
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(frame.repartition(5), part_rows=part_rows).collect()}
    assert found == without_repeats(rows)


def test_repeated_rows_and_rows_without_id_stay_whole(spark):
    text = "".join(random.Random(7).choices("abcdefgh", k=300))
    frame = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(frame).collect()] == [0, 0, 0]
    assert remove_repeats(frame.limit(0)).count() == 0
