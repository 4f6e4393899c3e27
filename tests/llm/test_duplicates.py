"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pytest
import xxhash

from termsift.llm import exact_dedup, simhash
from termsift.llm.components import components

from .conftest import ODD_TEXTS, PROSE, documents


def smallest_reachable(nodes, linked):
    """Brute force: spreads the smallest node over all links until nothing changes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_paths_stars_and_loops(spark):
    dice = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    links += [(dice.randint(300, 400), dice.randint(300, 400)) for _ in range(60)]
    expected = smallest_reachable({n for link in links for n in link}, links)
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == {n: r for n, r in expected.items() if n != r}


def test_masks_cover_every_three_bits():
    masks = simhash.covering_masks()
    assert len(masks) == 15 and min(m.bit_count() for m in masks) >= 32
    dice = random.Random(2)
    for _ in range(3000):
        bits = sum(1 << b for b in dice.sample(range(64), 3))
        mask = next(m for m in masks if not m & bits)
        free = [b for b in range(64) if not mask >> b & 1]
        inner = sum(1 << b for b in dice.sample(free, 3))
        assert any(not m & inner for m in simhash.covering_masks(mask))


def test_fingerprint_counts_bits_of_all_shingles():
    for text in ("One two THREE four\tfive one two three", "a b", "É é", " "):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == expected


@pytest.mark.parametrize("compared", [128, 2048])
def test_close_fingerprints_are_all_linked(spark, monkeypatch, compared):
    """With few fingerprints compared at a time, crowded buckets take the longer keys."""
    monkeypatch.setattr(simhash, "COMPARED", compared)
    dice = random.Random(4)
    free = [b for b in range(63) if not simhash.covering_masks()[0] >> b & 1][:12]
    prints = {dice.getrandbits(64) - (1 << 63) for _ in range(100)}
    prints |= {sum(1 << b for b in free if dice.random() < 0.5) for _ in range(400)}  # one bucket of the first table
    for p in list(prints)[:60]:
        flipped = p % (1 << 64) ^ sum(1 << b for b in dice.sample(range(64), dice.randint(1, 4)))
        prints.add(simhash.signed(flipped))
    rows = list(zip(sorted(prints), dice.sample(range(10_000), len(prints))))
    values = np.array([p for p, _ in rows], dtype="i8").view("u8")
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 3)
    expected = smallest_reachable([d for _, d in rows], [(rows[a][1], rows[b][1]) for a, b in near])
    found = {r.node: r.root for r in components(simhash.close_links(spark.createDataFrame(rows, "print long, doc_id long"))).collect()}
    assert found == {n: r for n, r in expected.items() if n != r}


def test_near_duplicates_of_odd_rows(odd, none):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD_TEXTS)
    component = {r.doc_id: r.component_id for r in rows}
    assert component[2] == component[1] == 1 and component[4] == component[5] == component[3] == 3 and component[7] == 7
    assert {r.fingerprint for r in rows if r.doc_id in (3, 4, 5)} == {"0" * 16}
    assert simhash.near_duplicates(none).collect() == []


def expected_groups(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    return {(i, text): (min(g)[3], len(g), hashlib.sha256(bare.encode()).hexdigest())
            for bare, g in groups.items() for i, text in rows if re.sub(r"[\x20\x09-\x0D]", "", text or "") == bare}


def test_exact_duplicates(spark, odd, none):
    assert exact_dedup.mark_duplicates(none).collect() == []
    spaced = [(100 + i, PROSE.replace(" ", "  " * (i % 3 + 1))) for i in range(40)]
    for docs, rows in ((odd, ODD_TEXTS), (documents(spark, spaced).repartition(5), spaced)):
        expected = expected_groups(rows)
        found = exact_dedup.mark_duplicates(docs).collect()
        assert len(found) == len(rows)
        for r in found:
            keep, size, digest = expected[r.doc_id, r.text]
            assert (r.keep_id, r.group_size, r.text_sha256, r.kept) == (keep, size, digest, keep == r.doc_id)


def test_index_splits_buckets_and_chains_collisions(scratch_dir):
    files = exact_dedup.TaskFiles(scratch_dir)
    index = exact_dedup.ExtendibleIndex(files, bucket=4, waiting_bytes=500)
    for turn in range(2):
        for i in range(300):
            doc_id = None if i == 5 else i + turn
            index.add(i * 7 % 150 - 20, bytes([i % 256]) * 32, f"text {i}".encode(), turn, doc_id, 1)  # each key has two texts
    groups = np.concatenate(list(index.groups()))
    assert len(groups) == 300 and index.depth >= 5
    assert (groups["rows"] == 2).all() and (groups["points"] == 1).all() and (~groups["has_id"]).sum() == 1
    assert sorted(groups["doc_id"]) == sorted(0 if i == 5 else i + 1 for i in range(300))
    files.remove(files.present)
    assert not list(Path(scratch_dir).iterdir())


def test_copies_cost_no_reads_of_their_own(scratch_dir, monkeypatch):
    files, opened = exact_dedup.TaskFiles(scratch_dir), []
    read = files.open
    monkeypatch.setattr(files, "open", lambda number: opened.append(number) or read(number))
    index = exact_dedup.ExtendibleIndex(files, waiting_bytes=100_000)
    for i in range(100_000):
        index.add(1, b"c" * 32, b"copied " * 100, 700, i, 1)
        if i % 100 == 0:
            index.add(i + 2, b"o" * 32, b"%d " % i * 200, 600, i, 1)
    (groups,) = index.groups()
    copied = groups[groups["key"] == 1]
    assert copied["rows"].tolist() == [100_000] and copied["doc_id"].tolist() == [0] and len(groups) == 1001
    assert len(opened) < 100
