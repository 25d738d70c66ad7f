import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from delaylens.llm import fingerprints, simhash_groups as groups


def plain_simhash(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64(r.encode(), 42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_its_definition():
    for text in (None, "", "A b", "Ça VA bien oui", "one two three four " * 40, "\v a \f b\rc d"):
        assert groups.simhash(text) & (1 << 64) - 1 == plain_simhash(text)


def test_every_near_fingerprint_covers_the_home_anchor():
    rng = random.Random(5)
    for _ in range(60):
        a = rng.getrandbits(64)
        home = groups.anchors_of(a)[0]
        for flips in (0, 1, 2):
            b = a
            for bit in rng.sample(range(64), flips):
                b ^= 1 << bit
            assert home in groups.anchors_of(b)


def test_links_and_components_match_brute_force(spark):
    rng = random.Random(9)
    values = [0]
    for _ in range(30):
        seed = rng.getrandbits(64)
        values.append(seed)
        for _ in range(rng.randrange(6)):  # chains in which each member differs from the one before by a few bits
            for bit in rng.sample(range(64), rng.randrange(1, 4)):
                seed ^= 1 << bit
            values.append(seed)
    values = sorted({v - (v >> 63 << 64) for v in values})
    near = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    found = groups.near_links(spark, spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    links = [tuple(r) for r in found.collect()]
    assert set(links) == near and len(links) == len(near)
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    roots = {r["node"]: r["root"] for r in groups.connected_roots(spark, found).collect()}
    assert roots == {v: root[v] for pair in near for v in pair if v != root[v]}


def test_groups_of_odd_rows(spark, odd_docs, no_docs):
    rows = groups.simhash_groups(spark, odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r["component_id"] for r in rows}
    assert by_id[1] == by_id[2] == by_id[3] == 1
    kept = groups.keep_one_per_group(spark, odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 4, 5, 6, 7]
    assert groups.simhash_groups(spark, no_docs).count() == 0


def word_runs(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_jaccard(spark):
    rng = random.Random(3)
    rows = []
    for n in (3, 12, 60, 400, 3000):
        for part in (0, 0.2, 0.5, 0.9, 1):
            a = [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
            cut = int(n * part)
            rows.append((" ".join(a), " ".join(a[:cut] + [f"v{rng.randrange(10 ** 6)}" for _ in range(n - cut)])))
    df = spark.createDataFrame(rows, "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "pa"), "b", "pb")
    errors = []
    for r in df.withColumn("likeness", fingerprints.likeness(F.col("pa"), F.col("pb"))).collect():
        a, b = word_runs(r["a"]), word_runs(r["b"])
        errors.append(abs(r["likeness"] - len(a & b) / len(a | b)))
    assert max(errors) < 0.12 and np.mean(errors) < 0.03


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    df = fingerprints.with_fingerprint(odd_docs).withColumn("digits", fingerprints.fingerprint_text(F.col("packed")))
    rows = df.collect()
    assert all(len(r["digits"]) == fingerprints.BINS for r in rows)
    same = {r["digits"] for r in rows if r["doc_id"] in (1, 2, 3)}
    assert len(same) == 1 and len({r["digits"] for r in rows if r["doc_id"] == 4}) == 1
    assert fingerprints.with_fingerprint(no_docs).count() == 0


def test_common_and_rare_fingerprints_get_the_same_groups(spark, monkeypatch):
    texts = ["one two three four five"] * 6 + ["six seven eight nine ten"] * 2 + ["a b c d e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: texts.index(t) for i, t in enumerate(texts)}
    # At 1 no fingerprint counts as common, at 2 the first one does, at 1000 all do.
    for bound in (1, 2, 1000):
        monkeypatch.setattr(groups, "COMMON", bound)
        rows = groups.simhash_groups(spark, docs).collect()
        assert len(rows) == len(texts) and {r["doc_id"]: r["component_id"] for r in rows} == expected
