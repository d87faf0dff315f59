"""SimHash groups against a plain computation of fingerprints and links."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from matchfold.llm import fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, anchor string, least long"


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(signs: list[int]) -> list[int]:
    component = list(range(len(signs)))
    for i, a in enumerate(signs):
        for j in range(i):
            if (a ^ signs[j]).bit_count() <= 3:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return component


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)

    def prose(words: int) -> str:
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))

    base = prose(400)
    near = [re.sub(r"\w+", lambda m: "edit" if rng.random() < 0.004 else m[0], base) for _ in range(40)]
    return [None, "", " \n", "one", "ONE", "a\t b", "a b", "A b  c", "é É ß ß", base, base, *near, *(prose(rng.randint(1, 60)) for _ in range(60)), prose(60_000)]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    signs = [plain_fingerprint(t) for t in texts]
    assert len(set(signs[11:51])) > 5
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    rows = fingerprints.group_by_fingerprint(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == dict(enumerate(zip(signs, plain_components(signs))))


def test_all_close_values_are_linked(spark, monkeypatch):
    """Values around a few centres, flipped in up to six bits, also when buckets are cut up."""
    rng = random.Random(5)
    signs = [0, 2**64 - 1]
    for _ in range(12):
        centre = rng.getrandbits(64)
        signs += [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(60)]
    signs = list(dict.fromkeys(signs))
    table = spark.createDataFrame([(int(np.uint64(s).view(np.int64)), i) for i, s in enumerate(signs)], "fingerprint long, least long")
    want = plain_components(signs)
    for rows in (fingerprints.BUCKET_ROWS, 7):
        monkeypatch.setattr(fingerprints, "BUCKET_ROWS", rows)
        component = list(range(len(signs)))
        for r in fingerprints._links(table).collect():
            assert want[r.a] == want[r.b]
            low, high = sorted((component[r.a], component[r.b]))
            component = [low if c == high else c for c in component]
        assert component == want


def test_rows_without_id_repeats_and_empty_tables(spark):
    rows = [(None, "x y z", "", 0), (5, "x y z", "", 0), (5, "x y z", "", 0), (7, "X y  z", None, None)]
    got = [tuple(r)[::2] for r in fingerprints.group_by_fingerprint(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == [(5, 5), (5, 5), (7, 5), (None, None)]
    assert fingerprints.group_by_fingerprint(spark.createDataFrame([], SCHEMA)).count() == 0
