"""Similar fingerprints, hard negatives and token alignment against brute force; all rows are made up."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from plantkit.llm import hard_negatives as hn
from plantkit.llm import simhash_dedup as sd
from plantkit.llm import token_alignment as ta

DOC_COLUMNS = "doc_id long, text string, code string, id long, label string"


def as_docs(spark, texts):
    # Extra columns carry names that the operators use inside.
    return spark.createDataFrame([(k, t, "c", 0, "l") for k, t in texts], DOC_COLUMNS)


def simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_similar_groups(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(400)]
    texts = [(1, None), (2, ""), (3, " \t"), (4, "one two"), (5, "ONE\ntwo"), (6, "É é É"), (7, "x " * 70_000), (8, "x x x")]
    for k in range(60):
        edited = base.copy()
        edited[rng.randrange(400)] = "edit"
        texts.append((100 + k, " ".join(edited)))
    texts += [(200 + k, " ".join(rng.choices(base, k=9))) for k in range(40)] + [(4, "one two"), (None, "one two")]
    got = sd.similar_groups(as_docs(spark, texts)).collect()
    codes = {i: simhash(t) for i, t in texts if i is not None}
    linked = [(a, b) for a, b in itertools.combinations(codes, 2) if (codes[a] ^ codes[b]).bit_count() <= 3]
    want = components(codes, linked)
    assert len(got) == len(texts)
    assert {r["doc_id"]: r["component_id"] for r in got} == want | {None: None}
    assert all(int(r["fingerprint"], 16) == codes[r["doc_id"]] for r in got if r["doc_id"])
    assert len(set(want.values())) > 20 and sum(v == 100 for v in want.values()) > 10
    assert sd.similar_groups(as_docs(spark, [])).count() == 0


def test_vantage_trees_find_every_close_pair(spark, monkeypatch):
    """Shards so small that most links cross their bounds, and a dense cloud of fingerprints."""
    monkeypatch.setattr(sd, "SHARD_POINTS", 32)
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**64, 700, dtype=np.uint64)
    for _ in range(3):
        codes = np.concatenate([codes, codes[:400] ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64))])
    cloud = codes[0] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 30, (6, 500), dtype=np.uint64), axis=0)
    codes = np.unique(np.concatenate([codes, cloud]))
    rows = [(k, int(c)) for k, c in enumerate(codes.view(np.int64))]
    links = [(r["a"], r["b"]) for r in sd.similar_fingerprints(spark.createDataFrame(rows, "id long, code long")).collect()]
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= sd.MAX_BITS)
    want, found = np.arange(len(codes)), np.arange(len(codes))
    sd._merge(want, a, b)
    sd._merge(found, *np.array(links).T)
    assert (want == found).all() and len(np.unique(want)) < 0.6 * len(codes)


@pytest.mark.parametrize("largest, width", [(3, 5), (2_000, 200), (30_000_000, 64)])
def test_residue_products_are_exact(largest, width):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-largest, largest + 1, (n, width)) for n in (7, 11))
    a[0] = b[0] = largest
    a[1] = -largest
    primes = hn.needed_primes(width * largest**2)
    assert (hn.exact_products(hn.residues(a, primes), hn.residues(b, primes), primes) == a @ b.T).all()


def negatives(rows, anchors):
    """The rows wanted, by sorting all others for each anchor."""
    for i in anchors:
        label, vector = rows[i]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), j, other) for j, (other, v) in rows.items() if j != i)
        positives = [r for r in ranked if r[2] == label][:5]
        for score, j, _ in positives:
            fit = [r for r in ranked if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:3]
            yield from ((i, j, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(fit))


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hn, "LEAST_ROWS", 40)
    monkeypatch.setattr(hn, "TILE", (3, 32))
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 8)
    rng = random.Random(8)
    rows = {k: (rng.choice([1, 1, 2, 3]), [rng.randint(-2, 6) for _ in range(4)]) for k in range(300)}
    table = [(k, label, [x / 256 for x in v], 1) for k, (label, v) in rows.items()]
    odd = [(None, 1, [1.0], 1), (901, None, [1.0], 1), (902, 1, None, 1), (910, 1, [None], 1), (920, 1, [float("nan")], 1)]
    schema = "vec_id long, label int, embedding array<double>, rank int"
    got = hn.hard_negatives(spark.createDataFrame(table + odd, schema), F.col("vec_id") % 10 == 0).collect()
    want = list(negatives(rows, range(0, 300, 10)))
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 200
    assert hn.hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") % 10 == 0).count() == 0
    with pytest.raises(ValueError):
        hn.hard_negatives(spark.createDataFrame([(0, 1, [1e300], 1)], schema), F.lit(True))


def plain_groups(files, text):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    tokenizer.encode_special_tokens = True
    sizes = {i: len(t) for t, i in ta.byte_vocabulary(files[0]).items()}

    def size(i):
        return 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())

    sides = [(i, sizes[i]) for i in tokenizer.encode(" " + text).ids], [(i, size(i)) for i in pieces.encode(text)]
    ends = [list(itertools.accumulate(n for _, n in side)) for side in sides]
    common = sorted(set(ends[0]) & set(ends[1]))
    return [
        tuple([i for (i, _), e in zip(side, end) if low < e <= high] for side, end in zip(sides, ends))
        for low, high in zip([0, *common], common)
    ]


def test_token_alignment(spark, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_BYTES", 60)
    monkeypatch.setattr(ta, "CHUNK_BYTES", 100)
    texts = ["Tokenizers disagree about unbelievable words.", "  two  spaces\n\n\tand tabs ", "żółć 漢字 🙂🙂 ﬁ", "x<|endoftext|></s>",
             "a" * 3000, "=-" * 700, "unbelievable words", "unbelievable words"]
    files = ta.read_encoders()
    rows = [(k, t) for k, t in enumerate(texts)] + [(90, None), (91, ""), (92, "a ▁ b"), (None, "words")]
    got = {r["doc_id"]: r for r in ta.token_alignment(as_docs(spark, rows), files).collect()}
    whole = {k: plain_groups(files, t) if t and "▁" not in t else [] for k, t in rows}
    links = {k: [p for a, b in groups for p in itertools.product(a, b)] for k, groups in whole.items()}
    docs = Counter(p for found in links.values() for p in set(found))
    highest = {}
    for (a, _), n in docs.items():
        highest[a] = max(n, highest.get(a, 0))
    written = {k: ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g) for k, g in whole.items()}
    assert {r["doc_id"]: r["groups"] for r in ta.token_groups(as_docs(spark, rows), files).collect()} == written
    for k, groups in whole.items():
        r, pairs = got[k], links[k]
        assert (r["n_a"], r["n_b"]) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (r["n_groups"], r["n_links"]) == (len(groups), len(pairs))
        assert r["n_best"] == sum(docs[p] == highest[p[0]] for p in pairs)
        assert r["count_sum"] == sum(docs[p] for p in pairs)
        assert r["groups_sha256"] == (hashlib.sha256(written[k].encode()).hexdigest() if groups else "")
    assert ta.token_alignment(as_docs(spark, []), files).count() == 0
