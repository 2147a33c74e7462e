"""Each corpus operator against a plain version, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabfit.llm import packing, passages, quality, repeats, secret_scan, simhash, source_mix, text_model, vectors

SCHEMA = "doc_id long, text string, source string, size string"


def prose(rng: random.Random, words: int) -> str:
    """Made-up text."""
    return " ".join("".join(rng.choices("aeioustrnlm", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, nulls, an empty and a long text, and repeated rows."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(40)]
    passage = prose(rng, 70)
    texts += [texts[3], texts[3] + " more", f"{texts[5]} {passage} {texts[6]}", f"{passage} {texts[7]}"]
    texts += ["", None, "ab", "na " * 400, prose(rng, 6000), "Été ΣΑΣ, 한국어 İ."]
    out = [(i, t, f"s{i % 4}" if i % 9 else None, "clash") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, texts[8], "s1", None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups(spark, docs, no_docs, rows):
    got = simhash.near_duplicates(docs).toPandas()
    prints = [simhash.fingerprint(t or "", 3) for _, t, *_ in rows]
    bits = np.array(prints).view(np.uint64)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 2):
            group = [group[i] if g == group[j] else g for g in group]
    smallest = {}
    for g, (key, *_) in zip(group, rows, strict=True):
        smallest[g] = min(x for x in (smallest.get(g), key) if x is not None) if key is not None or g in smallest else None
    expected = Counter((str(r[0]), f"{int(b):016x}", str(smallest[g])) for r, b, g in zip(rows, bits, group, strict=True))
    text = lambda x: "None" if x != x or x is None else str(int(x))
    assert Counter((text(a), b, text(c)) for a, b, c in got.itertuples(index=False)) == expected
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_shingle_fingerprint_is_its_hash(spark):
    [hashed] = spark.sql("select xxhash64('the quick fox')").first()
    assert simhash.fingerprint("The  quick\tFOX", 3) == hashed


def test_distinct_documents_keep_one_of_each_group(docs):
    kept = [r["doc_id"] for r in simhash.distinct_documents(docs).collect()]
    assert kept.count(3) == 1 and 40 not in kept and kept.count(None) == 2


def test_trie_join_finds_links_across_split_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)
    rng = random.Random(1)
    base = rng.getrandbits(64)
    values = {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)} | {rng.getrandbits(64) for _ in range(60)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "print long"), 2).collect()
    place = {v: i for i, v in enumerate(signed)}
    bits = np.array(signed).view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2)
    roots = lambda x, y: simhash.roots(len(signed), np.array(x, int), np.array(y, int)).tolist()
    assert roots([place[r["a"]] for r in links], [place[r["b"]] for r in links]) == roots(a, b)


def test_packing_is_an_exact_round_trip(docs, no_docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack(docs, path, length=256).toPandas()
    assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(got["ids"], got["ids_crc32"], strict=True))
    for key, text in {r[0]: r[1] for r in rows if r[0] not in (None, 3)}.items():
        ids = [i for part in got[got["doc_id"] == key].sort_values("start")["ids"] for i in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert got.groupby("sequence_id")["length"].sum().iloc[:-1].eq(256).all()
    stream = got.sort_values(["sequence_id", "offset"])
    assert (stream["sequence_id"] * 256 + stream["offset"]).tolist() == (stream["length"].cumsum() - stream["length"]).tolist()
    assert packing.pack(no_docs, path).count() == 0


def test_a_frequent_phrase_gathers_few_windows(spark):
    """A phrase that every text holds is no anchor for the different words around it."""
    rng = random.Random(3)
    smallest = lambda t: repeats.string_hashes(np.frombuffer(t.encode(), np.uint8)).min()
    phrase = min((prose(rng, 6) for _ in range(2000)), key=smallest)
    texts = [f"{prose(rng, 15)} {phrase} {prose(rng, 15)}" for _ in range(repeats.FREQUENT)]
    docs = spark.createDataFrame([(t.encode(),) for t in texts], "data binary").repartition(4)
    data = np.frombuffer("".join(texts[:2000]).encode(), np.uint8)
    ends = np.cumsum([len(t) for t in texts[:2000]])

    def largest_share(frequent):
        anchor, _, size = repeats.stretches(data, ends, 100, frequent)
        return np.bincount(np.unique(anchor, return_inverse=True)[1], size).max() / size.sum()

    assert largest_share(None) > 0.5
    assert largest_share(repeats.frequent_slots(docs, sum(map(len, texts)))) < 0.1


@pytest.mark.parametrize(("bucket", "frequent"), [(repeats.BUCKET, repeats.FREQUENT), (5000, 4)])
def test_repeated_bytes_are_removed(docs, no_docs, rows, monkeypatch, bucket, frequent):
    monkeypatch.setattr(repeats, "BUCKET", bucket)
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    got = repeats.without_repeats(docs).toPandas()
    order = lambda key: 2**63 if key is None else key
    texts = sorted({(order(r[0]), (r[1] or "").encode()) for r in rows})
    first, expected = {}, {}
    for key, data in texts:
        for i in range(len(data) - 99):
            first.setdefault(data[i : i + 100], (key, i))
    for key, data in texts:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if first[data[i : i + 100]] != (key, i):
                gone[i : i + 100] = True
        runs = int(np.diff(np.concatenate([[0], gone])).clip(0).sum()) if len(gone) else 0
        expected[key, len(data)] = int(gone.sum()), runs, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
    for key, n, removed, runs, digest in got.drop(columns="kept").itertuples(index=False):
        assert expected[2**63 if key != key else int(key), n] == (removed, runs, digest)
    assert len(got) == len(rows) and got["n_removed"].sum() > 0
    assert repeats.without_repeats(no_docs).count() == 0


def test_word_scores_match_counts_and_mixing_beats_them(docs, no_docs, rows):
    got = text_model.score_texts(docs, F.coalesce(F.col("doc_id") % 10 == 0, F.lit(False)))
    got = {r["doc_id"]: r for r in got.collect()}
    tokens = lambda text: [*(text or "").encode().translate(simhash.LOWER).split(), None]
    counts = Counter(w for key, text, *_ in rows if key is None or key % 10 for w in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for key, text in {r[0]: r[1] for r in rows if r[0] is not None}.items():
        expected = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(text))
        row = got[key]
        assert row["base_score"] == pytest.approx(expected) and row["train_tokens"] == total
        assert row["n_known"] == sum(w in counts for w in tokens(text)) and row["score"] < 0
    assert got[40]["score"] > got[40]["base_score"]  # a copy of a training text
    assert text_model.score_texts(no_docs, F.lit(False)).count() == 0


def test_weights_are_learned_from_all_training_texts(spark, monkeypatch):
    """Each text is predicted by the counts of all others, however many there are."""
    rng = random.Random(8)
    texts = [prose(rng, 5) for _ in range(400)]
    seen, fit = [], text_model.fit_weights
    monkeypatch.setattr(text_model, "fit_weights", lambda *cells: seen.append(cells) or fit(*cells))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    scores = text_model.score_texts(table, F.col("doc_id") >= 350).collect()
    assert len(scores) == 400 and all(r["score"] < 0 for r in scores)

    spelled = [text_model.spelled(t) for t in texts[:350]]
    code = text_model.BitCode.fit(np.bincount(np.frombuffer(b"".join(spelled), np.uint8), minlength=256))
    looked = [text_model.decisions(*text_model.contexts([t]), code)[1:] for t in spelled]
    own = [Counter((c, s, b) for c, slots in enumerate(of) for s, b in zip(slots.tolist(), bit.tolist())) for bit, of in looked]
    total, expected = sum(own, Counter()), Counter()
    for (bit, of), mine in zip(looked, own):
        for b, *slots in zip(bit.tolist(), *(s.tolist() for s in of)):
            zeros, ones = ([total[c, s, v] - mine[c, s, v] for c, s in enumerate(slots)] for v in (False, True))
            steps = [round(16 * float(np.log((n + 0.3) / (m + 0.3)))) for n, m in zip(ones, zeros)]
            sure = [(abs(s) > 8) + (abs(s) > 48) for s in steps[:2]]
            expected[np.ravel_multi_index((sure[0] * 3 + sure[1], *((s + 132) // 8 for s in steps)), (9, 33, 33, 33)), b] += 1
    [(cells, n, ones)] = seen
    got = {(c, b): m for c, a, o in zip(cells.tolist(), n.tolist(), ones.tolist()) for b, m in ((True, o), (False, a - o)) if m}
    assert got == expected


def test_decisions_spell_a_probability_distribution():
    """The chances of all possible next bytes add up to one."""
    code = text_model.BitCode.fit(np.arange(256))
    rng = np.random.default_rng(0)
    tables = rng.integers(-60, 60, (text_model.CONTEXTS, 2**text_model.SLOT_BITS), np.int8)
    weights, correction = np.full((text_model.GATES, text_model.CONTEXTS), 0.4), np.zeros((text_model.GATES, text_model.LEVELS))
    mixer = text_model.ContextMixer(code, tables, weights, correction)
    assert (10 ** mixer.log10([bytes([b]) for b in range(256)])).sum() == pytest.approx(1, abs=1e-3)


def test_secrets_match_plain_regular_expressions(spark, docs, no_docs):
    # Made-up credentials.
    texts = [
        'x password = "hunter2hunter" é api_key:abcdef123 secret: token: abcdefgh', "PassWord='short' tokEN=longenough",
        "AKIA" + "A1" * 9 + " AKIA12", "f" * 24 + " " + "e" * 23, "é" * 5 + "secret=" + "0a" * 16, "", None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[0])], "doc_id long, text string")
    found = secret_scan.find_secrets(rows).select("doc.*", "spans", secret_scan.masked(F.col("doc.text"), F.col("spans")).alias("clean"))
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for row in found.collect():
        text = row["text"] or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = [r.kind for r in secret_scan.BASE_RULES]
        assert [(s["start"], kinds.index(s["kind"]), s["end"]) for s in row["spans"]] == sorted(spans)
        assert not spans or "[SECRET]" in row["clean"] and all(text[a:b] not in row["clean"] for a, _, b in spans)
    assert secret_scan.find_secrets(no_docs).count() == 0
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []


def shared_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by sharing again and again what sources cannot take."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = left / (sum(weight[s] for s in order if s not in full) or 1)
        over = {s for s in order if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2.0 * sizes[s] if s in full else level * weight[s] for s in order}
        full |= over


def test_mix_meets_targets_and_reruns_agree(docs, no_docs, rows):
    columns = ["doc.doc_id", "doc.source", "mix.size", "source_size", "target", "copies", "part"]
    mixed = lambda: sorted(source_mix.mix_sources(docs).alias("mix").select(columns).collect(), key=repr)
    got, sizes, taken = mixed(), Counter(), Counter()
    for r in got:
        assert 0 <= r.part <= r.size and r.copies * r.size + r.part <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size + r.part
    assert len(got) == len(rows) and sum(sizes.values()) == sum(len((t or "").encode().split()) for _, t, *_ in rows)
    targets = shared_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    # Equal rows are taken to equal parts, so they may miss by half a word each.
    assert all(abs(taken[s] - targets[s]) <= 1.5 for s in sizes)
    assert got == mixed()
    assert source_mix.mix_sources(no_docs).count() == 0


def test_quality_votes_on_held_out_documents(spark, docs, no_docs):
    rng = random.Random(2)
    texts = [prose(rng, 80) if i % 2 else " ".join(w + "!!" for w in prose(rng, 60).upper().split()) for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, quality int")
    votes = quality.fit_quality(table, labels, F.col("doc_id") < 100)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(table, votes).collect()}
    assert all((scores[i] >= 0.3) == bool(i % 2) for i in range(100, 200))
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs, votes).collect())
    assert quality.score_quality(no_docs, votes).count() == 0
    nothing = quality.fit_quality(table, labels.limit(0), F.lit(True))
    assert {r["score"] for r in quality.score_quality(table, nothing).collect()} == {0.5}


@pytest.mark.parametrize("frequent", [1, 2000])
def test_repeated_passages_are_found(docs, no_docs, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    got = {(r["doc_id"], r["of"]) for r in passages.repeated_passages(docs).collect()}
    assert (43, 42) in got and not {a for a, _ in got} & set(range(40))
    assert passages.repeated_passages(no_docs).count() == 0


def changed(rng: random.Random, passage: str, at: int) -> str:
    """The passage with another word at one place."""
    words = passage.split()
    return " ".join([*words[:at], prose(rng, 1) + "x", *words[at + 1 :]])


def test_short_passages_with_a_changed_word_are_similar():
    rng = random.Random(8)
    for size in range(50, 91):
        for at in (0, 1, size // 2, size - 2):
            passage = prose(rng, size)
            texts = [f"{prose(rng, 60)} {p} {prose(rng, 40)}" for p in (passage, changed(rng, passage, at))]
            [(low, high, of_low, of_high, score)] = passages.common_parts(*(passages.shingles(t, 5) for t in texts), 46, 0.8)
            assert min(high - low, of_high - of_low) >= 46 and score >= 0.8
            assert size // 2 != at or (low, high, of_low, of_high) == (60, 56 + size, 60, 56 + size)


def test_similar_passages_share_a_signature_as_often_as_stated():
    rng, found, similar = random.Random(10), 0, 0
    pairs = passages.function_pairs(0.8, 0.99)
    for _ in range(500):
        passage = prose(rng, 50)
        both = [passages.shingles(p, 5) for p in (passage, changed(rng, passage, 25))]
        similar += len(np.intersect1d(*both)) / len(np.union1d(*both)) >= 0.8
        texts = [np.concatenate([passages.shingles(prose(rng, 40), 5), b, passages.shingles(prose(rng, 40), 5)]) for b in both]
        found += len(np.intersect1d(*(passages.signatures([t], 46, pairs)[:, 1] for t in texts))) > 0
    assert similar == 500 and found >= 0.985 * similar


def test_signatures_are_the_smallest_shingles_of_every_stretch():
    rng, least = random.Random(12), 8
    texts = [passages.shingles(prose(rng, n), 1) for n in (0, 7, 8, 60, 300)] + [passages.shingles("na " * 50, 1)]
    got = passages.signatures(texts, least, 1)
    for i, t in enumerate(texts):
        factors = [np.uint64(passages.xxhash.xxh3_64_intdigest(str(f)) | 1) for f in (0, 1)]
        one, other = ((m := t * f) ^ (m >> np.uint64(32)) for f in factors)
        smallest = {(one[at : at + least].min(), other[at : at + least].min()) for at in range(len(t) - least + 1)}
        rows = got[got[:, 0] == i]
        assert {(one[low:high].min(), other[low:high].min()) for *_, low, high in rows} == smallest
        assert len(set(rows[:, 1])) == len(smallest) and (one[rows[:, 2]] == [one[a:b].min() for *_, a, b in rows]).all()


def test_copies_are_found_behind_a_partly_similar_document(spark, monkeypatch):
    """All documents have one signature in common, but the first is similar to none of the others."""
    rng = random.Random(11)
    a, b, c = (prose(rng, 60) for _ in range(3))
    signatures = lambda texts, least, pairs: np.array([[i, 7, 10, 0, len(t)] for i, t in enumerate(texts)])
    monkeypatch.setattr(passages, "signatures", signatures)
    table = spark.createDataFrame([(0, a), (1, b), (2, b), (3, c), (4, c), (5, b)], "doc_id long, text string")
    got = {(r["doc_id"], r["of"]) for r in passages.repeated_passages(table).collect()}
    assert {(2, 1), (4, 3), (5, 1)} <= got <= {(2, 1), (4, 3), (5, 1), (5, 2)}


def test_many_copies_ask_for_few_ranges_of_the_first_document(spark):
    rows = spark.range(1, 3001).selectExpr(
        "id", "int(500 + id % 97) centre", "int(500 - id % 89) low", "int(620 + id % 83) high",
        "array(struct(0L as id, 300 as centre, 100 as low, 600 as high)) firsts",
    )
    ranges = passages.ranges_to_compare(rows, 46, 0.8)
    assert ranges.count() == 3000 and ranges.select("of", "of_low", "of_high").distinct().count() < 30


def test_passages_with_added_or_moved_words_are_similar():
    rng = random.Random(9)
    first, more, second = prose(rng, 42), prose(rng, 10), prose(rng, 42)
    a, b = (f"{prose(rng, 30)} {p} {prose(rng, 30)}" for p in (f"{first} {more} {second}", f"{first} {second}"))
    for x, y in ((a, b), (b, a)):
        [(*_, score)] = passages.common_parts(passages.shingles(x, 5), passages.shingles(y, 5), 46, 0.8)
        assert score == pytest.approx(76 / (90 + 80 - 76))
    parts = [prose(rng, 100) for _ in range(2)]
    [(*_, score)] = passages.common_parts(*(passages.shingles(" ".join(p), 5) for p in (parts, parts[::-1])), 46, 0.8)
    assert score == pytest.approx(192 / 200)


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(120, 8)).astype(np.float32)
    x[60:90] = x[5] + 0.05 * rng.normal(size=(30, 8))
    x[90:95] = x[6]
    rows = [(i, v.tolist(), i % 2 if i < 60 else 1) for i, v in enumerate(x)]
    odd = [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, [None] * 8, 1), (204, x[5].tolist(), None)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_nearest_vectors(embeddings):
    rows, table = embeddings
    got = vectors.nearest(table, F.col("vec_id") % 20 == 0, k=5, block=30).toPandas()
    ids, x = np.array([*range(120), 204]), np.array([*(r[1] for r in rows), rows[5][1]], float)
    for query in range(0, 120, 20):
        score = x @ x[query]
        expected = [ids[i] for i in np.lexsort([ids, -score]) if ids[i] != query][:5]
        assert got[got["query_id"] == query].sort_values("rank")["vec_id"].tolist() == expected
    assert vectors.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


@pytest.mark.parametrize("block", [16, 4096])
def test_near_vectors(embeddings, block):
    rows, table = embeddings
    x, label = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    root = simhash.roots(120, *np.nonzero(link))
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_vectors(table, block=block).collect()}
    assert {i: got[i] for i in range(120)} == {i: (int(link[i].sum()) - 1, int(root[i]), root[i] == i) for i in range(120)}
    assert all(got[i] == (0, i, True) for i in range(200, 205))
    assert vectors.near_vectors(table.limit(0)).count() == 0
