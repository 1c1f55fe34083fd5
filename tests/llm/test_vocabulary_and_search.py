"""Vector search, spelling variants, source divergence and long secrets against plain Python versions."""

import base64
import collections
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.llm import secret_scan, source_divergence, spelling_variants, topk_search

VECTORS = "vec_id long, embedding array<float>, score string, rank string"


def nearest(rows, k):
    """(query, rank, vec_id, score) for queries with an even id, by looking at every pair."""
    usable = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    queries = {}
    for i, v in usable:
        if i is not None and i % 2 == 0:
            queries[i] = min(v, queries.get(i, v))
    found = set()
    for i, v in queries.items():
        scores = [(-sum(a * b for a, b in zip(v, w)), 1 << 63 if j is None else j, j) for j, w in usable if j != i and len(w) == len(v)]
        found |= {(i, n + 1, j, -s) for n, (s, _, j) in enumerate(sorted(scores, key=lambda x: x[:2])[:k])}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_nearest_vectors_match_all_pairs(spark, monkeypatch, scale):
    """Made-up vectors with a large group of equal ones, nulls, other lengths and repeated ids, in several waves."""
    rng = np.random.default_rng(3)
    vectors = [(rng.normal(size=6) * scale).astype(np.float32).tolist() for _ in range(60)] + [[scale, 0.5, 0.0, 0.0, 0.0, 0.0]] * 40
    rows = [(i, v, "x", "y") for i, v in enumerate(vectors)]
    rows += [(200, None, "x", "y"), (202, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x", "y"), (204, [float("nan")] * 6, "x", "y"), (206, [float("inf")] * 6, "x", "y")]
    rows += [(208, [1.0, 2.0], "x", "y"), (209, [2.0, 2.0], "x", "y"), (210, [], "x", "y"), (None, vectors[1], "x", "y"), (4, vectors[9], "x", "y")]
    monkeypatch.setattr(topk_search, "WAVE", 16)
    found = topk_search.nearest_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id") % 2 == 0, k=4)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == nearest(rows, 4)


def test_nearest_vectors_of_no_rows(spark):
    assert topk_search.nearest_vectors(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_forms_match_all_pairs(spark):
    """Made-up words with chains of misspellings, letters beyond ASCII, one very long word, and odd rows."""
    rng = random.Random(4)
    counts = collections.Counter({"riverside": 2000, "riversid": 150, "riverzid": 9, "rivrzid": 2, "château": 50, "châteaux": 5, "chateau": 5, "x" * 5000: 30, "x" * 4999: 3})
    for word in list(counts) * 3:
        at = rng.randrange(len(word))
        counts[word[:at] + rng.choice("aeiouxyzé") + word[at + rng.randrange(2) :]] += rng.randrange(1, 4)
    texts = [" ".join([w.upper() if n % 2 and w.isascii() else w] * n) for w, n in counts.items()]
    rows = [(i, t + ". Odd-word's end", "a", "b") for i, t in enumerate(texts)] + [(None, "Nobody's nonsense", "a", "b"), (900, None, "a", "b"), (901, "", "a", "b"), (3, texts[3], "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string, word string").repartition(3)

    n = collections.Counter()
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            n[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    found = [tuple(r) for r in spelling_variants.spelling_forms(spelling_variants.count_words(docs)).collect()]
    assert len(found) == len(want) and set(found) == want
    assert any(form[w] and form[form[w]] for w in n)
    assert spelling_variants.spelling_forms(spelling_variants.count_words(docs.limit(0))).count() == 0


def test_source_divergence_matches_term_by_term(spark, monkeypatch):
    """Made-up documents of three languages, one without common terms, with null sources and repeated rows."""
    rng = random.Random(5)
    terms = "river stone Straße cloud été paper window garden".split()
    rows = [(i, " ".join(rng.choices(terms, weights=range(1, 9), k=rng.randrange(30))) + " 12,x", rng.choice(["en", "fr"]), rng.choice(["a", "b", "é", None]), "z") for i in range(80)]
    rows += [(90, None, "en", "silent", "z"), (91, "lonely", "xx", "a", "z"), (92, "", "xx", "b", "z"), (93, "no lang", None, "a", "z"), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string").repartition(3)
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 8)

    groups, holders = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, _ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    want = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, k in holders[lang].items() if k >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        sources = {s: c for (x, s), c in groups.items() if x == lang}
        whole, own = shares(sum(sources.values(), collections.Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s]
            more = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(more)[:3])):
                want |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(ranked)}
    found = [tuple(r) for r in source_divergence.source_divergence(docs, top_terms=3).collect()]
    assert len(found) == len(want) and set(found) == want
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_beyond_a_long_are_exact(spark):
    counts = [(9_223_372_035, 5 * 10**10, 7), (9_223_372_036, 5 * 10**10, 7), (4 * 10**12, 10**13, 3), (0, 0, 1)]
    made = spark.createDataFrame(counts, "n long, total long, terms long")
    found = made.select(source_divergence._share(F.col("n"), F.col("total"), F.col("terms"))).collect()
    assert [r[0] for r in found] == [source_divergence.share(*x) for x in counts]


def entropy(text, window=24):
    """The highest entropy of a window of ``text``, counted anew for each."""
    best = 0.0
    for i in range(max(1, len(text) - window + 1)):
        counts = np.array(list(collections.Counter(text[i : i + window]).values()))
        best = max(best, float(-(counts / counts.sum() * np.log2(counts / counts.sum())).sum()))
    return best


def test_window_entropy_matches_recounting(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcXYZ019+/_-"[:k], k=n)) for k in (1, 3, 13) for n in (1, 5, 23, 24, 25, 90)]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(secret_scan.window_entropy(F.col("t"))).collect()
    assert np.allclose([r[0] for r in found], [entropy(t) for t in texts], atol=1e-9)


def test_long_strings_and_lists_of_checksums(spark):
    """Random bytes made up for the test: one string of a million characters, and 20,000 checksums in one text."""
    rng = random.Random(7)
    image, sums = base64.b64encode(rng.randbytes(750_000)).decode(), [rng.randbytes(32).hex() for _ in range(20_000)]
    docs = spark.createDataFrame([(1, f"é data {image}."), (2, "é " + " ".join(sums))], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.find_secrets(docs).collect()}
    kinds = secret_scan.KINDS.index
    assert found[1] == [(kinds("random_text"), 7, 7 + len(image))]
    assert found[2] == [(kinds("hex"), 2 + 65 * i, 66 + 65 * i) for i in range(20_000)]
