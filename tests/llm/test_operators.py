"""Corpus operators against plain Python versions, on small made-up documents with odd rows."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazecast.llm import bestfit_packing, embedding_dedup, imatch, line_dedup, ngram_lm, quality_classifier
from hazecast.llm import secret_scan, simhash_dedup, source_mix, token_index

SHARED = "This passage is made up and stands in many documents."
WORDS = "river stone cloud paper window garden bridge candle forest mirror ÉTÉ straße".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slice string, secrets string"


def made_up_rows():
    """Documents with near copies, repeated rows, a shared line, nulls, blanks, a long text and a made-up key."""
    rng = np.random.default_rng(5)
    text = lambda n: " ".join(rng.choice(WORDS, n))
    texts = [text(int(n)) for n in rng.integers(1, 120, 60)]
    texts += [texts[3], texts[3].upper(), None, "", " \t\n ", "x", text(20_000), "a\x0bb\x85c\xa0d 1,2..3 <|endoftext|>"]
    texts += [f"{text(9)}\n  {SHARED.upper() if i % 2 else SHARED}\t\n{text(5)}" for i in range(5)]
    texts += ['api_key = "Zx81kQ0pLm42Tz" and AKIA' + "Q7" * 9, "commit 0123456789abcdef01234567 or q9X-Zt7_bLk3Vw8Rj2Mn5PcY"]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[10], (None, "no id " + text(8), None, None, 0, None, None), (500_000, text(30), "en", "s1", 0, "x", "y")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
    yield made
    made.unpersist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    def fingerprint(text):
        w = words(text)
        grams = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(r[0], fingerprint(r[1])) for r in rows]
    component = [i for i, _ in prints]
    for _ in rows:
        for a, (_, x) in enumerate(prints):
            near = [component[b] for b, (_, y) in enumerate(prints) if (x ^ y).bit_count() <= 2 and component[b] is not None]
            component[a] = min(near, default=None)
    want = collections.Counter((i, f"{x:016x}", c) for (i, x), c in zip(prints, component, strict=True))
    assert collections.Counter(map(tuple, simhash_dedup.near_duplicates(docs).collect())) == want
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *component}
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_crowded_trie_nodes_give_the_same_links(spark):
    rng = np.random.default_rng(1)
    values = {0x1234567 ^ sum(1 << int(b) for b in set(rng.integers(0, 62, rng.integers(0, 7)))) for _ in range(600)}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {v: v for v in values}
    find = lambda v: v if roots[v] == v else find(roots[v])
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                roots[high] = low
    for crowded in (40, 10_000):
        links = simhash_dedup.near_links(df, 2, crowded=crowded)
        found = {r["node"]: r["component"] for r in simhash_dedup.connected_components(links).collect()}
        assert found == {v: find(v) for v in values if find(v) != v}


def test_repeated_lines_stay_in_one_document(docs, rows, empty):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)] |= {doc_id} - {None}
    want = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        lost = lambda x, d=doc_id: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and d is not None and d != max(holders[key(x)])
        kept = [x for x in lines if not lost(x)]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    for bits in (1 << 12, 1 << 22):  # a crowded filter only suspects more lines
        found = line_dedup.drop_repeated_lines(docs, filter_bits=bits)
        got = [(r["doc_id"], r["text"], *r["lines"]) for r in found.collect()]
        assert sorted(map(str, got)) == sorted(map(str, want))
    assert sum(w[3] for w in want) == 4
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_mix_meets_targets(docs, rows, empty):
    mix = source_mix.mix_sources(docs).collect()
    assert sorted(map(str, mix)) == sorted(map(str, source_mix.mix_sources(docs).collect()))
    assert len(mix) == len(rows) and sum(r["size"] for r in mix) == sum(len(words(r[1])) for r in rows)
    # Plainly: all packets of all copies by finish time, until the budget is used up.
    packets, budget, served = [], sum(r["size"] for r in mix), collections.Counter()
    for i, r in enumerate(mix):
        start = round(r["finish"] * r["target"]) - r["size"] if r["size"] else 0
        for copy in range(3):
            for at in range(0, r["size"], source_mix.PACKET):
                n = min(source_mix.PACKET, r["size"] - at)
                packets.append(((start + copy * r["source_size"] + at + n) / r["target"], i, n))
    for _, i, n in sorted(packets):
        served[i] += min(n, budget)
        budget -= min(n, budget)
    assert [r["taken"] for r in mix] == [served[i] for i in range(len(mix))]
    sources = collections.defaultdict(int)
    for r in mix:
        sources[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 2 * source_mix.PACKET for (_, target), n in sources.items())
    repeated = source_mix.repeat_documents(docs, source_mix.mix_sources(docs))
    assert repeated.columns == docs.columns and repeated.count() > 0
    assert source_mix.mix_sources(empty).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 5), (None, 1000), ("d", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 300, "b": 30, "c": 15, "d": 0, None: 770})


def test_bins_hold_no_conflicts_and_all_tokens(docs, rows, empty):
    packed = bestfit_packing.pack_documents(docs, capacity=256, source_layers=2).collect()
    assert sum(r["length"] for r in packed) == sum(len(words(r[1])) + 1 for r in rows)
    bins = collections.defaultdict(list)
    for r in packed:
        bins[r["bin_id"]].append(r)
    cluster = {r[0]: " ".join(words(r[1])) for r in rows}
    for inside in bins.values():
        inside.sort(key=lambda r: r["bin_offset"])
        assert [r["bin_offset"] for r in inside] == list(np.cumsum([0] + [r["length"] for r in inside[:-1]]))
        assert sum(r["length"] for r in inside) == inside[0]["bin_tokens"] <= 256
        assert max(collections.Counter(cluster[r["doc_id"]] for r in inside).values()) == 1
        assert max(collections.Counter(r["source"] for r in inside).values()) <= 2
    assert bestfit_packing.pack_documents(empty).count() == 0


def test_quality_on_held_out_documents(spark, empty):
    """Made-up good, shouting and rude texts of many sites; half of the labels are used."""
    rng = np.random.default_rng(2)
    data, labels = [], []
    for i in range(400):
        good, rude = i % 3 > 0, i % 5 == 0
        text = " ".join(w if good else w.upper() + "!!" for w in rng.choice(WORDS, 40))
        text = f"{text[:80]} Nincompoop, {text[80:]}" if rude else text
        data.append((i, text, "en", f"site{i % 30}", 0, "x", "y"))
        labels.append((i, int(good), int(rude)))
    data += [(900, None, None, None, 0, None, None), (None, "", None, None, 0, None, None)]
    docs = spark.createDataFrame(data, SCHEMA).withColumn("quality", F.lit("taken"))
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = quality_classifier.judge_documents(docs, labels.filter("doc_id < 200"))
    assert found.columns == [*docs.columns, "quality_"] and found.count() == len(data)
    rest = found.filter("doc_id >= 200 AND doc_id < 400").collect()
    assert np.mean([(r["quality_"]["score"] >= 0.5) == (r["doc_id"] % 3 > 0 and r["doc_id"] % 5 > 0) for r in rest]) > 0.97
    assert quality_classifier.keep_good_documents(docs, labels.limit(0)).count() == len(data)
    assert quality_classifier.judge_documents(empty, labels).count() == 0


def test_telling_words_are_those_used_unequally(spark):
    texts = [(f"Common words, {'BAD-word' if i % 4 == 0 else 'fine'} rare{i}", int(i % 4 > 0)) for i in range(80)]
    examples = spark.createDataFrame([*texts, (None, 1), ("", 0)], "text string, good int")
    assert set(quality_classifier.telling_words(examples)) == {b"bad", b"word", b"fine"}
    assert quality_classifier.telling_words(examples.filter("good = 1")) == []


def test_columns_with_the_names_of_results_stay(docs):
    taken = ["lines", "copy", "fingerprint", "fingerprint_kept", "hashes_terms", "secrets", "mixed_id", "quality"]
    crowded = docs.select("doc_id", "text", "source", "lang", *(F.lit(c).alias(c) for c in taken if c != "secrets"), "secrets")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    for result in (
        line_dedup.drop_repeated_lines(crowded, filter_bits=1 << 12),
        imatch.fingerprint_documents(crowded),
        source_mix.repeat_documents(crowded, source_mix.mix_sources(crowded)),
        quality_classifier.judge_documents(crowded, labels),
        simhash_dedup.keep_one_of_each(crowded),
    ):
        assert result.columns[: len(crowded.columns)] == crowded.columns
        assert {r[0] for r in result.select("copy").distinct().collect()} == {"copy"}


def test_token_files_give_back_what_the_tokenizer_gives(spark, docs, rows, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = lambda text: [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, token_index.END]
    token_index.write_tokens(docs, str(tmp_path / "tokens"), path)
    found = token_index.read_documents(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    want = sorted(((r[0] is not None, r[0] or 0, r[1] or "") for r in rows))
    assert [np.frombuffer(r["tokens"], "<u4").tolist() for r in found] == [encode(t) for _, _, t in want]
    assert [r["start"] for r in found] == list(np.cumsum([0] + [r["n_tokens"] for r in found[:-1]]))
    token = encode("river")[0]
    places = collections.Counter((r["doc_id"], r["at"]) for r in token_index.find_token(spark, str(tmp_path / "tokens"), token).collect())
    assert places == collections.Counter((i if known else None, at) for known, i, t in want for at, x in enumerate(encode(t)) if x == token)
    token_index.write_tokens(empty, str(tmp_path / "none"), path)
    assert token_index.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_special_tokens_in_capitals_are_plain_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["River <|EndOfText|> Stone", "a<|ENDOFTEXT|>B <|endoftext|> C<|endoftext|>D", "Plain"]
    ids, lengths = token_index.WordEncoder(path).encode(texts)
    want = [[*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, token_index.END] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == want


def test_wavelet_matrix_queries():
    ids = np.random.default_rng(0).integers(0, 60_000, 3000).astype(np.uint16)
    ids[::7] = 5
    matrix, plain = token_index.WaveletMatrix(3000, *token_index.WaveletMatrix.build(ids)), ids.tolist()
    assert matrix.decode().tolist() == plain
    assert all(matrix.access(i) == plain[i] and matrix.rank(5, i) == plain[:i].count(5) for i in range(0, 3000, 113))
    assert [matrix.select(5, k) for k in range(40)] == [i for i, x in enumerate(plain) if x == 5][:40]
    assert matrix.select(5, 3000) == -1


@pytest.mark.parametrize("share", [0.001, 0.05, 2.0])
def test_scores_match_plain_n_grams(docs, rows, empty, monkeypatch, share):
    """With all, some or no words common enough to be remembered in pairs."""
    monkeypatch.setattr(ngram_lm, "COMMON", share)
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    single, pairs, triples = collections.Counter(), collections.Counter(), collections.Counter()
    for doc_id, text, *_ in rows:
        if not held_out(doc_id):
            tokens = [*words(text), None]
            single.update(tokens)
            pairs.update(zip([None, *tokens], tokens, strict=False))
            triples.update(zip([None, *tokens], tokens, tokens[1:], strict=False))
    n, v, want = single.total(), len(single), []
    for doc_id, text, *_ in rows:
        tokens, base, score = [*words(text), None], 0.0, 0.0
        for i, token in enumerate(tokens):
            root = (single[token] + 0.5) / (n + 0.5 * (v + 1))
            base += math.log10(root)
            before = tokens[i - 1] if i else None
            chance = (pairs[before, token] + 20 * root) / (single[before] + 20)
            if i:
                earlier = tokens[i - 2] if i > 1 else None
                if min(single[earlier], single[before]) >= share * n:
                    chance = (triples[earlier, before, token] + 20 * chance) / (pairs[earlier, before] + 20)
            score += math.log10(chance)
        want.append((doc_id if doc_id is not None else -1, held_out(doc_id), len(tokens), sum(single[t] > 0 for t in tokens), n, base, score))
    found = ngram_lm.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1, smoothing=20.0).fillna(-1, ["doc_id"]).collect()
    for got, expected in zip(sorted(map(tuple, found)), sorted(want), strict=True):
        assert got == pytest.approx(expected)
    assert ngram_lm.score_texts(empty, F.lit(False)).count() == 0


def test_linked_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [(i, (centres[i % 40] + 0.05 * i / 40 * rng.normal(size=16)).tolist()) for i in range(400)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [1.0, None] * 8), (1003, [math.inf] * 16), (1004, [math.nan] * 16), (1005, []), (1006, [1.0, 2.0])]
    df = spark.createDataFrame([*vectors, vectors[0], *odd], "vec_id long, embedding array<float>")
    units = embedding_dedup.unit_rows(np.array([v for _, v in [*vectors, vectors[0]]], np.float32))
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    found = collections.defaultdict(list)
    for r in embedding_dedup.near_vectors(df).collect():
        found[r["vec_id"]].append(r)
    assert sum(r["n_links"] for i in range(400) for r in found[i]) >= 0.95 * links.sum()
    assert all(found[i][0]["n_links"] <= n for i, n in enumerate(links[:400])) and len(found[0]) == 2
    assert all(found[i][0]["n_links"] == 0 and found[i][0]["component_id"] == i and found[i][0]["kept"] for i, _ in odd)
    assert embedding_dedup.near_vectors(df.limit(0)).count() == 0


def test_links_inside_a_crowded_group_are_found(spark):
    """A third of 20,000 made-up vectors are near copies of each other."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(20_000, 64))
    vectors[::3] = rng.normal(size=64) + 0.3 * vectors[::3]
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(20_000), "embedding": vectors.tolist()}))
    units = embedding_dedup.unit_rows(vectors)
    links = np.concatenate([(some @ units.T >= 0.9).sum(axis=1) - 1 for some in np.array_split(units, 20)])
    found = np.array([r["n_links"] for r in embedding_dedup.near_vectors(df).orderBy("vec_id").collect()])
    assert links.sum() > 10_000_000 and (found <= links).all()
    assert found.sum() >= 0.99 * links.sum()


def test_secrets_match_patterns(docs, rows, empty):
    """All credentials here are made up."""
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = secret_scan.find_secrets(docs)
    assert found.columns == [*docs.columns, "secrets_"]
    kinds = collections.Counter()
    for r in found.collect():
        text = r["text"] or ""
        want = {(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6}
        want |= {(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20}
        want |= {(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24}
        assert {(s["start"], s["kind"], s["end"]) for s in r["secrets_"] if s["kind"] <= 2} == want
        kinds.update(secret_scan.KINDS[s["kind"]] for s in r["secrets_"])
    assert kinds == {"assign": 1, "access": 1, "hex": 1, "random_text": 1}
    assert secret_scan.find_secrets(empty).count() == 0


def test_random_strings_of_each_class_are_found(spark):
    """All strings here are drawn at random for the test; none is a real credential."""
    rng = np.random.default_rng(7)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    classes = {"base 32": upper + "234567", "lower": upper.lower() + digits, "both": upper + upper.lower() + digits}
    made = [(f"{c} {n}", f"see {''.join(rng.choice(list(x), n))} now") for c, x in classes.items() for n in (16, 24, 32) for _ in range(200)]
    found = secret_scan.find_secrets(spark.createDataFrame(made, "kind string, text string"))
    shares = {r["kind"]: r["share"] for r in found.groupBy("kind").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()}
    assert min(shares.values()) > 0.9 and min(s for k, s in shares.items() if "16" not in k) > 0.95, shares
    plain = "Chapter-12-Notes-and-Answers internationalisation18 2nd-edition-release-notes 3d-printing-guide-for-beginners 2021-03-04T10-20-30Z"
    assert secret_scan.find_secrets(spark.createDataFrame([(plain,)], "text string")).first()["secrets"] == []


def test_secrets_joined_to_a_pattern_are_found(spark):
    """Both keys are made up for the test."""
    key, secret = "AKIA" + "Q7Z2" * 4, "q9XbZt7cLk3Vw8Rj2Mn5PcYd4Fg6Hs1Ae0UiToKm"
    texts = [(f"é {key}/{secret} é",), (f"{secret}/{key} token=abcdef12 {secret}",)]
    found = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.find_secrets(spark.createDataFrame(texts, "text string")).collect()]
    assert found == [[(1, 2, 22), (4, 22, 63)], [(4, 0, 41), (1, 41, 61), (0, 62, 76), (4, 77, 117)]]


def test_fingerprints_of_edited_texts(docs, rows, empty):
    known = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    edits = collections.defaultdict(set)
    for this, after in zip(known, [*known[1:], known[0]], strict=True):
        text, half = this[1] or "", len(this[1] or "") // 2
        edits[this[0]].add(hashlib.sha256((text[: len(text) - half] + (after[1] or "")[:half]).encode()).hexdigest())
    found = [r for r in imatch.compare_with_edits(docs).collect() if r["doc_id"] is not None]
    assert len(found) == len(known) and all(r["edited_sha256"] in edits[r["doc_id"]] for r in found)
    assert all(0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1 for r in found)
    by_id = {r["doc_id"]: r["fingerprint"] for r in found}
    assert by_id[3] == by_id[60] == by_id[61] or by_id[3] == by_id[60]
    assert imatch.compare_with_edits(empty).count() == 0


def test_near_copies_of_frequent_or_rare_words_are_alike(spark):
    """Made-up texts: a fifth are near copies of one, two share words that no other has, the rest are unlike."""
    rng = np.random.default_rng(6)
    common = [f"common{i}" for i in range(100)]
    near = lambda words, i: " ".join([*words[: i % 90], f"changed{i}", *words[i % 90 + 1 :]])
    texts = [near(common, i) for i in range(200)] + [near([f"rare{i}" for i in range(100)], i) for i in range(2)]
    texts += [" ".join(f"word{w}" for w in rng.integers(0, 2000, 100)) for _ in range(798)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = imatch.compare_with_edits(docs).orderBy("doc_id").collect()
    copies = [*found[:199], found[200]]
    assert np.mean([r["near_next"] for r in copies]) > 0.8 and min(r["near_next"] for r in copies) > 0.3
    assert np.mean([r["near_edited"] for r in found[201:]]) > 0.2
    assert np.mean([r["near_next"] for r in found[201:]]) < 0.1 and found[199]["near_next"] < 0.1
