"""Each operator against a plain version of itself on made-up rows."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import languages, minhash, mixing, multi_index, packing, substrings, suffixes, toxicity, url_templates, vantage
from rillet.llm.components import connected_components
from rillet.llm.decontamination import without_spans
from rillet.llm.queries import URL_RULES, added_tokens, byte_pair_ranks, word_count
from rillet.llm.storage import settle


def smallest_reachable(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 80)] + [(90, 90)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = smallest_reachable([i for i in (*range(21), *range(50, 80))], links[:-1])
    assert {r.id: r.component_id for r in got.collect()} == want


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = [bytes(w).lower() for w in (text or "").encode().split()]
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = {r.doc_id: r for r in minhash.near_duplicates(docs, 85, 3).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (r.component_id == i) for i, r in got.items())
    assert len(links) > 20


def test_repeated_passages(docs, texts):
    words = {i: (t or "").split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(docs, 13).collect()}
    for i, own in words.items():
        gone = {k for j in range(len(own) - 12) if first[tuple(own[j : j + 13])] < i for k in range(j, j + 13)}
        assert got[i].passages.kept == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (got[i].passages.n_words, got[i].passages.n_removed) == (len(own), len(gone))
        assert got[i].text == texts[i] and got[i].component_id == "x"


def test_repeated_strings(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items() if i != 41}
    seen = Counter(t[p : p + 400] for t in data.values() for p in range(len(t) - 399))
    got = {r.doc_id: r for r in suffixes.remove_repeated_strings(docs, 400).collect()}
    for i, text in data.items():
        gone = bytearray(len(text))
        for p in range(len(text) - 399):
            if seen[text[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        assert bytes(got[i].kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert (got[i].n_removed, got[i].n_spans) == (sum(gone), len(bytes(gone).replace(b"\0", b" ").split()))
    assert got[41].n_removed == 300_000


def test_strings_at_a_common_footer_are_dealt_to_several_tasks(spark, monkeypatch):
    """Every text has the footer; some also share what stands before it."""
    rng = random.Random(6)

    def made_up(count):
        return "".join(rng.choices("abcdefgh ", k=count))

    footer, before = made_up(300), [made_up(300) for _ in range(150)]
    data = {i: (made_up(100) + before[max(i, 8)] + footer + made_up(150)).encode() for i in range(150)}
    largest, sorter = 40_000, suffixes._sorter

    def checked(length):
        sort = sorter(length)

        def bounded(group):
            sizes = group.groupby("anchor")["piece"].agg(lambda pieces: sum(map(len, pieces)))
            assert sizes.max() <= largest
            return sort(group)

        return bounded

    monkeypatch.setattr(suffixes, "_GROUP_BYTES", largest)
    monkeypatch.setattr(suffixes, "_sorter", checked)
    docs = spark.createDataFrame([(i, t.decode()) for i, t in data.items()], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeated_strings(docs, 400).collect()}
    seen = Counter(t[p : p + 400] for t in data.values() for p in range(len(t) - 399))
    for i, text in data.items():
        gone = {k for p in range(len(text) - 399) if seen[text[p : p + 400]] > 1 for k in range(p, p + 400)}
        assert got[i] == bytes(c for k, c in enumerate(text) if k not in gone)
        assert bool(gone) == (i <= 8)


def test_packing_restores_every_document(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test: the marker between documents, as web pages and code quote it.
    texts = texts | {60: "before <|endoftext|> after<|endoftext|><|endoftext|>", 61: "<|endoftext|>", 62: "<|endoftext"}
    marked = spark.createDataFrame([(i, texts[i]) for i in (60, 61, 62)], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(marked)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, byte_pair_ranks(), added_tokens(), length=256, open_windows=4).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
    lengths = [sum(n for _, n in parts) for parts in sequences.values()]
    assert max(lengths) <= 256 and sum(n < 256 for n in lengths) <= 1


def test_long_white_space_has_the_same_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks, added = byte_pair_ranks(), tuple(added_tokens().items())
    for text in (" " * 1_200_000, "a" + " " * 5000 + "b\n" + "\n" * 3000 + "\t" * 1500, "x" + "\n " * 2000 + "\u3000" * 1200 + "!<|endoftext|>" + " " * 1001):
        assert packing.encode(text, ranks, added) == tokenizer.encode(text, add_special_tokens=False).ids


def test_planted_passages_go_and_clean_texts_stay(spark):
    """Made-up passages of 60 words: the longer ones reach 400 bytes and go, the short ones stay."""
    rng = random.Random(3)

    def words(count, size):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=size)) for _ in range(count))

    long, short = words(60, 8), words(60, 4)
    assert len(long) > 400 > len(short)
    texts = [words(80, 6) + " " + (long, short, "")[i % 3] + " " + words(80, 6) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in suffixes.remove_repeated_strings(docs, 400).collect():
        if r.doc_id % 3:
            assert r.n_removed == 0 and bytes(r.kept).decode() == texts[r.doc_id]
        else:
            assert r.n_removed >= len(long) and long not in bytes(r.kept).decode()


def test_passages_are_cut_from_formatted_text(spark):
    shared = " ".join(f"w{i}" for i in range(60))
    texts = {1: f"head\n    {shared}\n\tend", 2: f"def f():\n    return 1\n\n{shared}\n\tnext  line", 3: f" {shared}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in substrings.remove_repeated_passages(docs, 50).withColumn("text", without_spans(F.col("text"), F.col("passages.spans"))).collect()}
    assert got == {1: texts[1], 2: "def f():\n    return 1\n\nnext  line", 3: " "}


def test_memory_for_seeds_does_not_grow_with_the_window():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64)
    for window in (13, 50, 200):
        tracemalloc.start()
        starts, _, places, keys = substrings._seeded(hashes, np.array([0, 50_000]), window, 5)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 12 * hashes.nbytes
        assert len(starts) == 50_000 - window + 1
        assert ((places >= starts) & (places + 5 <= starts + window)).all()
        seeds = substrings.grams(hashes, 5)
        assert all(keys[i] == seeds[i : i + window - 4].min() for i in range(0, len(starts), 997))


def test_passages_are_cut_once_when_rows_are_filtered_by_the_result(docs, capsys):
    import corpus_pipeline

    corpus_pipeline.drop_repeated_passages(docs.sparkSession, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_mixing_meets_the_targets(spark):
    rows = [(i, 1 + i * 37 % 90, [None if i % 4 == 0 else "abc"[i % 4 - 1]]) for i in range(3000)] + [(9999, 0, ["empty"])]
    sized = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    taken, sizes = Counter(), Counter()
    for r in mixing.mix_sources(sized).collect():
        assert 0 <= r.copies <= 3
        taken[r.sources[0]] += r.size * r.copies
        sizes[r.sources[0]] += r.size
    for source, target in mixing.source_targets(sizes, (5, 2, 1), 3).items():
        assert abs(taken[source] - target) <= 90


def test_flow_uses_overlaps_before_repeating():
    groups = {("a",): 10, ("a", "b"): 30, ("b",): 10}
    assert mixing.route_words(groups, {"a": 10, "b": 40}, 3) == {("a",): 10, ("a", "b"): 30, ("b",): 10}
    assert mixing.source_targets({"a": 100, None: 1, "b": 1}, (5, 2, 1), 3) == {"a": 96.0, "b": 3, None: 3}


def test_languages_of_mixed_and_odd_texts(spark):
    rng = np.random.default_rng(1)
    words = {"aa": ["aba", "bab", "abba", "baab"], "zz": ["zyx", "xyz", "yzzy", "zxyx"]}
    rows = [(i, " ".join(rng.choice(words[k], 60)), k) for i in range(40) for k in words]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = "aba bab abba baab " * 30 + "zyx xyz " * 20
    cases = spark.createDataFrame([(0, mixed), (1, None), (2, "12 ?!"), (3, ""), (4, "XYZ zyx")], "id int, text string")
    got = {r.id: r.s for r in cases.select("id", languages.language_shares(F.col("text"), model).alias("s")).collect()}
    assert [s.lang for s in got[0]] == ["aa", "zz"] and abs(got[0][0].share - 0.75) < 0.05
    assert got[1] == got[2] == got[3] == [] and got[4][0].lang == "zz"


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults stand for toxic language."""
    rng = np.random.default_rng(2)
    plain = ["word" + str(i) for i in range(400)]
    rows = []
    for i in range(1500):
        text = rng.choice(plain, 80).tolist()
        if i % 5 == 0:
            text[10:12], text[40] = ["you", "grumblefoot"], "snotwagon"
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 1000").select("doc_id", "label"))
    odd = spark.createDataFrame([(5001, None), (5002, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs.select("doc_id", "text").where("doc_id >= 1000").union(odd), model).collect()}
    assert all((s >= 0.3) == (i % 5 == 0) for i, s in scores.items() if i < 5000)
    assert 0 <= scores[5001] == scores[5002] < 0.3
    alone = toxicity.fit(docs.select("doc_id", "text"), docs.where("label = 0").select("doc_id", "label"))
    assert alone.share == 0 and alone.trees is None


def test_toxicity_from_few_toxic_labels(spark):
    """Made-up insults stand for toxic language."""
    rows = [(i, f"plain words number{i} " * 5 + ("you snotwagon" if i < 3 else "and more"), int(i < 3)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert min(scores[i] for i in range(3)) >= 0.3 > max(scores[i] for i in range(3, 200))


def test_url_rules_and_templates(spark):
    urls = {
        "http://A.com/x?q=1": ("a.com", "/x", "com/", "allow"),
        "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://sub.www.example.com/en/": ("sub.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://b.net/fr/7#top": ("b.net", "/fr/7", "net/fr/", "block"),
        "http://notnet/fr/7": ("notnet", "/fr/7", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = list(enumerate(urls)) + [(100 + i, f"http://b.net/{('fr', 'de')[i % 2]}/{i}") for i in range(40)] + [(200, "http://c.org/fr/5")]
    pages = spark.createDataFrame([(i, u, "h") for i, u in rows], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_templates.judge_urls(pages, URL_RULES).collect()}
    assert len(got) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert verdict in (None, got[i].verdict)
    assert got[200].rule is None and got[200].verdict == "block" and got[200].template == "/fr/*"


def test_deep_url_templates_have_verdicts_of_their_own(spark):
    deep = "/a/b/c/d/e/f"
    urls = [f"http://x.net{deep}/{kind}/{i}" for kind in ("fr", "de") for i in range(30)] + ["http://x.net" + "/s" * 3000]
    rules = [("block", "y.net/"), *((("block", "allow")[kind == "de"], f"x.net{deep}/{kind}/1") for kind in ("fr", "de"))]
    got = {r.path: r for r in url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()}
    assert got[f"{deep}/fr/7"].verdict == "block" and got[f"{deep}/de/7"].verdict == "allow"
    assert got[f"{deep}/fr/7"].template == f"{deep}/fr/*" and got["/s" * 3000].template == "/*" + "/s" * 2999


def test_branches_merge_unless_their_counts_differ(spark):
    """Of made-up siblings, b and c fit each other, d stands apart; e has no labels and stays alone."""
    paths = [("h", "/a/b", 100, 40, 15), ("h", "/a/c", 100, 40, 17), ("h", "/a/d", 100, 40, 40), ("h", "/a/e", 100, 0, 0)]
    frame = spark.createDataFrame(paths, "host string, shape string, pages long, known long, blocked long")
    got = {r.shape[-1]: r.purity for r in url_templates.template_purity(frame, 0.02, 4.0).collect()}
    assert got["d"] > 0.9 and got["b"] < 0.5 and got["c"] < 0.5


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 16))
    rows = base.tolist() + (base[:60] * 2 + 0.3 * rng.standard_normal((60, 16))).tolist() + base[:20].tolist()
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    return rows, spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")


def test_nearest_by_product_is_exact(vectors):
    rows, frame = vectors
    matrix = np.array(rows[:-5])
    found = defaultdict(list)
    for r in vantage.nearest_by_product(frame, F.col("vec_id") % 20 == 0, 7, shard=100).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 380, 20))
    for query, got in found.items():
        scores = (matrix * matrix[query]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(380), -scores)) if i != query][:7]
        assert [(n + 1, i) for n, i in enumerate(want)] == [x[:2] for x in sorted(got)]


def test_queries_skip_far_shards(spark):
    """Eight narrow groups of vectors, a shard for each, and some vectors of another length."""
    rng = np.random.default_rng(4)
    rows = np.repeat(10 * np.eye(8), 50, axis=0) + 0.1 * rng.standard_normal((400, 8))
    frame = spark.createDataFrame([*enumerate(rows.tolist()), (400, [99.0]), (420, [99.0] * 9)], "vec_id long, embedding array<double>")
    length = float(np.linalg.norm(rows, axis=1).max())
    centres = vantage.Centres(vantage.lengthened(rows[::50], length), length)
    queries = spark.createDataFrame([(i, rows[i].tobytes(), 90.0, i // 50) for i in range(0, 400, 20)], "vec_id long, vector binary, worst double, searched long")
    radii = {shard: 1.5 for shard in range(8)}
    assert vantage._choose(queries, centres, radii, 1.0).count() == 0
    assert vantage._choose(queries.withColumn("worst", F.lit(float("-inf"))), centres, radii, 1.0).count() == 20 * 7

    got = defaultdict(list)
    for r in vantage.nearest_by_product(frame, F.col("vec_id") % 20 == 0, 60, shard=40, block=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    scores = rows @ rows.T
    assert got == {q: [i for i in np.argsort(-scores[q]) if i != q][:60] for q in range(0, 400, 20)}


def test_near_duplicate_vectors(vectors):
    rows, frame = vectors
    unit = np.array(rows[:-5])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(len(rows)), np.argwhere(near).tolist())
    got = {r.vec_id: r for r in multi_index.near_duplicate_vectors(frame, 0.9, recall=1.0, cell=32).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert [got[i].n_links for i in range(380)] == near.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 for i in range(380, 385))


def test_no_more_cells_are_visited_than_exist():
    points = np.random.default_rng(9).standard_normal((3000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    for size in (1, 2, 5):
        grid = multi_index.Grid(points, size)
        visits = grid.cells_for(points, 0.5, 1.0)
        assert 1 <= visits <= size**2
        assert np.sort(grid.nearest_cells(points[:50], size**2), axis=1).tolist() == [list(range(size**2))] * 50


def test_links_count_for_both_vectors(spark):
    """Pairs of near vectors, some of which only one side's search finds."""
    rng = np.random.default_rng(7)
    base = rng.standard_normal((1500, 16))
    rows = np.concatenate((base, base + 0.4 * rng.standard_normal(base.shape))).tolist()
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    groups = defaultdict(list)
    for r in multi_index.near_duplicate_vectors(frame, 0.9, recall=0.5, cell=8).collect():
        groups[r.component_id].append(r.n_links)
    pairs = [counts for counts in groups.values() if len(counts) == 2]
    assert len(pairs) > 100 and all(counts == [1, 1] for counts in pairs)


def test_nearest_cells_come_in_order():
    """Some centres are equal, so some cells are equally near."""
    points = np.random.default_rng(3).standard_normal((400, 6))
    grid = multi_index.Grid(points, 7)
    grid.books[0][1] = grid.books[0][4]
    grid.books[1][2:4] = grid.books[1][5]
    first, second = grid._to_centres(points)
    sums = (first[:, :, None] + second[:, None, :]).reshape(len(points), -1)
    for count in (1, 10, 49):
        cells = grid.nearest_cells(points, count)
        assert all(len(set(row)) == count for row in cells.tolist())
        assert (np.take_along_axis(sums, cells, 1) == np.sort(sums, axis=1)[:, :count]).all()


def test_no_null_lists_are_handed_to_python(spark, monkeypatch):
    linked = multi_index._linked

    def checked():
        def without_nulls(group, threshold):
            assert group["cells"].notna().all()
            return linked(group, threshold)

        return without_nulls

    monkeypatch.setattr(multi_index, "_linked", checked())
    rows = np.random.default_rng(6).standard_normal((200, 8)).tolist()
    frame = spark.createDataFrame(list(enumerate([*rows, rows[0]])), "vec_id long, embedding array<double>")
    got = multi_index.near_duplicate_vectors(frame, 0.99, cell=16).where("n_links > 0").orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(0, 1, 0, True), (200, 1, 0, False)]


def test_visitors_of_a_full_cell_are_dealt_to_several_tasks(spark, monkeypatch):
    """A third of the vectors are noisy copies of one."""
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((1500, 16))
    rows[::3] = rows[0] + 0.2 * rng.standard_normal((500, 16))
    linked = multi_index._linked

    def checked():
        def bounded(group, threshold):
            assert len(group) <= 400
            return linked(group, threshold)

        return bounded

    monkeypatch.setattr(multi_index, "_linked", checked())
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in multi_index.near_duplicate_vectors(frame, 0.9, recall=1.0, cell=4).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(1500)] == near.sum(axis=1).tolist()
    assert all(got[i].component_id == 0 for i in np.flatnonzero(near[0]))


def test_empty_tables(spark, docs, vectors):
    none, no_vectors = docs.limit(0), vectors[1].limit(0)
    sized = none.select("doc_id", word_count(F.col("text")).alias("size"), F.array("source").alias("sources"))
    model = languages.fit(none)
    results = [
        minhash.near_duplicates(none),
        substrings.remove_repeated_passages(none),
        suffixes.remove_repeated_strings(none),
        packing.pack(none, byte_pair_ranks(), added_tokens()),
        mixing.mix_sources(sized),
        none.select(languages.language_shares(F.col("text"), model)),
        toxicity.toxicity_scores(none, toxicity.fit(none, none.select("doc_id", F.col("n_chars").alias("label")))),
        url_templates.judge_urls(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), URL_RULES),
        vantage.nearest_by_product(no_vectors, F.col("vec_id") % 20 == 0),
        multi_index.near_duplicate_vectors(no_vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_documents_in_three_languages_stay(spark):
    import corpus_pipeline

    rng = np.random.default_rng(9)
    words = {"aa": ["aba", "bab", "abba", "baab"], "mm": ["mno", "nom", "omno", "nnom"], "zz": ["zyx", "xyz", "yzzy", "zxyx"]}
    rows = [(i * 3 + n, " ".join(rng.choice(words[k], 60)), k) for i in range(40) for n, k in enumerate(words)]
    mixed = " ".join(w for k, n in zip(words, (160, 120, 120)) for w in rng.choice(words[k], n))
    docs = spark.createDataFrame([*rows, (900, mixed, None), (901, "12 ?!", None), (902, None, None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == {*range(120), 900}


def test_pipeline_on_odd_documents(spark, docs):
    import corpus_pipeline

    stages = corpus_pipeline.STAGES
    kept = docs.withColumns({"copies": F.lit("x"), "copy": F.lit(7), "passages": F.lit("p")})
    for _, stage in stages[:-1]:
        columns = kept.columns
        kept = settle(stage(spark, kept, ""), "stage")
        assert kept.columns == columns and kept.count() > 0
        assert kept.select("copies", "copy", "passages").distinct().collect() == [("x", 7, "p")]
    assert stages[-1][1](spark, kept, "").count() >= kept.count()
