"""Text operators against brute force, on small rows made up here, with odd ones among them."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoseq.llm import decontamination, extraction, grading, packing, queries, rules, sharding, simhash, token_count, token_ids, url_rules
from chronoseq.llm.components import connected_components
from chronoseq.session import new_output_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a a a a a a", "don't  we'll\tI'd x'rx 's", "<|endoftext|> x<|endoftext|>", "日本語 ünï 🙂 \x85 \xa0a",
             "same text here", "same text here", "\0", "x" * 5000, "Word. " * 3000]


def texts(n=300, seed=1):
    rng = random.Random(seed)
    parts = ["'", "s", "t", "re", "'ll", "'v", " ", "  ", "\n", "\t", "1", "22", "!", "?!", "a", "Hello", "é", "日本", "#", "the", " of", "\r\n"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 7 else None if i == 7 else i, t, "extra", 1.0) for i, t in enumerate(ODD_TEXTS + texts(60))]
    return spark.createDataFrame(rows + [rows[9]], "doc_id long, text string, shard string, n_tokens double").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY)


def test_token_counts_equal_the_library(library):
    rows = ODD_TEXTS + texts(4000)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in rows]
    assert token_count.counts(rows, VOCABULARY).tolist() == want


def test_word_starts_do_not_depend_on_chunks():
    classes = np.random.default_rng(0).integers(0, 11, 5000).astype(np.uint8)
    classes[-1] = token_count.END
    state, starts = token_count.FRESH, set()
    for i, c in enumerate(classes):
        mark = token_count.MARK[state, c]
        starts |= {i} if mark & 1 else set()
        starts |= {i - 1} if mark & 2 else set()
        state = token_count.STEP[state, c]
    assert token_count.word_starts(classes).tolist() == sorted(starts)


def test_token_count_column(docs, nothing, library):
    got = docs.select("text", token_count.token_count(F.col("text"), VOCABULARY).alias("n")).collect()
    assert all(r.n == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in got)
    assert nothing.select(token_count.token_count(F.col("text"), VOCABULARY)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1001, dtype=np.uint64).astype("<u4")
    data = token_ids.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8) and (token_ids.unpack(data, bits, 1001) == ids).all()


def test_shard_files_give_random_access(tmp_path):
    import pyarrow.fs as fs

    parts = [np.arange(n, dtype="<u4") % 1000 for n in (0, 5, 3000, 1, 70)]
    store = fs.LocalFileSystem()
    with store.open_output_stream(str(tmp_path / "x")) as out:
        writer = token_ids.ShardWriter(out, 10, block_ids=64)
        for k, ids in enumerate(parts):
            writer.add(None if k == 3 else k - 2, ids.tobytes())
        writer.finish()
    whole = np.concatenate(parts)
    with store.open_input_file(str(tmp_path / "x")) as source:
        shard = token_ids.ShardReader(source)
        assert shard.lengths.tolist() == [0, 5, 3000, 1, 70] and shard.missing.tolist() == [False] * 3 + [True, False]
        for start, n in ((0, 3076), (63, 2), (64, 64), (3000, 76), (10, 0)):
            got = list(shard.read(start, n))
            assert (np.concatenate(got) if got else np.empty(0)).tolist() == whole[start:start + n].tolist()


def test_token_store_round_trip(docs, nothing, library):
    got = token_ids.token_store_digest(docs, VOCABULARY, 2).collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    want, start = [], 0
    for r in rows:
        ids = np.array(library.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert token_ids.token_store_digest(nothing, VOCABULARY, 2).count() == 0


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(inside))


def test_rule_measures_equal_brute_force():
    for text in [t or "" for t in ODD_TEXTS] + texts(2000):
        assert rules.measure(text) == brute_measures(text)


def test_rule_ledger_policies_and_ablation(spark, nothing):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, "few"), (3, "again and " * 60), (4, good.replace(" ", " # ")), (5, None), (5, None)]
    ledger = rules.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    kept = lambda v: {r.doc_id for r in ledger.where(rules.passes("ledger.failed", v)).collect()}
    assert kept(1) == {1, 4} and kept(2) == {1} and ledger.count() == 6
    effect = {r.rule: (r.n_failed, r.n_only_this) for r in rules.ablation(ledger).collect()}
    assert effect["few_words"] == (3, 3) and effect["symbols"] == (1, 1) and effect["repeated_words"] == (1, 1)
    assert effect["repeated_lines"] == (0, 0)
    assert rules.rule_ledger(nothing).count() == 0


def test_rule_that_alone_rejects_a_document(spark, tmp_path):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, "few"), (3, "again and " * 60), (4, good.replace(" ", " # ")), (5, None), (6, "few # words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    ledger = queries.document_rule_ledger(spark, str(tmp_path)).cache()
    assert {r.doc_id: r.only_rule for r in ledger.collect()} == {
        1: None, 2: "few_words", 3: "repeated_words", 4: "symbols", 5: "few_words", 6: None}
    counts = {r.only_rule: r["count"] for r in ledger.where("only_rule is not null").groupBy("only_rule").count().collect()}
    assert counts == {r.rule: r.n_only_this for r in rules.ablation(ledger, "failed").collect() if r.n_only_this}


def fits(rule, host, path):
    site, _, begin = rule.partition("/")
    return (host == site or host.endswith("." + site)) and path.startswith("/" + begin)


def test_url_verdicts_equal_plain_matching(spark):
    urls = [None, "", "x", "http://", "https://Example.COM/en/a?b#c", "http://www.example.com/en/", "http://example.com/de/en/",
            "http://com/", "http://a.com", "http://a.net/es/x", "http://a.org/x.com/en/", "http://net/fr/", "http://big-casino.org/a",
            "http://a.org/casino/", "ftp://u@b.example.com/en/x", "http://a.net?/es/", "http://a://b.com/", "http://é.com/ü", "http://x.net/fr/" + "y" * 3000,
            "http://best-casino.example.org", "http://best-casino.example.org?ref=1", "http://free-bets.org#a", "http://cheap-pills.org", "http://a.org?casino"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_rules.judge_urls(df).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        rule = max((r for r in url_rules.SITE_RULES if fits(r, host, path)), key=len, default=None)
        other = "block" if re.search("casino|free-bets|cheap-pills", host) else "allow"
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, url_rules.SITE_RULES.get(rule, other)), url


def test_automaton_over_many_words_equals_regular_expressions():
    rng = random.Random(3)
    patterns = ["".join(rng.choices(["a", "b", "/", "*", "**"], k=rng.randint(1, 9))) for _ in range(60)]
    rows = ["".join(rng.choices("ab/", k=rng.randint(0, 20))) for _ in range(500)]
    as_regex = [re.compile(re.sub(r"\*+", lambda m: "[^/]*" if len(m[0]) == 1 else ".*", re.sub(r"\*{2,}", "**", p)), re.S) for p in patterns]
    got = url_rules.UrlAutomaton([re.sub(r"\*{2,}", "**", p) for p in patterns]).match([r.encode() for r in rows])
    assert got.tolist() == [[bool(p.fullmatch(r)) for p in as_regex] for r in rows]


def test_shards_are_even_gapless_and_reproducible(docs, nothing):
    run = lambda df: sorted(map(tuple, sharding.shuffle_into_shards(df, 4, ["doc_id", "text"]).select("shard", "slot", "text").collect()), key=str)
    first = run(docs)
    assert first == run(docs.repartition(5))
    slots = {k: sorted(s for h, s, _ in first if h == k) for k in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(nothing, 4, ["doc_id"]).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 1000, 65537])
def test_permutation_reaches_every_place(rows):
    assert sorted(sharding.permute(np.arange(rows), rows, 5).tolist()) == list(range(rows))


def groups_of(nodes, linked):
    """Smallest member per node, by repeated relabelling."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_components_equal_relabelling(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1100)] + [(5, 5)]
    got = {r.node: r.group for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    want = groups_of({x for p in links for x in p}, links)
    assert {n: got.get(n, n) for n in want} == want
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def brute_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_brute_force():
    for text in [t or "" for t in ODD_TEXTS] + texts(100):
        assert simhash.fingerprint(text) == brute_fingerprint(text)


@pytest.mark.parametrize("block,small", [(8192, 32), (16, 4)])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, block, small):
    monkeypatch.setattr(simhash, "SMALL", small)
    rng = random.Random(6)
    prints = {0, 1, 3, 2 ** 64 - 1}
    for _ in range(60):  # families of fingerprints a few bits apart, some of them in chains
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            prints.add(x)
            for _ in range(rng.randint(1, 6)):
                x ^= 1 << rng.randrange(64)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    df = spark.createDataFrame([(signed(x),) for x in prints], "fp long")
    for agree in (2, 3):
        got = [(r.src % 2 ** 64, r.dst % 2 ** 64) for r in simhash.fingerprint_links(df, 4, agree=agree, block=block).collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in got)
        assert groups_of(prints, got) == groups_of(prints, near)


def test_near_copy_groups(docs, nothing):
    got = simhash.near_copy_groups(docs).collect()
    assert len(got) == docs.count()
    prints = {}
    for r in docs.collect():
        prints.setdefault(brute_fingerprint(r.text or ""), []).append(r.doc_id)
    group = groups_of(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4])
    least = {}
    for p, ids in prints.items():
        known = [i for i in ids if i is not None]
        known += [least[group[p]]] if least.get(group[p]) is not None else []
        least[group[p]] = min(known, default=None)
    assert {(r.fp % 2 ** 64, r.component_id) for r in got} == {(p, least[group[p]]) for p in prints}
    assert simhash.near_copy_groups(nothing).count() == 0


def test_packing_places_every_token_once(spark, nothing):
    rng = random.Random(8)
    lengths = [None, 0, 1, 4096, 4097, 20000, 512, 512] + [int(rng.lognormvariate(6, 1.2)) for _ in range(500)]
    df = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(lengths)], "doc_id long, n long, piece string")
    got = packing.pack_documents(df, F.col("n"), lot=200).toPandas()
    assert got.n_tokens.sum() == sum(n or 0 for n in lengths)
    held = got[got.sequence.notna()]
    for _, bin in held.sort_values("offset").groupby("sequence"):
        assert bin.offset.tolist() == [0, *bin.n_tokens.cumsum()[:-1]] and bin.capacity.nunique() == 1
        fitting = [c for c in packing.CAPACITIES if c >= bin.n_tokens.sum()]
        assert bin.capacity.iloc[0] == fitting[0]
    assert (got.n_tokens[got.sequence.isna()] == 0).all() and got.sequence.isna().sum() == 2
    assert held.n_tokens.sum() > 0.95 * held.drop_duplicates("sequence").capacity.sum()
    again = packing.pack_documents(df.repartition(7), F.col("n"), lot=200).toPandas()
    rows = lambda t: sorted(t.astype(str).itertuples(index=False, name=None))
    assert rows(again) == rows(got)
    assert packing.pack_documents(nothing, F.col("n_tokens")).count() == 0


def test_grades_on_held_out_texts(spark, nothing):
    rng = random.Random(9)
    plain = [f"w{i}" for i in range(300)]

    def row(i):
        grade = rng.choice([0, 1, 2, 2, 2])
        words = rng.choices(plain, k=rng.randint(20, 200))
        if grade == 0:  # a word made up for this test stands for abuse
            words[rng.randrange(len(words))] = "Zorgblat!"
        return i, " ".join(w + "###" * (grade == 1) for w in words), grade, "x"

    rows = [row(i) for i in range(1200)] + [(5000, None, 2, "x"), (5001, "", 2, "x"), (None, "w1", 0, "x"), (5002, "w1", None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, mark int, _grade string")
    labels = df.where("doc_id < 600 or doc_id >= 5000 or doc_id is null").select("doc_id", "mark")
    model = grading.fit_grades(df, labels, F.col("mark"))
    assert (np.diff(model.thresholds) > 0).all()
    got = df.where("doc_id between 600 and 4999").select("mark", grading.grade_text(F.col("text"), model).alias("g")).collect()
    right = [(r.g.best_grade_chance >= 0.5) == (r.mark == 2) for r in got]
    assert np.mean(right) > 0.97
    order = [np.mean([r.g.expected_grade for r in got if r.mark == k]) for k in range(3)]
    assert order == sorted(order)
    empty = grading.fit_grades(nothing, labels.where("false"), F.col("mark"))
    assert df.select(grading.grade_text(F.col("text"), empty).alias("g")).where("g.best_grade_chance < 0.5").count() == 0


def test_retrieval_equals_scoring_every_entry():
    rng = random.Random(10)
    vocabulary = [(f"t{i}",) for i in range(40)]
    entries = [Counter(rng.choices(vocabulary, k=rng.randint(1, 12))) for _ in range(700)]
    frequency = Counter(t for e in entries for t in e)
    index = decontamination.BlockMaxIndex(entries, frequency, len(entries), 6.0)
    for threshold in (0.2, 0.6, 0.95):
        for _ in range(40):
            terms = set(rng.sample(sorted(index.most), rng.randint(0, 14)))
            want = {}
            for t in terms:
                for k, x in zip(*index.postings[t]):
                    want[k] = want.get(k, 0) + x
            want = {k: round(x, 9) for k, x in want.items() if x >= threshold - 1e-9}
            assert {k: round(x, 9) for k, x in index.search(terms, threshold)} == want


def test_question_and_answer():
    split = decontamination.question_and_answer
    assert split("Who? Me. Not you.") == ("Who?", " Me. Not you.")
    assert split("One. Two!\nThree.") == ("One. Two!\n", "Three.")
    assert split("One two.") == ("One two.", "One two.") and split("") == ("", "") and split("?!") == ("?!", "?!")
    assert split("a" * 300_000)[0] == "a" * 300_000


def test_benchmark_items_are_found(spark, nothing):
    rng = random.Random(11)
    words = [f"v{i}" for i in range(2000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, f"{text(n)}. {text(m)}.", "x") for i, (n, m) in enumerate([(12, 6), (40, 9), (150, 30), (9, 2)] * 5)]
    rows = [(i, f"{text(rng.randint(0, 300))} {items[i][1].upper()} {text(90)}", 0) for i in range(20)]
    rows += [(100 + i, f"{text(80)} {items[i][1].split('. ')[0]} {text(80)}", 0) for i in range(20)]  # only the question
    rows += [(200 + i, text(200), 0) for i in range(20)] + [(300, None, 0), (301, "", 0), (0, rows[0][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    bench = spark.createDataFrame(items + [(90, None, "x"), (91, "", "x"), (92, "one", "x")], "item_id long, text string, hit string")
    want = sorted([(i, i) for i in range(20)] + [(0, 0)])
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()) == want
    assert len(list(decontamination.item_searches(F.col("text"), bench, index_chars=3000))) > 2
    split = decontamination.contaminated(docs, bench, index_chars=3000)
    assert sorted((r.doc_id, r.item_id) for r in split.collect()) == want
    for size in (3000, 10**6):
        clean = decontamination.without_items(docs, bench, index_chars=size)
        assert clean.columns == docs.columns
        assert sorted(r.doc_id for r in clean.collect()) == [*range(100, 120), *range(200, 220), 300, 301]
    assert decontamination.contaminated(docs, bench.where("false")).count() == 0
    assert decontamination.contaminated(nothing, bench).count() == 0


def test_article_text():
    page = ("<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><header>Site</header>"
            "<nav><ul><li><a>Home</a></ul></nav><div class='ad'>Buy</div><!-- <article>no</article> --><article><header><h1>Title</h1></header>"
            "<p>a&amp;b <b>c</b>d<br>e\n f&nbsp;g<p>last<div id=comments>me too</div><form>mail</form></article><aside>x</aside><footer>f</footer>")
    assert extraction.page_text(page)[0] == "Title a&b cd e f g last"
    assert extraction.page_text("") == (None, "")
    assert extraction.page_text("<main><p>x</main> y") == ("x", "y")
    assert extraction.page_text("plain < text > \"")[1] == 'plain < text > "'


@pytest.mark.parametrize("page, text", [
    ("<article><p class=notice>n<p>a</p><p>b</p></article>", "a b"),
    ("<article><p class=notice>n<b>n</b><h2>a</h2><p>b</article>", "a b"),
    ("<article><ul><li class=share>s<ul><li>s</ul>s<li>a<li>b</ul><p>c</article>", "a b c"),
    ("<article><ul><li class=share>s</ul><p>a</p></article>", "a"),
    ("<article><dl><dt class=ad>s<dd>a</dl><table><tr><td class=ad>s<td>b<tr><td class=ad>s<tr><td>c</table>d</article>", "a b c d"),
    ("<article><section><div class=ad>s<p>s</section><p>a</p><div>b</div></article>", "a b"),
    ("<article><p>a <span class=share>s<i>s</span>b</i> c <span class=share>s</p><p>d</article>", "a b c d"),
    ("<article><div class=ad>s<div>s</div>s<p>s</p></div>a</article>", "a"),
])
def test_dropped_elements_without_an_end_tag(page, text):
    assert extraction.page_text(page)[0] == text


@pytest.mark.parametrize("page, text", [
    ("<div class='has-sidebar'><article>a</article><div class=sidebar>s</div></div>", "a"),
    ("<article class='post has-comments'>a<div id=comments><article class=comment>c</article></div></article>", "a"),
    ("<body><form action=/><nav>n</nav><article>a<form>f</form></article></form>", "a"),
    ("<main id=share>a</main>", "a"),
    ("<body hidden role=dialog class=ad><article>a</article></body>", "a"),
    ("<main><h1>t</h1><div class=page-sidebar-left><article>a</article></div></main>", "t a"),
    ("<div class=social><div class=login-frame><article>a</article><div class=share-bar>s</div></div></div>", "a"),
    ("<main>a<div id=comments><article>c</article></div></main>", "a"),
    ("<article>a</article><div class=related-posts><article>r</article></div><aside><article>r</article></aside>", "a"),
])
def test_elements_around_the_article_are_kept(page, text):
    assert extraction.page_text(page)[0] == text


def test_page_in_a_form_without_an_article():
    assert extraction.page_text("<html class=no-cookies><form><nav>n</nav><p>a<p>b</form><footer>f</footer>") == (None, "a b")


def test_repeated_text_of_a_host_is_removed(spark):
    rng = random.Random(12)
    notice = "we use small files to make this site work for you"
    own = [" ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(30)) for _ in range(6)]
    page = lambda i: f"<body><div>{notice}</div><p>{own[i]}</p></body>"
    rows = [(i, "http://a.org/%d" % i, page(i), "x") for i in range(4)] + [(4, "http://b.org/", page(4), "x")]
    rows += [(5, None, None, "x"), (None, "http://a.org/", "", "x"), (7, "http://a.org/7", f"<article>{notice} {own[5]}</article>", "x")]
    got = extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    found = {r.page_id: (r.text, r.n_chars) for r in got.collect()}
    text = {**{i: own[i] for i in range(4)}, 4: f"{notice} {own[4]}", 5: "", None: "", 7: f"{notice} {own[5]}"}
    assert found == {k: (v, len(v)) for k, v in text.items()}
    assert extraction.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_and_common_phrases_of_a_host_stay(spark):
    rng = random.Random(13)
    notice, phrase = "we use small files to make this site work for you", "at the end of the day it was all the same to them"
    own = [" ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(20)) for _ in range(40)]
    own[:3] = [f"{text} {phrase}" for text in own[:3]]
    rows = [(i, f"http://a.org/{i}", f"<div>{notice}</div><p>{text}</p>") for i, text in enumerate(own)]
    rows += [(100 + i, f"https://a.org/5?from={i}", rows[5][2]) for i in range(6)]
    rows += [(200 + i, f"http://b.org/{i}", f"<p>{own[7]}</p>") for i in range(4)]
    got = extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    want = {**dict(enumerate(own)), **{100 + i: own[5] for i in range(6)}, **{200 + i: own[7] for i in range(4)}}
    assert {r.page_id: r.text for r in got.collect()} == want


def test_repeated_text_is_searched_on_pages_with_an_article_too(spark):
    """Made-up pages: a host marks its notice as a footer on most of them, and on one without an article it is plain text."""
    rng = random.Random(14)
    notice = "we use small files to make this site work for you"
    own = [" ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(20)) for _ in range(7)]
    rows = [(i, f"http://a.org/{i}", f"<article>{own[i]}</article><footer>{notice}</footer>") for i in range(5)]
    rows += [(5, "http://a.org/5", f"<p>{own[5]}</p><div>{notice}</div>"), (6, "http://b.org/6", f"<article>{own[6]}</article><footer>{notice}</footer>")]
    got = extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: (r.text, r.n_repeated) for r in got.collect()} == {i: (text, 11 if i < 6 else 0) for i, text in enumerate(own)}


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(15)
    passages = [[f"p{i}w{j}" for j in range(rng.randrange(3, 9))] for i in range(6)]
    texts = [[w for _ in range(5) for w in (*rng.choice(passages), *[f"u{rng.randrange(10 ** 6)}"] * rng.randrange(2))] for _ in range(25)]
    rows = [(i, f"http://h{i % 2}.org/", " ".join(t)) for i, t in enumerate(texts)]
    want = {}
    for i, text in enumerate(texts):
        host = {tuple(t) for t in texts[i % 2::2]}
        inside = lambda run, t: any(list(t[k:k + 4]) == run for k in range(len(t)))
        cut = {k + j for k in range(len(text) - 3) for j in range(4)
               if (n := sum(inside(text[k:k + 4], t) for t in host)) >= 3 and n >= 0.1 * len(host)}
        want[i] = " ".join(w for k, w in enumerate(text) if k not in cut)
    got = extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), words=4)
    assert {r.page_id: r.text for r in got.collect()} == want
    assert 0 < sum(map(len, want.values())) < sum(len(r[2]) for r in rows)
