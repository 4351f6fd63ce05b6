"""The language-model operators against brute force, round trips and planted cases, on small made-up rows."""

import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketscore.llm import queries
from marketscore.llm.clause_grammar import INSULT, NEGATION, OTHER, REPORT, TARGET, clause_weights
from marketscore.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates, normalised
from marketscore.llm.main_text import LABELLED_BLOCKS, extract_main_text, grow_tree, main_text
from marketscore.llm.near_duplicates import COUNTERS, _element_counts, drop_near_duplicates, near_duplicate_classes
from marketscore.llm.nearest_vectors import nearest_vectors
from marketscore.llm.repeated_passages import repeated_passages
from marketscore.llm.sequence_packing import best_fit_decreasing, fewest_bins, pack_sequences
from marketscore.llm.source_mix import _words, mix_sources, repeat_to_mix
from marketscore.llm.text_quality import score_quality
from marketscore.llm.toxicity import evidence_reader, learn_built_in, learn_stems, score_toxicity
from marketscore.llm.url_rules import judge_urls

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


def words(seed, count):
    """Made-up words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count)]


def documents(spark, texts, sources=None):
    """Rows with columns whose names clash with ones that the operators use."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], 0, "own", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def test_exact_duplicates_group_equal_texts(spark):
    df = documents(spark, ["Same Text", "same text", None, "", "ÀB", "àb", "other"])
    got = {r.doc_id: r for r in exact_duplicates(df, keep="largest").collect()}
    assert [got[i].keep_id for i in range(7)] == [1, 1, 3, 3, 4, 5, 6]
    assert [got[i].group_size for i in range(7)] == [2, 2, 2, 2, 1, 1, 1]
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 5, 6]
    assert exact_duplicates(df.limit(0)).count() == 0


def test_exact_duplicates_survive_colliding_hashes(spark):
    df = documents(spark, ["one", "two", "two", "three", "three", "six"])
    got = {r.doc_id: r.keep_id for r in exact_duplicates(df, hash_text=F.length).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 3, 4: 3, 5: 5}


def test_near_duplicates_match_brute_force(spark):
    texts = []
    for group in range(6):
        base = words(group, 120)
        texts.append(" ".join(base))
        for copy in range(4):
            edited = list(base)
            edited[10 + 20 * copy] = f"edit{copy}"
            texts.append(" ".join(edited))
    texts += [" ".join(words(50 + i, 80)) for i in range(5)] + [None, "", "one two", "One, two!", "x " * 3000]
    df = documents(spark, texts)

    def shingles(text):
        found, seen = set(), {}
        parts = (text or "").lower().replace(",", "").replace("!", "").split()
        for i in range(max(1, len(parts) - 4) if parts else 0):
            s = tuple(parts[i : i + 5])
            seen[s] = seen.get(s, 0) + 1
            found.add((s, seen[s]))
        return found

    sets = [shingles(t) for t in texts]
    cls = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if not union or len(sets[i] & sets[j]) >= 0.8 * union:
                old, new = max(cls[i], cls[j]), min(cls[i], cls[j])
                cls = [new if c == old else c for c in cls]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert [got[i] for i in range(len(texts))] == cls
    assert sorted(r.doc_id for r in drop_near_duplicates(df).collect()) == sorted(set(cls))


def test_near_duplicates_among_variants_of_a_template(spark):
    template, texts = words(1, 200), []
    for i in range(300):
        at = i * 7 % 170
        texts.append(" ".join(template[:at] + words(100 + i, 30) + template[at + 30 :]))
    texts += [" ".join(template[:at] + [f"edit{at}"] + template[at + 1 :]) for at in (50, 150)]
    got = near_duplicate_classes(documents(spark, texts), hubs=1).where("doc_id >= 300").collect()
    assert {r.class_id for r in got} == {300}


def test_element_counts_reach_the_driver_without_a_python_object_each(spark):
    elements = [np.arange(n, dtype="<u4").tobytes() for n in (COUNTERS, 3)]
    texts = spark.createDataFrame([(bytearray(e),) for e in elements], "elements binary")
    tracemalloc.start()
    try:
        counts = _element_counts(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts[:4].tolist() == [2, 2, 2, 1] and counts.sum() == COUNTERS + 3
    assert peak < 64e6


def test_repeated_passages_are_found_whole(spark):
    shared, texts = words(1, 60), []
    for i in range(4):
        texts.append(" ".join(words(10 + i, 30 + 11 * i) + (shared if i < 3 else shared[:40]) + words(20 + i, 25)))
    texts += [None, "", "short", " ".join(words(99, 300))]
    got = {(r.doc_id, r.first_word, r.words) for r in repeated_passages(documents(spark, texts)).collect()}
    assert got == {(0, 30, 60), (1, 41, 60), (2, 52, 60)}


def test_mix_meets_every_target(spark):
    texts = [" ".join(words(i, 1 + i * 7 % 90)) for i in range(300)] + [None, ""]
    sources = [["a", "b", "c", None][i % 4] if i % 3 else "a" for i in range(302)]
    rows = mix_sources(documents(spark, texts, sources)).collect()
    assert len(rows) == 302
    total, by = sum(r.size for r in rows), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r.size
        by.setdefault(r.source, []).append(r)
    level_free = {"a": 5, "b": 2, "c": 1, None: 5}
    targets = {s: 0.0 for s in by}
    left, open_ = 1.5 * total, set(by)
    while left > 1e-6 and open_:  # share by weight again and again
        weight = sum(level_free[s] for s in open_)
        for s in list(open_):
            targets[s] += left * level_free[s] / weight
        left = 0.0
        for s in list(open_):
            most = 2 * by[s][0].source_size
            if targets[s] >= most:
                left += targets[s] - most
                targets[s] = most
                open_.discard(s)
    for s, group in by.items():
        assert group[0].target == pytest.approx(targets[s])
        assert abs(sum(r.taken for r in group) - targets[s]) <= 1
    mixed = repeat_to_mix(documents(spark, texts, sources))
    assert mixed.columns == DOCUMENT.replace(" long", "").replace(" string", "").split(", ")


def test_mix_takes_a_source_whole_when_its_target_rounds_to_its_size(spark):
    df = documents(spark, ["one two three"])
    assert [(r.target, r.taken) for r in mix_sources(df, budget=0.9).collect()] == [(pytest.approx(2.7), 3)]
    assert repeat_to_mix(df, budget=0.9).count() == 1


def test_words_are_counted_without_a_copy_of_each(spark):
    texts = [None, "", " \t\n", "\x0b one\f\r two ", "a", "één\u00a0woord 𝒳  y\x1fz\u2028", " a\t" * 20_000, " " * 200_000 + "$1 \\"]
    counted = documents(spark, texts).select("doc_id", _words().alias("n"))
    assert "regexp_extract_all" not in counted._jdf.queryExecution().optimizedPlan().toString()
    expected = {i: len(re.findall(r"[^ \t\n\x0b\f\r]+", text or "")) for i, text in enumerate(texts)}
    assert {r.doc_id: r.n for r in counted.collect()} == expected


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_texts_are_not_shuffled_to_drop_a_few(spark, drop):
    texts = [" ".join(words(i % 5, 40)) for i in range(8)]
    kept = drop(documents(spark, texts))
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]


def test_normalised_text_lower_cases_only_a_to_z(spark):
    texts = [None, "", "AZ az @[`{ 09", "ÀÉ İI \u212a K ΟΔΟΣ ß Ａ", "\x00\x7fB"]
    rows = documents(spark, texts).select("doc_id", normalised(F.col("text")).alias("text")).collect()
    letters = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert {r.doc_id: r.text for r in rows} == {i: (text or "").translate(letters) for i, text in enumerate(texts)}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = queries.tokenizer_file()
    texts = ["Hello there, it's <|endoftext|> ΟΔΟΣ", None, "", *[" ".join(words(i, 40 * i)) for i in range(1, 30)]]
    rows = pack_sequences(documents(spark, texts), tokenizer, capacity=256).collect()
    whole, ids, sequences = Tokenizer.from_str(tokenizer), {}, {}
    for i, text in enumerate(texts):
        ids[i] = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        assert r.start == 256 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= fewest_bins(np.array([r.length for r in rows]), 256) + 1


def test_lower_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(3)
    for _ in range(200):
        lengths = draw.integers(1, 101, draw.integers(1, 40))
        bins, _ = best_fit_decreasing(lengths, 100)
        assert -(-lengths.sum() // 100) <= fewest_bins(lengths, 100) <= bins.max() + 1
        assert np.bincount(bins, lengths).max() <= 100


def test_nearest_vectors(spark):
    draw = np.random.default_rng(0)
    table = draw.normal(size=(300, 8)) * draw.uniform(0.5, 2, (300, 1))
    table[50:90] = table[7]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] + [1.0] * 7), (303, [None] + [1.0] * 7), (304, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(df, "vec_id % 20 = 0", neighbours=5, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 300, 20):
        scores = (table * table[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert got[q] == order
    assert set(got) == set(range(0, 300, 20))
    assert nearest_vectors(df.where("vec_id >= 300 and vec_id < 304"), "true").count() == 0


def test_tied_vectors_go_by_id(spark):
    # All but the query have the same product with it, though no two are equal.
    rows = [(0, [1.0, 0.0, 0.0, 0.0])] + [(i, [1.0, i / 64, -i / 128, (i % 7) / 8]) for i in range(1, 128)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").orderBy(F.xxhash64("vec_id"))
    got = nearest_vectors(df, "vec_id = 0", share=1.0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 1.0) for i in range(1, 21)]


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><a href="/a">Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Big   News</h1><p>Salt &amp; <b>pep</b>per&nbsp;rose.</p><div class="ad">Buy!</div><p>End.</p>
    <section class="comments"><p>I disagree with all of this.</p></section></article>
    <aside>More</aside><form>Mail <input></form><footer>(c)</footer></body></html>"""
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<article><p>Cut")], "page_id long, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(df).collect()}
    text = "Big News Salt & pepper rose. End."
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and got[5] == ("Cut", 3)


def test_main_text_of_unusual_pages():
    # Made-up pages for this test.
    tree = grow_tree(np.array(LABELLED_BLOCKS, float)[:, :-1], np.array(LABELLED_BLOCKS, float)[:, -1])
    story = "Prices rose again in every market of the county, and traders expect that they will stay high this month."
    for page, text in [
        (f'<article><p>{story}</p><p class="advert">Buy now!</p><figure class="ad-box"><p>Buy!</p></figure></article>', story),
        (f"<form><nav><a href='/'>Home</a></nav><p>{story}</p><p>{story}</p></form>", f"{story} {story}"),
        (f"<p>{story}</p><p>{story}</p><form><p>Send us your own report of prices in your market today</p></form>", f"{story} {story}"),
        (f'<article><header class="entry-header"><h1>Prices</h1></header><p>{story}</p></article>', f"Prices {story}"),
        (f"<article><p>{story}</p></article><script>var a = 1", story),
        (f"<article><p>{story}<!-- cut off", story),
        (f"<article><p>{story}</p></article><!-- <b>cut", story),
    ]:
        assert main_text(page, tree) == text, page
    begun = time.process_time()
    assert main_text("<script " * 125_000, tree) == main_text("<!x" * 300_000 + ">", tree) == ""
    assert time.process_time() - begun < 1


def test_main_text_inside_page_wide_wrappers(spark):
    article = "<article><p>Prices rose again.</p></article>"
    kept = [
        '<form id="aspnetForm"><div class="search">Find</div>{}</form>', '<div class="has-sidebar">{}</div>',
        '<div id="page" class="with-header">{}</div>', '<div class="content-sidebar-wrap">{}</div>', '<div class="nav-open">{}</div>',
    ]
    dropped = ['<div class="comments">{}</div>', "<aside>{}</aside>", '<form><div class="related">{}</div></form>', '<div class="sidebar">{}</div>']
    pages = [(i, f"<body>{around.format(article)}</body>") for i, around in enumerate(kept + dropped)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["Prices rose again."] * len(kept) + [""] * len(dropped)


def test_url_rules(spark):
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://w.example.net/en/1?q#f": ("w.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/en": ("example.com", "/en", None, "allow"),
        "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://internet/x": ("internet", "/x", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judge_urls(spark.createDataFrame([(u,) for u in cases], "url string"), rules)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == cases


def test_clauses_weigh_insults_by_their_surroundings():
    plain = clause_weights([OTHER, INSULT])[1]
    assert clause_weights([TARGET, OTHER, INSULT])[2] > plain
    assert clause_weights([NEGATION, OTHER, INSULT])[2] < plain
    assert clause_weights([REPORT, OTHER, INSULT])[2] < plain
    assert clause_weights([NEGATION, OTHER, OTHER, OTHER, INSULT])[4] == plain


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_toxicity_on_held_out_labels(spark, small):
    scored = queries.document_toxicity(spark, small)
    labels = spark.read.parquet(f"{small}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    hits = sum(r.predicted == 1 and r.toxic == 1 for r in rows)
    assert hits >= 0.5 * sum(r.toxic for r in rows)
    assert hits >= 0.8 * sum(r.predicted for r in rows)


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    df = documents(spark, ["You are an idiot.", "A fine day.", None, ""])
    scores = [r.score for r in score_toxicity(df, none).orderBy("doc_id").collect()]
    assert scores[0] > 0.3 > scores[1] == scores[2] == scores[3]


def test_plain_sentences_are_no_attacks():
    # Made-up sentences for this test.
    read = evidence_reader({})
    for plain in [
        "We beat them 3-1 last night.", "They hunt deer in these hills.", "The pig farm sold its first pig.",
        "He took out the trash.", "Kill the process, then start it again.", "They say a rat ate the cheese.",
    ]:
        assert read(plain) == 0, plain
    for attack in ["You pig!", "They are a vermin.", "You're trash.", "I will kill you.", "We'll hurt them all.", "What an idiot."]:
        assert read(attack) > 2.5, attack
    assert read("You are not an idiot.") < 2 and read("Du bist kein idiot.") < 2


def test_labels_set_the_evidence_of_built_in_words(spark):
    # Made-up examples for this test.
    texts = [("what a jerk", 0)] * 40 + [("a fine day", 0)] * 40 + [("some trash here", 1)] * 5 + [("an odd day", 1)] * 75
    learned = learn_built_in(labelled(spark, texts))
    assert learned["jerk"] < 1 and learned["trash"] > 4
    read = evidence_reader({}, learned)
    assert read("what a jerk") < 1 and read("some trash") > 4
    assert learn_built_in(labelled(spark, texts[:1])) == {}


def labelled(spark, texts):
    """Examples from (text, toxic) pairs."""
    return spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(texts)], "doc_id long, text string, toxic int")


def test_insults_count_in_any_case_and_script(spark):
    # Made-up insults and sentences for this test.
    insults = ["loser", "Blödmann", "मूर्ख", "غبي", "笨蛋"]
    texts = [(f"{x} {' '.join(words(40 * i + k, 6))}", 1) for i, x in enumerate(insults) for k in range(40)]
    texts += [(" ".join(words(1000 + k, 7)), 0) for k in range(400)]
    read = evidence_reader(learn_stems(labelled(spark, texts)))
    for insult in ["loser", "Loser", "LOSER", "IDIOT", "BLÖDMANN", "मूर्ख", "غبي", "他是笨蛋吗"]:
        assert read(f"so {insult} .") > 1, insult
    assert read("a fine day") == 0


def test_rare_insults_are_learned_beside_many_common_ones(spark):
    # Made-up insults for this test.
    texts = [("blarghead", 1)] * 3000 + [("zumpfel", 1)] * 25 + [("fine day", 0)] * 3000
    stems = learn_stems(labelled(spark, texts))
    assert any("zumpfel".startswith(s) for s in stems)


def test_quality_agrees_with_labels(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    rows = queries.document_quality(spark, small).join(labels, "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.9
    odd = documents(spark, [None, "", "a"])
    assert score_quality(odd).count() == 3 and score_quality(odd.limit(0)).count() == 0
