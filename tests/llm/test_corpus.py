"""Corpus operators against brute force on small tables; all texts are made up for the tests."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantkit.llm import (
    decontaminate, exact_dedup, hmm_score, html_text, language_id, near_dedup, packing, repeated_text, toxicity, url_filter,
)
from plantkit.llm.words import text_blocks

DIGITS = str.maketrans("0123456789", "qrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, digest string, row long"


def words(rng, n, letters="abcdefgh"):
    return [rng.choice(letters) + rng.choice(letters) + rng.choice(letters) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    long = " ".join(words(rng, 4000))
    base = words(rng, 120)
    near = base.copy()
    near[60] = "other"
    passage = " ".join(words(rng, 130))
    found = {1: None, 2: "", 3: " ".join(base), 4: " ".join(near), 5: " ".join(base).upper(), 6: "É " + passage, 7: long + " " + passage}
    return found | {8: "one two", 9: "One two", 10: "abc " * 300, 11: "x"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use inside.
    return spark.createDataFrame([(k, t, "en", "d", 1) for k, t in texts.items()], COLUMNS)


def test_exact_copies(spark, docs, texts):
    got = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(docs).collect()}
    assert {k: got[k]["keep_id"] for k in got} == {1: 2, 2: 2, 3: 5, 4: 4, 5: 5, 6: 6, 7: 7, 8: 9, 9: 9, 10: 10, 11: 11}
    assert got[5]["group_size"] == 2 and got[5]["kept"] and not got[3]["kept"]
    assert got[5]["text_sha256"] == hashlib.sha256(texts[3].encode()).hexdigest()
    assert sorted(r["doc_id"] for r in exact_dedup.drop_duplicates(docs.unionByName(docs)).collect()) == [2, 4, 5, 6, 7, 9, 10, 11]
    odd = spark.createDataFrame([(None, "a", "", "", 0), (1, "a", "", "", 0)], COLUMNS)
    assert {r["doc_id"]: r["kept"] for r in exact_dedup.duplicate_groups(odd).collect()} == {None: False, 1: True}


def test_near_duplicates(docs):
    got = {r["doc_id"]: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got[4]["component_id"] == got[5]["component_id"] == 3 and got[9]["component_id"] == 8
    assert [k for k in sorted(got) if got[k]["kept"]] == [1, 2, 3, 6, 7, 8, 10, 11]
    assert (got[1]["n_shingles"], got[8]["n_shingles"], got[3]["n_shingles"]) == (0, 1, 116)


def test_near_duplicates_of_a_large_group_equal_brute_force(spark):
    rng = random.Random(5)
    base, texts = words(rng, 100), {}
    for k in range(300):
        changed = base.copy()
        for _ in range(rng.randint(1, 7)):
            changed[rng.randrange(100)] = "changed" + str(rng.randrange(10**6))
        texts[k] = " ".join(changed)
    sets = {k: {tuple(t.split()[i : i + 5]) for i in range(96)} for k, t in texts.items()}
    lowest = dict.fromkeys(texts)
    for k in texts:
        if lowest[k] is None:
            lowest[k], reached = k, [k]
            while reached:
                x = sets[reached.pop()]
                for other in texts:
                    if lowest[other] is None and 100 * len(x & sets[other]) >= 75 * len(x | sets[other]):
                        lowest[other] = k
                        reached.append(other)
    assert 10 < len(set(lowest.values())) < 290
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == lowest


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    got = dict(map(tuple, near_dedup.connected_components(links).collect()))
    assert all(got[k] == 0 for k in range(1, 41)) and got[101] == 100


def test_contamination(spark, docs, texts):
    items = [(1, " ".join(texts[3].split()[20:40])), (2, "one, TWO!"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.contamination(docs, benchmark).collect()}
    assert (got[3]["n_hit"], got[3]["items"], got[8]["n_hit"], got[8]["items"]) == (20, ["1"], 2, ["2"])
    assert [k for k in sorted(got) if got[k]["contaminated"]] == [3, 4, 5, 8, 9] and len(got) == len(texts)
    shuffled = decontaminate.contamination(docs, benchmark, max_broadcast_windows=0)
    assert {r["doc_id"]: r["n_hit"] for r in shuffled.collect()} == {k: r["n_hit"] for k, r in got.items()}
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_word_ids_are_those_of_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 20)
    monkeypatch.setattr(packing, "TEXTS_AT_ONCE", 3)
    source = packing.read_tokenizer()
    odd = ["TARİHİ, İ..", "<|endoftext|>", "<|ENDOFTEXT|> x", "can't 1234,56 _a_", "ΣΊΣΥΦΟΣ Привет, ЁЖ!", "a\xa0b\x1cc\x85d x\0y", "é é e\u0301 \u0301x",
           "…“q”—½²ª 漢字 🙂", None, "", " \n", "a" * 9000]
    many = odd + [" ".join(words(random.Random(k), 40, "aéъ1.'")) for k in range(40)]
    tokenizer = Tokenizer.from_str(source)
    found = packing.TextEncoder(packing.word_tokenizer(source)[0]).encode(pa.array(many))
    for text, ids in zip(many, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_packing_is_a_round_trip(docs, texts):
    from tokenizers import Tokenizer

    source = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(source)
    rows = packing.pack_documents(docs, source).orderBy("doc_id", "start").collect()
    for k, text in texts.items():
        ids = b"".join(r["ids"] for r in rows if r["doc_id"] == k)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    used = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= packing.SEQUENCE_TOKENS


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(2)
    at = np.r_[0, np.cumsum(rng.integers(1, 9, 40))]
    penalty = rng.integers(0, 5, 41)
    cost = [0] + [10**9] * 40
    for j in range(1, 41):
        pad = lambda i: 20 - (at[j] - at[i]) if j < 40 else 0
        cost[j] = min(cost[i] + pad(i) + penalty[j] for i in range(j) if at[j] - at[i] <= 20)
    cuts = np.searchsorted(at, packing.choose_cuts(at, penalty, 20))
    assert sum((20 - (at[b] - at[a]) if b < 40 else 0) + penalty[b] for a, b in zip(cuts, cuts[1:])) == cost[40]


def assert_repeats_found(docs, texts):
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = {}
    for text in data.values():
        for i in range(len(text) - 399):
            seen[text[i : i + 400]] = seen.get(text[i : i + 400], 0) + 1
    for r in repeated_text.repeated_spans(docs).collect():
        text = data[r["doc_id"]]
        gone = {b for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for b in range(i, i + 400)}
        assert {b for s in r["spans"] for b in range(s["start"], s["end"])} == gone
        assert r["kept_sha256"] == hashlib.sha256(bytes(c for b, c in enumerate(text) if b not in gone)).hexdigest()


def test_repeated_bytes(docs, texts):
    assert_repeats_found(docs, texts)


@pytest.mark.parametrize("frequent", [1, repeated_text.FREQUENT])
def test_repeated_bytes_of_periodic_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_text, "FREQUENT", frequent)
    rng = random.Random(6)
    passage = " ".join(words(rng, 150))
    texts = {}
    for k in range(40):
        period = rng.choice(["he. Is on", "x", " ".join(words(rng, 12)), passage[:90]])
        shared = period * (rng.randrange(300, 900) // len(period)) if k % 2 else passage[rng.randrange(80) : rng.randrange(460, 600)]
        texts[k] = " ".join(words(rng, rng.randrange(60))) + shared + " ".join(words(rng, rng.randrange(60)))
    assert_repeats_found(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)


def test_periodic_texts_make_no_large_group():
    texts = pa.array([f"{k} " + "he. Is on" * 500 + f" {k}" for k in range(20)])
    batch = pa.RecordBatch.from_arrays([pa.array([b"%08d" % k for k in range(20)]), texts], names=["digest", "text"])
    (found,) = repeated_text._find_anchors([batch])
    assert sum(map(len, found["codes"].to_pylist())) > 20 * 400
    again = pa.array([[{"code": c, "frequent": True} for c in set(codes)] for codes in found["codes"].to_pylist()])
    rows = pa.Table.from_batches(repeated_text._surroundings([batch.append_column("again", again)]))
    groups = rows.filter(rows["around"].is_valid()).group_by("code").aggregate([("code", "count")])
    assert max(groups["code_count"].to_pylist()) < 20 * 8


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(3)
    k = hmm_score.STATES
    model = hmm_score.HiddenMarkovModel(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(5), k).T)
    offsets = np.array([0, 1, 200, 264])
    symbols = rng.integers(0, 5, 264)
    for a, b, got in zip(offsets, offsets[1:], model.log10_likelihood(symbols, offsets)):
        state, total = model.start, 0.0
        for s in symbols[a:b]:
            weight = state * model.emits[s]
            total += np.log10(weight.sum())
            state = weight / weight.sum() @ model.moves
        assert got == pytest.approx(total)


def test_scores_of_known_texts(docs, texts):
    got = {r["doc_id"]: r for r in hmm_score.score_texts(docs, F.col("doc_id") != 7).collect()}
    assert len(got) == len(texts) and got[1]["n_tokens"] == 1 and got[3]["n_known"] == got[3]["n_tokens"] == 121
    assert all(r["score"] < 0 for r in got.values())


def test_language_and_toxicity_held_out(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    tested = language_id.document_languages(spark, base).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert tested.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{base}/labels.parquet")
    judged = toxicity.document_toxicity(spark, base).where("held_out").join(labels, "doc_id")
    assert judged.select(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_language_filter_makes_no_copy_of_the_counts():
    counts = np.zeros((16, 1 << language_id.CODE_BITS), np.float32)
    counts[np.arange(1000) % 16, np.arange(1000) * 7 + 1] = 1
    tracemalloc.start()
    language_id.LanguageFilter.build([f"l{k}" for k in range(16)], counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < counts.nbytes / 2


def test_toxicity_learns_from_all_labels(spark):
    rng = random.Random(5)
    rows = []
    for k in range(1200):
        # Made-up words stand for toxic ones.
        letters, toxic = ("abcdefgh", "ijklmnop")[k % 2], k % 4 < 2
        rows.append((k, " ".join(words(rng, 30, letters) + [f"zz{k // 4 % 60:02d}".translate(DIGITS)] * toxic), "xy"[k % 2], int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_toxicity(labelled, labelled.select("doc_id", "toxic"), max_rows=60)
    # Sixty texts hold too few toxic ones of each language, and each toxic word hardly once.
    assert len(set(model.thresholds)) == 2
    rare = pa.array([f"zz{k:02d}".translate(DIGITS) for k in range(60)])
    buckets = np.concatenate([toxicity._words(data, at)[0][0] for _, data, at in text_blocks(rare)])
    assert model.vectors[buckets[buckets >= 0]].any(axis=1).sum() >= 10


def test_texts_without_letters_have_no_language(docs, spark):
    trained = language_id.train_filter(docs)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "é")], "doc_id long, text string")
    got = language_id.identify_languages(odd, trained, ["doc_id"]).collect()
    assert [r["lang_pred"] for r in sorted(got)] == ["und", "und", "en"]


def test_split_by_checksum(spark):
    ids = spark.range(50).select("id", language_id.held_out("id", 4, 2).alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 4 == 2) for r in ids)


def test_page_text(spark):
    page = (
        "<body><nav><li>Menu</li></nav><article><h1>T &amp; U</h1><p>One<br>two<p>Three <b>b</b>old"
        "<div class='comments'><p>Reader</p></div></article><footer>End</footer></body>"
    )
    rows = [(1, "http://a.org/1", page), (2, "http://a.org/2", None), (3, None, "plain")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {1: "T & U\n\nOne two\n\nThree bold", 2: "", 3: "plain"}


def test_page_classes_and_open_head_keep_the_article(spark):
    pages = [
        "<body class='has-sidebar'><article class='post comments-open'><p>One</p></article></body>",
        "<html class=banner><head><meta charset=utf-8><title>T</title><body><main id=menu><p>Two</p></main></body>",
        "<head><title>T</title><p>Three</p>",
    ]
    rows = [(k, f"http://{k}.org/", page) for k, page in enumerate(pages)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {0: "One", 1: "Two", 2: "Three"}


def page_texts(spark, pages):
    rows = [(k, "http://a.org/", page) for k, page in enumerate(pages)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(got)]


def test_template_text_is_dropped(spark):
    own = [" ".join(words(random.Random(k), 20)) for k in range(4)]
    page = "<body><div class='most-read'><p>Most read today</p></div><div><p>{}</p></div><div>All rights reserved</div></body>"
    assert page_texts(spark, [page.format(x) for x in own]) == own
    # Copies of a page are no template.
    assert page_texts(spark, ["<body><p>Same</p></body>"] * 3) == ["Same"] * 3


def test_layout_classes_keep_the_article():
    comments = "<div class='comments'><article><p>A reader's long comment, longer than the text</p></article></div>"
    pages = {
        f"<div class='layout with-sidebar'><article><p>Text</p></article>{comments}</div>": ["Text"],
        "<div class='no-header'><p>Text</p><div class='header'>Site</div></div>": ["Text"],
        "<div class='sidebar-page'><div class='header-fixed'><h1>T</h1><p>Text</p></div><div class='sidebar'>Links</div></div>": ["T", "Text"],
        "<form id='page'><div class='ad'>Buy</div><article><p>Text</p></article></form><footer>End</footer>": ["Text"],
        f"<h1>T</h1><p>Text</p>{comments}": ["T", "Text"],
        "<div class='header'><h1>Site</h1></div><div><p>The text</p></div>": ["The text"],
    }
    for page, expected in pages.items():
        assert [text for _, _, text in html_text.read_layout(page)[1]] == expected


def test_shared_headings_and_sentences_stay_in_the_article(spark):
    own = [" ".join(words(random.Random(k), 30)) for k in range(12)]
    recipe = "<h2>Ingredients</h2><p>{}</p><h2>Method</h2><p>{}</p>"
    texts = [f"Ingredients\n\n{a}\n\nMethod\n\n{b}" for a, b in zip(own[::2], own[1::2])]
    page = f"<body><div>Top links</div><article>{recipe}<div>Print this</div></article><p>Imprint</p></body>"
    assert page_texts(spark, [page.format(a, b) for a, b in zip(own[::2], own[1::2])]) == texts
    # Without an element named as article, what stands before and after the page's own text goes.
    page = f"<body><div><p>Top story</p>{recipe.replace('<h2>Ingredients</h2>', '')}<p>Imprint</p></div></body>"
    assert page_texts(spark, [page.format(a, b) for a, b in zip(own[::2], own[1::2])]) == [x.split("\n\n", 1)[1] for x in texts]
    news = "<article><p>{}</p><p>The minister said no.</p></article>"
    assert page_texts(spark, [news.format(x) for x in own[:2]]) == [f"{x}\n\nThe minister said no." for x in own[:2]]


def test_article_of_each_layout(spark):
    own = [" ".join(words(random.Random(k), 40)) for k in range(6)]
    pages = [f"<body><div><p>{x}</p></div></body>" for x in own[:4]]
    pages.append(f"<body><div><p>By line</p></div><section><h2>Title</h2><p>{own[4]}</p></section></body>")
    pages.append(f"<body><div><h2>Head</h2><p>Intro</p><section><p>{own[5]}</p></section></div></body>")
    assert page_texts(spark, pages) == [*own[:4], f"Title\n\n{own[4]}", f"Head\n\nIntro\n\n{own[5]}"]


def test_wrapper_generalizes():
    assert html_text.align(["a", "(li #text)+", "b"], ["a", "b", "c"]) == ["a", "(li #text)*", "b", "(c)?"]


def test_contaminated_rows_go_by_their_text(spark):
    item, clean = (" ".join(words(random.Random(k), 20)) for k in (1, 2))
    rows = [(None, item, 1), (None, clean, 2), (5, item, 3), (5, clean, 4), (6, None, 5), (None, "", 6), (7, item, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest long")
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["digest"] for r in kept.collect()} == {2, 4, 5, 6}


def test_url_rules(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.ORG/es/1?x", "http://example.org/en/12", "http://b.com/de/1#t", "http://b.net/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert got[3][2:] == ("example.org/en/1", "block") and got[4][2:] == ("com/de/", "block") and got[5][2] is None


def test_empty_table(docs):
    none = docs.limit(0)
    assert exact_dedup.duplicate_groups(none).count() == near_dedup.near_duplicate_groups(none).count() == 0
    assert repeated_text.repeated_spans(none).count() == packing.pack_documents(none, packing.read_tokenizer()).count() == 0
    assert hmm_score.score_texts(none, F.lit(True)).count() == 0
    assert language_id.LanguageFilter.of_texts(pa.array([], pa.string()), []).languages == []
