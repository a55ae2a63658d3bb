"""The corpus operators on small tables made up for these tests, odd rows included."""

import json
import random
import zlib
from functools import reduce
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstrata.llm.components import connected_components
from orderstrata.llm.decontamination import benchmark_matches
from orderstrata.llm.html_tree import read_html
from orderstrata.llm.importance_resampling import kth_largest, resample_documents
from orderstrata.llm.language_mixture import identify_languages
from orderstrata.llm.near_duplicates import near_duplicates
from orderstrata.llm.packing import pack_documents
from orderstrata.llm.page_templates import constant_part, extract_main_text, main_text, merge, outline
from orderstrata.llm.quality_rules import judge_documents
from orderstrata.llm.token_matrices import pack_token_matrices, read_documents
from orderstrata.llm.tokens import TextEncoder, tokenizer_file
from orderstrata.llm.toxicity import learn_lexicon, score_toxicity
from orderstrata.llm.url_lists import judge_captures

DOCS = "doc_id long, text string, lang string, kept string"  # the last clashes with a result


def prose(rng, n, words=None):
    words = words or [a + b for a in ("mor", "tal", "sen", "vik", "ru") for b in ("an", "el", "ot", "im", "a", "usk")]
    return " ".join(rng.choice(words) + ("." if k % 9 == 8 else "") for k in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = [prose(rng, rng.randint(60, 200)) for _ in range(40)]
    for k in range(12):
        words = out[k].split()
        for _ in range(k // 3):
            words[rng.randrange(len(words))] = "other"
        out.append(" ".join(words))
    return [*out, None, "", " \n ", "one", "one two", "one two", out[0], prose(rng, 6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "xx", None) for k, t in enumerate(texts)], DOCS).repartition(3).persist()


def test_near_duplicates_match_all_pairs(docs, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = {r["doc_id"]: r for r in near_duplicates(docs, 3, 85).collect()}
    assert [rows[k]["component_id"] for k in range(len(sets))] == group
    assert [rows[k]["n_shingles"] for k in range(len(sets))] == [len(s) for s in sets]
    assert all(rows[k]["kept"] == (group[k] == k) for k in rows)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(90, 80), (80, 80)], "a long, b long").repartition(5)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {found.get(k, k) for k in range(51)} == {0} and found[90] == 80


def test_packing_loses_no_id(docs, texts):
    encoder, pieces = TextEncoder(tokenizer_file()), pack_documents(docs).toPandas()
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids, at = np.append(encoder.ids(texts[doc_id]), 0).astype("<u4"), 0
        for piece in own.itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:at].tobytes())
        assert at == len(ids)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 1024


def test_token_matrices_round_trip(docs, texts):
    encoder = TextEncoder(tokenizer_file())
    back = read_documents(pack_token_matrices(docs)).toPandas().sort_values("first_position").groupby("doc_id")["ids"].sum()
    for doc_id, text in enumerate(texts):
        assert np.frombuffer(back[doc_id], "<u2").tolist() == [*encoder.ids(text).tolist(), 0]


def test_ids_are_those_of_the_json_tokenizer():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file(name="byte_bpe_50k.json"))
    encoder, rng = TextEncoder(tokenizer_file()), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice([" ", "\n", "a", "the", "é", "7", ".", "'s", "\t", "\xa0", "<|endoftext|>"]) for _ in range(9))
        assert encoder.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_five_million_spaces_are_packed(spark):
    encoder = TextEncoder(tokenizer_file())
    spaces = spark.createDataFrame([(1, "a" + " " * 5_000_000 + "b"), (2, "\n" * 200_000)], "doc_id long, text string")
    ids = len(encoder.ids("a" + " " * 5_000_000 + "b")) + 1
    found = pack_documents(spaces).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r["doc_id"]: (r["n"], r["all"]) for r in found} == {1: (ids, ids), 2: (100_001, 100_001)}


def test_edited_benchmark_items_are_found(spark, texts):
    rng = random.Random(5)
    items = [prose(rng, 30, [f"w{k}" for k in range(300)]) for _ in range(20)]
    rows = []
    for k, item in enumerate(items):
        words = item.split()
        words[k % 30], words[(7 * k + 3) % 30] = "changed", "too"
        rows.append((k, f"{texts[k]} {' '.join(words)} {texts[k + 1]}"))
    rows += [(100, texts[30]), (101, None), (102, "")]
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"),
                              spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in range(20)}


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(8)
    rows = [prose(rng, 80) for _ in range(60)] + [" ".join(f"{w}$$$" for w in prose(rng, 80).split()) for _ in range(8)]
    rows += ["a b c\na b c\n\nx", None, ""]
    found = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert [found[k]["kept"] for k in range(68)] == [True] * 60 + [False] * 8
    odd = found[68]
    assert (odd["n_words"], odd["word_chars"], odd["n_dup_lines"], odd["n_repeat_words"], odd["base_failed"]) == (7, 7, 1, 6, True)
    assert found[69]["n_words"] == found[70]["n_words"] == 0 and not found[69]["kept"]


def test_main_text_of_a_page(spark):
    page = ("<html><title>t</title><body><nav><a>Menu</a></nav><div class='cookie notice'>Accept</div><article><h1>A &amp;  B</h1>"
            "<p><b>One<br><p>Two\n three</p><script>x('</p>')</script><div class=comments>No</div></article><footer>F</footer>")
    plain = "<body><div id=top>Always here</div><div><p>Text {}</p></div></body>"
    rows = [(1, "http://a.b/1", page), (2, None, None), (3, "http://c.d/", ""),
            (4, "http://e.f/1", plain.format("x")), (5, "http://e.f/2", plain.format("y"))]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nOne\nTwo three", 2: "", 3: "", 4: "Text x", 5: "Text y"}


@pytest.mark.parametrize("page, text", [
    ('<article><h2 id="how-to-share-files">Share</h2><p>Text</p></article>', "Share\nText"),
    ('<article><div class="article-header"><h1>Title</h1></div><p>Text</p><div class="share-buttons">No</div></article>', "Title\nText"),
    ("<main><h1>Headline</h1><article><p>Text</p></article></main>", "Headline\nText"),
    ("<article>Teaser</article><div><p>The body of the page is elsewhere</p></div>", "Teaser\nThe body of the page is elsewhere"),
    ("<div>" * 10_000 + "deep" + "</div>" * 10_000 + "<p>after</p>", "deep\nafter"),
])
def test_the_whole_article_is_kept(page, text):
    outline(read_html(page))
    assert main_text(page, None) == text


def test_headings_that_recipes_share_are_kept():
    pages = [f"<article><h1>Dish {k}</h1><h2>Ingredients</h2><p>Take {k}</p><h2>Method</h2><p>Stir {k}</p></article>" for k in range(8)]
    template = constant_part(reduce(merge, [outline(read_html(p)) for p in pages]), len(pages))
    assert main_text(pages[3], template) == "Dish 3\nIngredients\nTake 3\nMethod\nStir 3"


def test_only_text_on_most_pages_is_template(spark):
    page = "<body><div class=top>Always here</div><div id=post-{0} class='post-{0} entry'><p>Text {0}</p>{1}</div></body>"
    only = "<table><tr><td>Once</td></tr></table>"
    rows = [(k, f"http://a.b/{k}", page.format(k, only if k == 3 else "<p>Few</p>" if k < 2 else "")) for k in range(6)]
    rows += [(k, f"http://copies.b/{k}", page.format(1, "")) for k in (10, 11)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {0: "Text 0\nFew", 1: "Text 1\nFew", 2: "Text 2", 3: "Text 3\nOnce", 4: "Text 4", 5: "Text 5",
                     10: "Always here\nText 1", 11: "Always here\nText 1"}


def test_template_text_inside_an_article_is_left_out():
    page = "<nav>Menu</nav><article><h1>Title {0}</h1><p>Text {0}</p><p>{1}</p><div class=x>Read our daily letter</div></article>"
    pages = [page.format(k, "Same" if k < 4 else "Other") for k in range(8)]
    template = constant_part(reduce(merge, [outline(read_html(p)) for p in pages]), len(pages))
    assert [main_text(p, template) for p in pages[3:5]] == ["Title 3\nText 3\nSame", "Title 4\nText 4\nOther"]
    few = constant_part(reduce(merge, [outline(read_html(p)) for p in pages[:3]]), 3)
    assert main_text(pages[0], few) == "Title 0\nText 0\nSame\nRead our daily letter"


def test_templates_do_not_grow_with_their_pages():
    tree = outline(read_html("<p>Same<p>Text"))
    for k in range(3000):
        tree = merge(tree, outline(read_html(f"<p>{'Same' if k % 5 < 3 else 'Other'}<p id=p{k}>Text {k}")))
    assert len(json.dumps(tree)) < 20_000
    assert [len(child[1]) for child in constant_part(tree, 3001)[2]] == [1]


def test_lists_are_read_as_of_the_fetch(spark):
    entries = spark.createDataFrame([("l", "Bad.org", True, 10), ("l", "bad.org", False, 20), ("m", "ok.org/ads", True, 5), (None, "x", True, 1)],
                                    "list_name string, pattern string, listed boolean, t long")
    captures = spark.createDataFrame([(1, "http://www.bad.org/x", 10), (2, "http://bad.org", 20), (3, "https://ok.org/ads/1?q", 9),
                                      (4, "https://ok.org/adsense", 9), (5, None, 9), (6, "http://bad.org", None)], "page_id long, url string, t long")
    time = F.timestamp_seconds("t")
    found = judge_captures(captures.withColumn("fetched_at", time), entries.withColumn("changed_at", time)).collect()
    assert {r["page_id"]: r["blocked"] for r in found} == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}


def test_languages_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["taloa", "suomi", "kuu", "tuuli"], "bb": ["wrzask", "szczyt", "krzew", "brzeg"]}
    rows = [(k, prose(rng, 40, words["ab"[k % 2] * 2]) + (" you idiotic" if k % 5 == 0 else ""), "ab"[k % 2] * 2) for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "123 \u00bd \u00b2", "aa")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, F.col("doc_id") < 150).collect()}
    assert all(found[k] == lang for k, _, lang in rows) and found[900] == found[901] == "und"
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, labels, F.col("doc_id") < 200).collect()}
    assert all(scores[k] == (k % 5 == 0) for k in range(300)) and scores[900] == 0


def test_rare_toxic_words_enter_a_large_lexicon(spark):
    common = " ".join(map("".join, islice(product("abcdefghijklmnopqrstuvwxyz", repeat=4), 26_000)))  # two stems each
    rows = [(k, 1, common + (" zzrare" if k < 3 else "")) for k in range(4)] + [(4, 0, common)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "fold int, toxic int, text string"))
    assert lexicon.counts["zzrare"].sum(axis=1).tolist() == [0, 3]


def test_resampling_keeps_what_resembles_the_target(spark):
    rng = random.Random(4)
    rows = [(k, prose(rng, 100) if k < 80 else " ".join(f"{w}%%% |" for w in prose(rng, 100).split())) for k in range(100)]
    docs = spark.createDataFrame([*rows, (200, None)], "doc_id long, text string")
    drawn = {r["doc_id"] for r in resample_documents(docs, docs.filter("doc_id < 30")).collect()}
    assert set(range(80)) <= drawn and not drawn & set(range(80, 100))
    values = spark.range(1000).select((F.col("id") % 700).cast("double").alias("v"))
    assert kth_largest(values, "v", 301, enough=10) == sorted((k % 700 for k in range(1000)), reverse=True)[300]


def test_resampling_reads_words_within_a_language(spark):
    rng = random.Random(12)  # all three vocabularies are made up
    spam, rare = ([a + b for a in starts for b in ("aro", "isk", "ulm", "ett", "ovi", "y")] for starts in (("z", "vik", "pro", "d", "k"), ("öt", "val", "si", "mer", "k")))
    rows = [(k, prose(rng, 120), "aa") for k in range(200)] + [(k, prose(rng, 120, spam), "aa") for k in range(200, 260)]
    rows += [(k, prose(rng, 120, rare), "bb") for k in range(260, 280)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    drawn = {r["doc_id"] for r in resample_documents(docs, docs.filter("doc_id < 80 or doc_id = 260")).collect()}
    assert set(range(200)) | set(range(260, 280)) <= drawn and not drawn & set(range(200, 260))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    for result in (near_duplicates(none), judge_documents(none), pack_documents(none), pack_token_matrices(none), resample_documents(none, none),
                   identify_languages(none, F.lit(True)), score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))):
        assert result.count() == 0
