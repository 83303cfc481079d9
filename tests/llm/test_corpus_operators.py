"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import near_duplicates as near_duplicates_module
from cadence.llm import repeats
from cadence.llm.contamination import build_index, contaminated_documents, proximity_matches
from cadence.llm.near_duplicates import near_duplicates
from cadence.llm.packing import best_fit_decreasing, pack_documents
from cadence.llm.perplexity import score_documents, text_signals
from cadence.llm.rans import BLOCK_IDS, CHECKPOINT_STEPS, LANES, decode_block, encode_segment, read_token_files, write_token_files
from cadence.llm.shards import shard_documents
from cadence.llm.site_text import extract_text
from cadence.llm.token_ids import TextEncoder, default_tokenizer
from cadence.llm.toxicity import find_voters, fit_toxicity, score_toxicity
from cadence.llm.url_rules import UrlRule, host_word_rule, judge_urls, site_rule
from cadence.llm.workspace import Workspace

DOCS = "doc_id long, text string, start string, shard string, score string"


def made_up_texts() -> list[str | None]:
    """Prose of random syllables with copies, near copies, shared passages and odd texts."""
    random = np.random.default_rng(3)
    vocabulary = ["".join(random.choice(["ba", "ké", "do", "ri", "sun", "to"], random.integers(1, 4))) for _ in range(300)]
    prose = [" ".join(random.choice(vocabulary, random.integers(30, 200))) for _ in range(60)]
    near = [p.replace(" ", "  ", 1) + " end" for p in prose[:8]]
    passage = prose[20]
    shared = [f"{prose[30 + i]} {passage}\n{prose[40 + i]}" for i in range(6)]
    odd = [None, "", " \n\t", "one", "a" * 5000, "\x00\x1f tab\tfeed\r\n", "naïve <|endoftext|> 🙂  two  spaces\n\n", "İ É ß ǅ"]
    return prose + prose[:5] + near + shared + odd + [" ".join(vocabulary) * 30]


def table(spark, texts):
    """The texts with ids and with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, made_up_texts()).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_cached_encoding_equals_the_tokenizer():
    own = TextEncoder(default_tokenizer())
    for text in made_up_texts():
        plain = own._tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == plain


def test_token_files_give_every_id_back(spark, docs, none):
    for rows, texts in ((docs, made_up_texts()), (none, [])):
        path = Workspace(spark, "test").root
        write_token_files(rows, path, end_id=2)
        got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, path).collect()}
        own, start = TextEncoder(default_tokenizer()), 0
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            ids = [*np.frombuffer(own.encode([text])[0], "<u4").tolist(), 2]
            assert got[i] == (start, ids)
            start += len(ids)


def test_blocks_decode_from_checkpoints_and_detect_damage():
    ids = np.random.default_rng(1).geometric(0.01, BLOCK_IDS + 777).astype("<u4")
    symbols, freq, blocks = encode_segment(ids)
    assert np.array_equal(np.concatenate([decode_block(b, symbols, freq) for b in blocks]), ids)
    later = decode_block(blocks[0], symbols, freq, first_checkpoint=1)
    assert np.array_equal(later, ids[CHECKPOINT_STEPS * LANES : BLOCK_IDS])
    damaged = bytearray(blocks[0])
    damaged[-1] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        decode_block(bytes(damaged), symbols, freq)
    only = encode_segment(np.full(5, 9, "<u4"))
    assert decode_block(only[2][0], only[0], only[1]).tolist() == [9] * 5


def test_windows_hold_every_piece_once(docs, none):
    rows = pack_documents(docs, capacity=64).toPandas()
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all()
    assert rows.doc_id.nunique() == len(made_up_texts())
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *np.cumsum(window.length)[:-1]] and window.length.sum() <= 64
    assert pack_documents(none).count() == 0


def test_each_piece_takes_the_tightest_window():
    window, offset = best_fit_decreasing(np.array([3, 10, 7, 6, 4, 3]), 10)
    assert window.tolist() == [1, 0, 1, 2, 2, 3] and offset.tolist() == [7, 0, 0, 0, 6, 0]


def test_shards_are_even_and_keep_links_whole(spark, none):
    links = [b"hot"] * 70 + [b"%d" % (i // 3) for i in range(90)] + [None] * 43
    rows = spark.createDataFrame([(i, x, 5) for i, x in enumerate(links)], "doc_id long, link binary, slot int").drop("slot")
    got = shard_documents(rows, 4).toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].tolist() == [51, 51, 51, 50] and (sizes["max"] + 1 == sizes["nunique"]).all()
    cut = got.dropna().assign(link=lambda d: d.link.map(bytes)).groupby("link").shard.nunique()
    assert cut.pop(b"hot") > 1 and (cut == 1).all()  # only the link that no shard can hold is cut
    assert shard_documents(none.select("doc_id", F.lit(b"").alias("link")), 4).count() == 0


def test_full_shards_exchange_documents(spark):
    """Every row has one copy, so no shard has a free place to begin with."""
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 10_000).cast("string").alias("link"))
    got = shard_documents(rows, 8)
    assert {r["count"] for r in got.groupBy("shard").count().collect()} == {2500}
    assert got.groupBy("link").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() <= 16


def brute_repeats(texts, length):
    seen, kept = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            string = raw[at : at + length]
            if string in seen:
                gone[at : at + length] = True
            seen.add(string)
        kept[i] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    return kept


@pytest.mark.parametrize("shard_bytes", [repeats.SHARD_BYTES, 300])
def test_repeats_go_and_first_occurrences_stay(spark, docs, none, shard_bytes, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    for length in (50, 100):
        got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, length).collect()}
        assert got == brute_repeats(made_up_texts(), length)
    assert repeats.remove_repeats(none).count() == 0
    twice = spark.createDataFrame([(1, "z" + "ab cd" * 9 + "y" * 60)] * 2, "doc_id long, text string")
    assert {r.n_removed for r in repeats.remove_repeats(twice, 100).collect()} == {0}


def test_shards_of_one_anchor_are_merged():
    texts = [b"x" * i + b"common passage of the two shards" for i in (1, 2)]
    text, place, firsts = repeats.repeated_in_shard(texts, np.array([4, 9]), np.array([0, 0]), 30)
    assert set(zip(text.tolist(), place.tolist())) == {(1, 1), (1, 2), (1, 3), (1, 4)} and len(firsts) == 5


def brute_components(texts, size, percent):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(docs, none):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 4).collect()}
    assert got == brute_components(made_up_texts(), 4, 80)
    assert near_duplicates(none).count() == 0


def test_near_duplicates_are_found_in_a_crowd(spark, monkeypatch):
    """Made-up pairs at 0.83 among many more copies of a template than are looked at as neighbours, at 0.74 to one another."""
    monkeypatch.setattr(near_duplicates_module, "REACH", 2)
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 100)
    template = [f"t{i}" for i in range(170)]
    texts = [" ".join([*template, *(f"own{i}x{j}" for j in range(30))]) for i in range(600)]
    for pair in range(40):
        shared = [*template, *(f"pair{pair}x{j}" for j in range(12))]
        texts += [" ".join([*shared, *(f"side{pair}{side}x{j}" for j in range(18))]) for side in "ab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.component_id for r in near_duplicates(rows, 1).collect()}
    assert got == {i: i - (i >= 600 and i % 2) for i in range(680)}


def test_contamination_matches_a_scan(spark, docs, none):
    texts = made_up_texts()
    items = [(1, " ".join(texts[3].split()[5:25])), (2, "ONE"), (3, None), (4, "..."), (10, texts[20]), (None, texts[21])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        said = words(text)
        for k in range(max(1, len(said) - 9) if said else 0):
            windows[tuple(said[k : k + 10])].add("" if item is None else str(item))
    want = {}
    for i, text in enumerate(texts):
        said, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(said) - n + 1):
                if (names := windows.get(tuple(said[k : k + n]))) :
                    hit.update(range(k, k + n))
                    found |= names
        want[i] = (len(said), len(hit), sorted(found))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contaminated_documents(docs, benchmark).collect()}
    assert got == want and sum(bool(w[1]) for w in want.values()) > 5
    assert contaminated_documents(none, benchmark).count() == 0
    assert contaminated_documents(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_terms_near_each_other_match_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red or blue or green"), (2, "green blue red"), (3, "red " + "x " * 20 + "blue green")], "doc_id long, text string")
    index = build_index(docs, spark.createDataFrame([(7, "blue green red")], "item_id long, text string"))
    assert {r.doc_id for r in proximity_matches(index, 5).collect()} == {1, 2}


def test_quality_signals_by_hand():
    text = "a b c\na b c\n \n \n" + "one two three four five six seven eight " * 2 + "#|"
    assert text_signals(text) == (23, 6 + 2 * 32 + 2 - 0, 2, 1, 16)
    assert text_signals(None) == (0, 0, 0, 0, 0)


def test_noise_falls_outside_the_band_of_its_language(spark, none):
    random = np.random.default_rng(5)
    prose = [" ".join(random.choice(["the", "river", "runs", "slowly", "past", "old", "stones"], 80)) for _ in range(60)]
    noise = " ".join("qx#%d|z" % i for i in range(80))
    rows = [(i, t, "en") for i, t in enumerate(prose)] + [(100, noise, "en"), (101, None, None), (102, "short", "en")]
    kept = {r.doc_id for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert not kept & {100, 101, 102} and len(kept) > 50
    assert score_documents(none.withColumn("lang", F.lit("en"))).count() == 0


def test_toxicity_learns_words_it_was_not_told(spark, none):
    random = np.random.default_rng(2)
    plain = [" ".join(random.choice(["sun", "moon", "star", "sky", "sea"], 12)) for _ in range(300)]
    texts = [t + " grumblor" if i % 5 == 0 else t for i, t in enumerate(plain)]  # an invented insult
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(900, None, 7), (901, "", 7)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(scores) == 302 and all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(200, 300))
    assert scores[900] == scores[901] < 0.5
    untaught = fit_toxicity(none, labels)
    assert untaught.score(["you idiot", "good day"]).round().tolist() == [1, 0]


def test_copies_and_small_languages_leave_the_band_open(spark):
    """Made-up prose: 300 copies of one text, and a language of two texts, reject no other."""
    random = np.random.default_rng(6)
    words = ["the", "river", "runs", "slowly", "past", "old", "stones", "under", "a", "bridge"]
    prose = [" ".join(random.choice(words, 80)) for _ in range(62)]
    rows = [(i, t, "xx" if i > 59 else "en") for i, t in enumerate(prose)] + [(100 + i, prose[0], "en") for i in range(300)]
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("not base_failed").collect()
    assert {r.doc_id for r in scored if r.lang == "xx" and r.kept} == {60, 61}
    assert sum(r.kept for r in scored if r.doc_id < 60) > 50


def test_voters_do_not_depend_on_partitions(spark):
    """Made-up labelled texts: a word that is in every text is no voter, however the texts are spread."""
    rows = [("the grumblor" if i % 5 == 0 else f"the day{i % 7}", int(i % 5 == 0)) for i in range(100)]
    spread, together = (
        find_voters(spark.createDataFrame(spark.sparkContext.parallelize(rows, n), "text string, toxic int"), 50) for n in (100, 1)
    )
    assert spread == together and "grumblor" in spread and "the" not in spread


def test_longest_site_rule_decides(spark):
    rules = [site_rule("allow", "org/"), site_rule("block", "example.org/en/1"), host_word_rule("block", "casino"), UrlRule("any", "/private/", (), "block", 1)]
    urls = {
        "http://a.Example.org/en/15?x": ("a.example.org", "/en/15", "example.org/en/1", "block"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "ftp://my-casino.net#a/b": ("my-casino.net", "", None, "block"),
        "http://casinos.net/private/1": ("casinos.net", "/private/1", "any", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *urls])], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(14)] == [*urls.values()] * 2


def test_main_text_of_pages(spark):
    article = (
        "<head><title>T</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy<p>now</div><article><h1>Head &amp; tail</h1>"
        "<p>First  <b>bold</b>\n text<p>Second<script>var t='</p>'</script><div class='comments'>Nice!</div></article><footer>c</footer>"
    )
    plain = "<body><div class=x>Welcome to the site</div><div class=y>Story {0} is about {0}</div></body>"
    pages = [(0, "http://a.b/1", article), (1, None, None), (2, "http://a.b/2", "")] + [(10 + i, f"http://s.t/{i}", plain.format(i)) for i in range(8)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0] == "Head & tail\nFirst bold text\nSecond" and got[1] == got[2] == ""
    assert got[13] == "Story 3 is about 3"  # what every page of the site says is not its content


def test_repeated_notices_go_from_articles_and_page_classes_hide_nothing(spark):
    # Made-up pages: the notice has a class that no list of names knows.
    html = '<body class="no-sidebar"><article><h1>Title {0}</h1><p>Text number {0}.</p><p class="hint">Follow us on every channel</p></article></body>'
    pages = spark.createDataFrame([(i, f"https://a.org/{i}", html.format(i)) for i in range(31)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {i: f"Title {i}\nText number {i}." for i in range(31)}


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    from corpus_pipeline import STAGES

    root = Workspace(spark, "test").root
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), -1, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long, score long, kept string, _spans string")
    spark.createDataFrame([(0, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, texts[50])], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    kept = docs
    for i, (_, stage) in enumerate(STAGES):
        result = stage(spark, kept, root)
        if i < len(STAGES) - 1:
            assert result.columns == docs.columns
            assert result.where("score <> -1 or kept <> 'x' or _spans <> 'y'").isEmpty()
        result.write.parquet(f"{root}/{i}")
        kept = spark.read.parquet(f"{root}/{i}")
    packed = {r.doc_id for r in kept.select("doc_id").distinct().collect()}
    assert 50 not in packed and not packed & set(range(60, 65)) and set(range(8, 30)) <= packed
