"""Shared lines, spelling variants and token alignment against brute-force versions.

All texts are made up for these tests, odd ones included. Expected values are worked out
pair by pair, without filters, tries or joins.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cadence.llm import jobs
from cadence.llm.alignment import PART_PAIRS, align_tokenizers, default_pieces, stored_rows, two_tokenizers
from cadence.llm.line_repeats import SeenTwice, drop_repeated_lines, holds
from cadence.llm.spelling import count_words, group_variants, one_edit_apart
from cadence.llm.token_ids import default_tokenizer

#: Further columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, line string, word string, kept string, lost string, n long"
SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def rows(spark, docs):
    return spark.createDataFrame([(i, t, "x", "y", "z", "w", 1) for i, t in docs], SCHEMA).repartition(4)


def shared_texts():
    common = ["This line of forty characters is in many", "Élan vital, a line with letters beyond ASCII ééé", "x" * 39, "é" * 39, "é" * 40]
    docs = [(i, f"only here {i}\n  {common[i % 5]}\t\n{common[0].upper()}\n{common[0]}") for i in range(30)]
    docs += [(100 + i, common[1] + "\x85") for i in range(4)] + [(200 + i, "four documents only have this line, so it stays") for i in range(4)]
    return docs + [(300, None), (301, ""), (302, "\n\n"), (303, common[0]), (303, common[0]), (None, common[0] + "\nrest"), (304, "long " * 200_000)]


def test_shared_lines_go_from_all_documents_but_the_last(spark):
    docs = shared_texts()
    holders: dict[str, list] = {}

    def key(line):
        return line.strip(SPACE).translate(LOWER)

    for doc_id, text in docs:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(line, []).append(-1 if doc_id is None else doc_id)
    want = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == own]
        want.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = drop_repeated_lines(rows(spark, docs))
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(w[2] for w in want) > 60


def test_the_second_filter_has_every_line_of_two_documents():
    lines = np.random.default_rng(1).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    seen = SeenTwice(1 << 16)
    seen.add(np.concatenate([lines[:1000], lines[:300]]))
    seen.add(lines[900:])
    repeated = holds(seen.twice, seen.places(lines))
    assert repeated[:300].all() and repeated[900:1000].all()
    assert repeated.mean() < 0.4


def spelled():
    random = np.random.default_rng(5)
    parts = ["nd", "th", "re", "in", "ér", "a", "tion"]
    words = ["".join(random.choice(parts, 4)) for _ in range(150)]
    texts = [" ".join(random.choice(words, 60) if i % 2 else random.choice(words[:12], 60)) for i in range(60)]
    repeated = "z" * 3000
    texts += ["Straße-Straßen STRASSEN strassen; strassen", "ÀÉÎÕÜÀÉ àéîõüàé ÀÉÎÕÜÀ", f"{repeated} {repeated}z {repeated} {repeated}z", "abcdefg " * 50 + "abcdeg abcdefgh abcdefgh abcdxfg abcdxfg gfedcba gfedcba"]
    texts += ["chainlink " * n + "chainlinks " * 4 * n + "chainlinkss " * 16 * n for n in (1, 2, 3)]
    return [(i, t) for i, t in enumerate(texts)] + [(1, texts[1]), (None, "withoutid withoutid"), (900, None), (901, "")]


@pytest.mark.parametrize("leaf_words", [7, 20_000])
def test_variants_equal_those_of_comparing_all_words(spark, leaf_words):
    docs = spelled()
    counts: Counter[str] = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(LOWER)
            mark = zlib.crc32(f"{doc_id}:{word}".encode())
            if mark % 5 == 0:
                word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
            if len(word) >= 7:
                counts[word] += 1
    counts = Counter({w: n for w, n in counts.items() if n > 1})

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    found: dict[str, list[str]] = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if abs(len(a) - len(b)) < 2 and near(a, b):
            found[a].append(b)
            found[b].append(a)
    first = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in found.items() if v}
    form = {w: f for w, f in first.items() if counts[f] >= 3 * counts[w]}
    want = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        want.add((word, form.get(word), root, n, len(found[word]), counts[form[word]] if word in form else None))
    got = group_variants(rows(spark, docs), times=3, damage_one_in=5, leaf_words=leaf_words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == want
    assert len(form) > 20 and any(form.get(f) for f in form.values())


def test_one_edit():
    assert one_edit_apart(b"abcdefg", b"abcdefgh") and one_edit_apart(b"xabcdefg", b"abcdefg") and one_edit_apart(b"abc", b"axc")
    assert not one_edit_apart(b"abc", b"abc") and not one_edit_apart(b"abc", b"acb") and not one_edit_apart(b"abc", b"abcde")


def test_words_are_counted_without_damage(spark):
    got = count_words(rows(spark, [(1, "Letters LETTERS letter"), (2, "letters")]))
    assert [tuple(r) for r in got.collect()] == [("letters", 3)]


def test_alignment_equals_a_walk_over_both_sides(spark):
    texts = ["The cat, the hat: naïve café 🙂!", "the the the", " two  spaces\nand a line", "", None, "<|endoftext|> and <s>", "ﬁne ½ ™", "a\u0000b\ttab", "日本語の文章", "word " * 3000]
    docs = list(enumerate(texts)) + [(1, texts[1]), (None, "the")]
    both = two_tokenizers(default_tokenizer(), default_pieces())
    links, groups = [], []
    for _, text in docs:
        links.append([])
        groups.append([])
        raw = (" " + text).encode() if text else b""
        a = both.first._tokenizer.encode(raw.decode(), add_special_tokens=False).ids
        b = both.second.encode(text or "")
        if not raw or any(b"".join(of[i] for i in ids) != raw for of, ids in ((both.bytes_a, a), (both.bytes_b, b))):
            groups[-1] = None
            continue
        ends_a, ends_b = np.cumsum([len(both.bytes_a[i]) for i in a]), np.cumsum([len(both.bytes_b[i]) for i in b])
        for i, end in enumerate(ends_a):
            for j, other in enumerate(ends_b):
                if max(end - len(both.bytes_a[a[i]]), other - len(both.bytes_b[b[j]])) < min(end, other):
                    links[-1].append((a[i], b[j]))
                elif other - len(both.bytes_b[b[j]]) >= end:
                    break
        start = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            sides = [",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))]
            groups[-1].append("|".join(sides))
            start = end
        groups[-1] = (len(a), len(b), groups[-1])
    counts = Counter(link for found in links for link in found)
    highest: Counter[int] = Counter()
    for (_, second), n in counts.items():
        highest[second] = max(highest[second], n)
    want = []
    for (doc_id, _), found, sides in zip(docs, links, groups):
        n_a, n_b, parts = sides or (0, 0, [])
        digest = hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else ""
        best = sum(counts[x] == highest[x[1]] for x in found)
        want.append((doc_id, n_a, n_b, len(parts), len(found), best, sum(counts[x] for x in found), digest))
    got = align_tokenizers(rows(spark, docs))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(w[1] > 0 for w in want) >= 7


def test_empty_tables_give_empty_results(spark):
    none = rows(spark, [(1, "x")]).where("false")
    assert drop_repeated_lines(none).count() == group_variants(none).count() == align_tokenizers(none).count() == 0
    short = rows(spark, [(1, "no long words")])
    assert group_variants(short).count() == 0


def test_jobs_return_digests_of_whole_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    lines = jobs.shared_lines(spark, folder)
    assert lines.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"] and lines.count() == n
    assert jobs.aligned_tokens(spark, folder).count() == n
    assert jobs.spelling_variants(spark, folder).where("root is null or n < 2").count() == 0


def test_rows_of_an_alignment_stay_small_in_a_large_batch():
    pairs, documents = 3 * PART_PAIRS + 1, 500
    one = np.ones(documents, np.int64)
    found = {
        "pairs": np.arange(pairs), "pair_links": np.ones(pairs, np.int32), "links": np.arange(documents * 40, dtype="<i4"), "n_links": 40 * one,
        "doc_id": list(range(documents)), "n_a": one, "n_b": one, "n_groups": one, "groups_sha256": [""] * documents,
    }
    parts, docs = stored_rows(7, found)
    assert [len(p) for p in parts.column("pairs").to_pylist()] == [PART_PAIRS] * 3 + [1]
    assert {len(links) for links in docs.column("links").to_pylist()} == {4 * 40}
    assert set(parts.column("batch").to_pylist() + docs.column("batch").to_pylist()) == {7}
