"""Corpus operators against brute force and exact round trips, on small texts made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import (
    contamination, license_names, license_scan, mixing, near_duplicates, nearest, quality, repeated_text, shards, token_totals, url_rules,
)
from cardrisk.llm.components import connected_components
from cardrisk.llm.suffix_order import suffix_order
from conftest import data_root

DOCS = "doc_id long, text string, lang string, source string, rep string, block int"


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random texts, near and exact copies, shared passages, odd and empty texts."""
    rng = random.Random(3)
    found = [" ".join(words(rng, rng.choice([3, 30, 120, 400]))) for _ in range(60)]
    for base in list(found[:30]):
        changed = base.split()
        for _ in range(rng.randrange(3)):
            changed[rng.randrange(len(changed))] = "changed"
        found += [" ".join(changed), base.upper()]
    passage = " ".join(words(rng, 90))
    found += [f"{' '.join(words(rng, 40))} {passage} {' '.join(words(rng, 20))}" for _ in range(5)]
    return [*found, "", None, " \t\n", "one", "one", "Und " * 500, "é" * 700, "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", "r", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def empty(docs):
    return docs.where("false")


def shingle_sets(texts, size):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(found[k:k + size]) for k in range(max(1, len(found) - size + 1))} if found else set())
    return sets


@pytest.mark.parametrize("size, percent, limit", [(4, 85, 2_000_000), (5, 80, 50)])
def test_near_duplicates_match_all_pairs(docs, texts, size, percent, limit, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMPARED_SHINGLES", limit)  # a small limit divides groups into blocks
    sets = shingle_sets(texts, size)
    root, links = list(range(len(sets))), [0] * len(sets)
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs, size, percent).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].n_links) for i in range(len(sets))] == list(zip(map(len, sets), root, links))


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.distinct_documents(docs.union(docs.limit(5)))
    classes = near_duplicates.near_duplicate_classes(docs).select("component_id").distinct()
    assert kept.columns == docs.columns and kept.count() == classes.count()
    assert near_duplicates.distinct_documents(empty(docs)).count() == 0


def test_suffix_order_matches_sorting():
    rng = random.Random(1)
    for _ in range(500):
        symbols = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_order(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("length, piece, kinds", [(60, 1 << 20, 1000), (200, 1 << 10, 1000), (60, 1 << 20, 2)])
def test_repeated_text_matches_every_window(docs, texts, length, piece, kinds, monkeypatch):
    monkeypatch.setattr(repeated_text, "PIECE", piece)
    monkeypatch.setattr(repeated_text, "SORTED_KINDS", kinds)  # a small limit names the ends of shared passages anew
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    got = {r.doc_id: r for r in repeated_text.without_repeated_text(docs, length).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = True
        runs = int((gone[1:] > gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, x in zip(d, gone) if not x)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(d), int(gone.sum()), runs, kept), i
    assert repeated_text.without_repeated_text(empty(docs), length).count() == 0


def test_benchmark_items_match_exact_containment(spark, docs, texts):
    rng = random.Random(5)
    items = [" ".join(t.split()[20:50]) for t in texts if t and len(t.split()) > 60] + [" ".join(words(rng, 30)), "", None, "one", "w1", "changed"]
    items += [" ".join(t.split()[3:3 + n]) for t in texts[:40] if t and len(t.split()) > 9 for n in (2, 4, 5)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = set()
    plain = [re.sub(r"[^\w]+", " ", (t or "").lower()) for t in texts]
    doc_sets = {n: shingle_sets(plain, n) for n in range(1, 6)}
    for i, item in enumerate(items):
        item = re.sub(r"[^\w]+", " ", (item or "").lower())
        n = min(5, len(item.split()))
        want = shingle_sets([item], n)[0] if n else ()
        expected |= {(d, i) for d in range(len(texts)) if want and len(want & doc_sets[n][d]) >= 0.8 * len(want)}
    got = {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, benchmark).collect()}
    assert got == expected and expected
    kept = {r.doc_id for r in contamination.uncontaminated(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in expected}
    assert contamination.contained_items(docs, benchmark.where("false")).count() == 0


def test_punctuation_beyond_ascii_does_not_hide_items(spark):
    item = 'He said: "It\'s late - go home now, all of you", and left the old house at once.'
    copy = "Then … he said: “It’s late — go\u00a0home now, all of you”, and left the old\u2003house at once…"
    docs = spark.createDataFrame([(1, copy), (2, "he said something else about the old house, and left it there for good")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.containment) for r in contamination.contained_items(docs, benchmark).collect()] == [(1, 7, 1.0)]


def test_mixture_keeps_all_and_respects_limits(docs):
    mixed = mixing.mixed(docs, most_repeats=2.0, details=True)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.count()
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mixing.mixed(empty(docs)).count() == 0


@pytest.mark.parametrize("limits", [{"most_repeats": 1.4}, {"most_repeats": 2.5}, {"most_repeats": None, "entropy": 1.3}])
def test_small_sources_get_their_weight(spark, limits):
    rng = random.Random(10)
    sizes = {"large": 3000, "middle": 700, "small": 90, "tiny": 40}
    rows = [(f"{source}{k}", source, " ".join(["word"] * rng.randint(5, 30))) for source, n in sizes.items() for k in range(n)]
    mixture = mixing.mixed(spark.createDataFrame(rows, "doc_id string, source string, text string"), details=True, **limits)
    found = mixture.groupBy("source").agg(F.sum(mixing.word_count()).alias("n"), F.max("weight").alias("weight"), F.max("repetition").alias("most"),
                                          F.count_distinct("doc_id").alias("documents")).collect()
    total = sum(r.n for r in found)
    assert {r.source: r.documents for r in found} == sizes and max(r.most for r in found) > 1
    for r in found:  # but for half a document
        assert abs(r.n / total - r.weight) < 20 / total + 0.003 * r.weight, r


def test_exponent_meets_entropy_and_repeats(spark):
    shares = spark.createDataFrame([("a", 0.7), ("b", 0.2), ("c", 0.1), ("d", 0.0)], "source string, share double")
    p = np.array([0.7, 0.2, 0.1])

    def entropy(a):
        w = p ** a / (p ** a).sum()
        return -(w * np.log(w)).sum()

    assert entropy(mixing.mixing_exponent(shares, entropy=1.0)) == pytest.approx(1.0, abs=1e-4)
    assert 7 ** (1 - mixing.mixing_exponent(shares, most_repeats=3.0)) == pytest.approx(3.0, abs=1e-4)
    assert mixing.mixing_exponent(shares, entropy=2.0) == 0.0 and mixing.mixing_exponent(shares, most_repeats=10.0) == 0.0


def test_weight_changes_move_only_into_gaining_parts(spark):
    old, heavy, more = [1.0] * 40, [1.0] * 7 + [3.0] + [1.0] * 32, [1.0] * 41
    keys = spark.range(20000).withColumn("region", F.lit(0))
    for weights, name in ((old, "a"), (heavy, "b"), (more, "c")):
        keys = shards.with_shard(keys, weights, "id", name)
    rows = keys.collect()
    assert {r.c for r in rows if r.a != r.c} == {40} and 350 < sum(r.c == 40 for r in rows) < 650  # a region of its own
    moved = [(r.a, r.b) for r in rows if r.a != r.b]
    assert 0 < len(moved) < 3000
    for a, b in moved:  # into the region, within it into the rack, and within that to the shard
        assert b // 20 == 0 and (a // 20 == 1 or b // 4 == 1) and (a // 4 != 1 or b == 7)
    for name, weights in (("a", old), ("b", heavy)):
        sizes = Counter(r[name] for r in rows)
        assert all(abs(sizes[k] - 20000 * w / sum(weights)) < 5 * (20000 * w / sum(weights)) ** 0.5 for k, w in enumerate(weights))
    with pytest.raises(ValueError):
        shards.with_shard(keys, [0.0], "id", "d")
    assert {r.d for r in shards.with_shard(keys, [0.0, 2.0, 0.0], "id", "d").select("d").distinct().collect()} == {1}


def test_sizes_and_checksums_of_sharded_documents(spark, docs, texts, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in shards.shards_of_documents(spark, scratch_dir).collect()}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        assert (found[k].size, found[k].text_crc32) == (len(data) + 16, zlib.crc32(data)) and found[k].grown_shard in (found[k].shard, 40)


def test_slots_have_no_gaps(docs, monkeypatch):
    monkeypatch.setattr(shards, "NUMBERED_DOCUMENTS", 5)
    rows = shards.sharded(docs.union(docs.limit(9)), [1.0] * 4).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count() + 9 and all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_url_rules_and_aliases(spark):
    rows = [(1, "https://WWW.Example.com/en/1?x", ""), (2, "http://example.com/en/1", ""), (3, "http://a.example.com/de", ""), (4, "http://a.net/es/5#top", ""),
            (5, None, None), (6, "no url", ""), (7, "http://com", ""), (8, "http://x.org/old", '<LINK href="/new" rel=canonical>'),
            (9, "http://x.org/new", '<meta http-equiv="refresh" content="0; url=http://a.net/fr/1">'), (10, "http://y.org/a", "<link rel='canonical' href='http://b.com/'>"),
            (11, "http://y.org/b", "<link rel='canonical' href='http://y.org/a'>"), (12, "http://a.net/es/9", "<link rel='canonical' href='http://y.org/a'>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged(pages, url_rules.page_links(pages)).collect()}
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow") and got[2][2:] == ("example.com/en/", "block")
    assert got[3][2:] == ("com/", "allow") and got[4] == ("a.net", "/es/5", "net/es/", "block")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7] == ("com", "", None, "allow")
    assert got[8][2:] == got[9][2:] == (None, "block")  # aliases of a blocked page
    assert got[10][2:] == got[11][2:] == (None, "allow") and got[12][2:] == ("net/es/", "block")  # an allow outranks the group's block, not the page's own rule


def test_links_lead_where_browsers_go(spark):
    cases = [("http://x.org", "new", "x.org/new"), ("http://z.org/p", "?id=2", "z.org/p?id=2"), ("http://z.org/p?a=1", "#top", "z.org/p?a=1"), ("http://z.org/a/b/c?x", "../d", "z.org/a/d"),
             ("http://z.org/a/b/", "./d/../e?y=/../", "z.org/a/b/e?y=/../"), ("http://z.org/a", "/../..", "z.org/"), ("http://z.org/a/b", "..", "z.org/"), ("http://Z.org/a", "//Y.org", "y.org/"),
             ("http://z.org/a", "HTTPS://Y.org/B#c", "y.org/B"), ("http://z.org/a", "mailto:a@b.org", None), ("no url", "a", None), (None, "b", None), ("http://z.org/a/", ".hidden", "z.org/a/.hidden")]
    found = spark.createDataFrame(cases, "url string, link string, target string").select("url", "link", "target", url_rules.target_address(F.col("url"), F.col("link")).alias("got"))
    assert [(r.url, r.link, r.got) for r in found.collect()] == [(url, link, target) for url, link, target in cases]


def test_an_address_without_path_is_the_same_page(spark):
    rules = (url_rules.UrlRule("y.org", "/", "block"), url_rules.UrlRule("b.net", "/x", "block"))
    rows = [(1, "http://y.org", ""), (2, "http://y.org/", ""), (3, "http://c.org", '<link rel="canonical" href="http://b.net/x">'), (4, "http://c.org/#top", ""), (4, "http://c.org/#top", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = url_rules.judged(pages, url_rules.page_links(pages), rules).collect()
    assert len(got) == 5 and all(r.verdict == "block" for r in got) and {r.path for r in got} == {"", "/"}
    assert url_rules.judged(pages.where("false"), url_rules.page_links(pages.where("false"))).count() == 0


def test_judged_groups_match_a_search_of_all_links(spark):
    rng = random.Random(12)
    hosts = ["a.com", "b.net", "c.org", "www.example.com", "d.example.com"]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['en', 'es', 'x'])}/{k}" for k in range(80)]
    rows = [(k, url, f'<link rel="canonical" href="{rng.choice(urls)}">' if rng.random() < 0.6 else "") for k, url in enumerate(urls)]
    root = list(range(80))
    for k, _, html in rows:
        if html:
            low, high = sorted((root[k], root[urls.index(html.split('"')[3])]))
            root = [low if r == high else r for r in root]

    def rule(url):
        host, _, path = url.removeprefix("http://").partition("/")
        fits = [r for r in url_rules.RULES if f".{host}".endswith(f".{r.host}") and f"/{path}".startswith(r.path)]
        return max(fits, key=lambda r: len(r.name)).verdict if fits else None

    expected = {k: rule(url) or min((v for j, other in enumerate(urls) if root[j] == root[k] and (v := rule(other))), default="allow") for k, url in enumerate(urls)}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_rules.judged(pages, url_rules.page_links(pages)).collect()} == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (500, 500), (None, 3), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 160)}, 500: 500, 200: 200, 201: 200}


def test_nearest_vectors_reach_the_exact_ones(spark):
    rng = np.random.default_rng(2)
    data = np.vstack([rng.normal(size=(1500, 16)), np.tile(rng.normal(size=16), (60, 1)), 3 * rng.normal(size=(200, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None]), (9005, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-np.round(scores, 9), kind="stable")[:20]) & set(own.vec_id))
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own.score, data[own.vec_id] @ data[query])
    assert found.query_id.nunique() == 88 and hits >= 0.9 * 20 * 88


def test_license_notices_are_told_apart(spark):
    rows = [(1, "abc\nLicensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.\n"), (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, "a licensed driver"), (4, None), (5, ""), (6, "Licensed under the Apple Licence, Version 9."),
            (7, "This work is licensed under the GNU General Public License, version 7."), (8, "license " * 500)]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "Apache-2.0"), (1, "CC-BY-NC-4.0"), (2, "GPL-3.0")]


def test_every_one_of_many_notices_is_found(spark):
    rng = random.Random(9)
    order = [rng.choice(license_scan.NOTICES) for _ in range(300)]
    text, places = "", []
    for name, notice in order:
        text += "\n" + " ".join(words(rng, rng.choice([0, 0, 3, 80]))) + "\n"
        places.append((name, len(text), len(text) + len(notice.rstrip("."))))
        text += notice
    found = license_scan.license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.license, r.begin, r.end) for r in found] == places


@pytest.mark.parametrize("license, notice", [
    ("MIT", "Licensed under the MIT License"), ("Apache-2.0", "Apache License 2.0"), ("BSD-2-Clause", "the 2-clause BSD license"),
    ("GPL-3.0", license_scan.GNU_HEADER.format("General Public License", 3)), ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."), ("GPL", "released under the GNU GPL"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."), ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0"), ("all rights reserved", "Copyright 2020 A. Person. All rights reserved."),
])
def test_usual_notices_in_other_words(license, notice):
    assert [hit[0] for hit in license_scan.NoticeFinder().find(f"Some words.\n{notice}\nMore words.")] == [license]


@pytest.mark.parametrize("text, licenses", [
    ("This program is not released under the GPL.", []), ("In class we compared the GPL with the MIT License.", []), ("Unlike the GPL, the MIT License is short.", []),
    ("This is no longer licensed under the MIT License.", []), ("He wrote about the Apache License 2.0 for years.", []), ("We never said all rights reserved.", []),
    ("Licensed under the Artistic License 2.0.", ["Artistic-2.0"]), ("It is not large. You may use it under the terms of the GNU General Public License version 3.", ["GPL-3.0"]),
    ("License: MIT", ["MIT"]), ("(c) 2020 A. Person, MIT License", ["MIT"]), ("The fonts are available under the SIL Open Font License 1.1, the code is under the MIT License.", ["OFL-1.1", "MIT"]),
])
def test_only_granted_licenses_are_notices(text, licenses):
    assert [hit[0] for hit in license_scan.NoticeFinder().find(f"Some words.\n{text} More words.")] == licenses


@pytest.mark.parametrize("place, license", [
    ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"), ("GPLv3", "GPL-3.0"), ("General Public License", "GPL"), ("General Public License, version 9", None),
    ("Lesser Mozilla Public License 2.0", None), ("CC-BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"), ("Creative Commons Attribution Non-Commercial 4.0", "CC-BY-NC-4.0"),
    ("creativecommons.org/licenses/by-nd/3.0", "CC-BY-ND-3.0"), ("Mozilla Public Licence, v. 1.1", "MPL-1.1"), ("", None),
])
def test_the_best_compressing_name_needs_the_same_wording(place, license):
    assert license_names.license_of(place) == license


def test_every_name_of_a_license_is_found_in_a_notice():
    finder = license_scan.NoticeFinder()
    for license, names, versions in license_names.NAMES[:-1]:
        for name in names:
            for version in versions or [None]:
                hits = [hit[0] for hit in finder.find(f"Some words.\nThis work is licensed under the {name}{f' {version}' if version else ''}.\nMore words.")]
                assert hits == [f"{license}-{version}" if version else license], name


def test_licenses_in_empty_and_very_long_texts(spark):
    long = "word " * 300_000 + "\nReleased under the MIT License.\n" + "under the license " * 20_000
    docs = spark.createDataFrame([(1, long), (2, None)], "doc_id long, text string")
    assert [(r.doc_id, r.license, r.begin) for r in license_scan.license_notices(docs).collect()] == [(1, "MIT", 1_500_001)]
    assert license_scan.license_notices(docs.where("false")).count() == 0


def test_a_standard_text_is_one_notice():
    texts = license_scan.standard_texts()
    finder = license_scan.NoticeFinder(texts=texts)
    for license, text in texts:
        (found, begin, end, *_), = finder.find(f"Some words.\n\nCopyright (c) 2020 A. Person. All rights reserved.\n\n{text}\n\nMore words.")
        assert found == license and end - begin > 0.95 * len(text)


def test_notices_side_by_side_do_not_overlap():
    hits = list(license_scan.NoticeFinder().find("Licensed under Apache-2.0 OR MIT, at your option."))
    assert [h[0] for h in hits] == ["Apache-2.0", "MIT"] and hits[0][2] <= hits[1][1]


def test_token_totals_follow_changes(spark, docs, scratch_dir):
    before = docs.select("source", "lang", F.lit("v1").alias("tokenizer"), F.length(F.coalesce("text", F.lit(""))).cast("long").alias("tokens"), "doc_id")
    after = before.where("doc_id % 5 != 0").withColumn("tokens", F.col("tokens") + F.when(F.col("doc_id") % 4 == 0, 3).otherwise(0))
    totals = token_totals.TokenTotals(spark, f"{scratch_dir}/totals")
    assert totals.read() is None and totals.apply(1, token_totals.changes(None, before))
    assert totals.apply(2, token_totals.changes(before, after)) and not totals.apply(2, token_totals.changes(before, after))
    expected = after.groupBy("source", "lang", "tokenizer").agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
    assert totals.read().exceptAll(expected).count() == 0 and expected.exceptAll(totals.read()).count() == 0


#: A tokenizer made up for the tests: all bytes, and some pairs.
RANKS = "\n".join(f"{base64.b64encode(token).decode()} {rank}" for rank, token in enumerate(
    [bytes([b]) for b in range(256)] + [b"ab", b"aba", b"  ", b" a", "é".encode(), "é".encode() * 2, b"''", b"12", b"\n\n"])).encode()


def test_long_texts_have_the_tokens_of_the_whole(spark, monkeypatch):
    rng = random.Random(11)
    made = ["".join(rng.choices(["ab", "a", "é", " ", "  ", "\n", "'s", "''", "12", "²", "。"], weights, k=600)) for weights in (
        [9] * 11, [9, 9, 9, 0, 0, 0, 0, 0, 0, 0, 1], [1, 0, 0, 30, 30, 9, 0, 0, 0, 0, 0], [0, 0, 0, 0, 0, 0, 1, 9, 9, 9, 9])]
    texts = [*made, "ab" * 700, "", None, " ", "12" * 500]
    docs = spark.createDataFrame([(k, "s", None, t) for k, t in enumerate(texts)], "doc_id long, source string, lang string, text string")
    counts = [sorted(map(tuple, token_totals.token_counts(docs, RANKS, "v1").collect()), key=lambda r: r[0])]
    monkeypatch.setattr(token_totals, "PIECE_CHARACTERS", 50)
    assert len(list(token_totals.pieces(made[0]))) > 10 and "".join(token_totals.pieces(made[0])) == made[0]
    counts.append(sorted(map(tuple, token_totals.token_counts(docs, RANKS, "v1").collect()), key=lambda r: r[0]))
    assert counts[0] == counts[1] and [r[4] for r in counts[0][-4:-1]] == [0, 0, 1]


def test_no_tokenizers_give_no_counts(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert token_totals.token_counts_of_documents(spark, scratch_dir, scratch_dir).count() == 0


def test_quality_of_held_out_documents(spark):
    folder = str(data_root() / "sf0.1")
    scores = quality.quality_scores_of_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held_out = scores.join(labels, "doc_id").where("held_out").select("doc_id", "predicted", "quality").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in held_out)
    assert sum(r.predicted == r.quality for r in held_out) >= 0.97 * len(held_out)


def test_quality_model_counts_repeated_rows_once(spark):
    rows = [(1, "A plain sentence, as people write it."), (2, "%% ## 77 77 77 77"), (3, "Another one that reads well."), (4, "@@ 1 1 1 1 1")]
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0)], "doc_id long, quality int")
    once, often = (quality.train(spark.createDataFrame(r, "doc_id long, text string"), labels) for r in (rows, rows + rows[:1] * 50))
    assert (once.weights == often.weights).all() and once.threshold == often.threshold


def test_quality_of_odd_texts(spark, docs):
    model = quality.train(docs, spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, quality int"))
    assert quality.scored(docs, model).where("quality_score between 0 and 1").count() == docs.count()
    assert quality.good_documents(empty(docs), model).columns == docs.columns
    alone = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.good_documents(docs, alone).count() == docs.count()


def test_stage_digest_is_stable(docs):
    once = sorted(hashlib.sha256(str(tuple(r)).encode()).hexdigest() for r in near_duplicates.distinct_documents(docs).collect())
    again = sorted(hashlib.sha256(str(tuple(r)).encode()).hexdigest() for r in near_duplicates.distinct_documents(docs.repartition(7)).collect())
    assert once == again
