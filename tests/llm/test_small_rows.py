"""Corpus operators on small hand-built rows, against brute force, exact round trips and planted cases."""

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ampere.llm import (decontamination, edit_embedding, language, licences, main_text, ngram_filter, packing, passages,
                        simhash, token_files)
from ampere.llm.queries import language_vocabulary
from ampere.llm.tables import components
from ampere.llm.token_ids import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, id string, start long, node long, row long, batch string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


TEXTS = [
    words(1, 120), words(1, 120), words(1, 119) + " changed", None, "", "  a  b\n c ", words(2, 9_000), words(3, 60),
    words(4, 30) + " " + words(5, 55) + " " + words(6, 30), words(7, 25) + " " + words(5, 55), "é ß 日本 \U0001F600", "one",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with further columns named like the operators' own."""
    return spark.createDataFrame([(3 * k, t, "x", 1, 2, 3, None) for k, t in enumerate(TEXTS)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def true_ids():
    return [np.append(encoder(tokenizer_file())._ids(t or ""), 0).astype("<u4") for t in TEXTS]


def test_piecewise_ids_equal_those_of_whole_texts():
    mixed = [*TEXTS, " a", "a ", "a \n b", "x's 's", "<|endoftext|> a", "a,, b"]
    one = encoder(tokenizer_file())
    assert one.encode(mixed) == [one._ids(t or "").tobytes() for t in mixed]


def test_ids_around_line_ends_and_punctuation_equal_those_of_whole_texts():
    rng, one = random.Random(5), encoder(tokenizer_file())
    parts = ["a", "The", " ", " ", "\n", "\n", "\n\n", "\t", "\r\n", ".", "***", "'s", "'", "é", "日本", "12", "_", "\x1c", "\u00a0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5_000)]
    assert one.encode(texts) == [one._ids(t).tobytes() for t in texts]


def test_packing_keeps_every_token_without_gaps(docs, none):
    pieces = packing.cut_documents(docs, "doc_id", "text", tokenizer_file(), 100)
    rows = packing.pack(pieces, capacity=100).toPandas().sort_values(["id", "piece"])
    for k, ids in enumerate(true_ids()):
        mine = rows[rows["id"] == 3 * k]
        assert b"".join(mine["ids"]) == ids.tobytes() and (mine["length"][1:] == 100).all()
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert list(one["offset"]) == [0, *np.cumsum(one["length"])[:-1]] and one["length"].sum() <= 100
    assert rows["sequence_id"].nunique() <= math.ceil(rows["length"].sum() / 100) + 1
    assert packing.pack(packing.cut_documents(none, "doc_id", "text", tokenizer_file())).count() == 0


def test_packing_leaves_other_columns_alone(spark):
    rows = spark.createDataFrame([(k, k % 7 + 1, "x" * k, k, None) for k in range(200)], "_row long, length long, _part string, _length long, _n string")
    found = packing.pack(rows.repartition(5), capacity=16)
    assert sorted(found.select(*rows.columns).collect()) == sorted(rows.collect())
    for _, one in found.toPandas().sort_values("offset").groupby("sequence_id"):
        assert list(one["offset"]) == [0, *np.cumsum(one["length"])[:-1]] and one["length"].sum() <= 16


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_tokens(docs, "doc_id", "text", tokenizer_file(), f"{tmp_path}/tokens")
    rows = token_files.read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [(r["id"], bytes(r["ids"])) for r in rows] == [(3 * k, t.tobytes()) for k, t in enumerate(true_ids())]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]


def test_large_ids_stay_exact_beside_a_null_id(spark, tmp_path):
    ids = [2**60 + 1, None, 2**60 + 3]
    rows = spark.createDataFrame([(i, "some words") for i in ids], "doc_id long, text string").coalesce(1)
    token_files.write_tokens(rows, "doc_id", "text", tokenizer_file(), f"{tmp_path}/tokens")
    pieces = packing.cut_documents(rows, "doc_id", "text", tokenizer_file())
    for found in (token_files.read_tokens(spark, f"{tmp_path}/tokens"), pieces):
        assert {r["id"] for r in found.select("id").collect()} == set(ids)


@pytest.mark.parametrize("size, top", [(0, 1), (1, 2**32 - 1), (4096, 2), (9000, 40000), (5000, 2**32 - 1)])
def test_packed_ids_round_trip(size, top):
    ids = (np.random.default_rng(size).random(size) ** 3 * top).astype(np.uint32)
    data = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(data) == ids).all() and (token_files.unpack_ids(data, 1) == ids[4096:]).all()


def test_simhash_groups_equal_brute_force(docs, none):
    def brute(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints, group = [brute(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j in range(len(TEXTS)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(TEXTS))]
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs, "doc_id", "text").collect()}
    assert got == {3 * k: (prints[k], 3 * group[k]) for k in range(len(TEXTS))}
    assert simhash.near_duplicates(none, "doc_id", "text").count() == 0


def test_fingerprint_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 20)
    monkeypatch.setattr(simhash, "TILE_ROWS", 30)
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (1 << 64) - 1 for b in base for _ in range(8)})
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), "print", 2)
    found = {r["node"]: r["root"] for r in components(links, "a", "b").collect()}
    group = {p: p for p in signed}
    changed = True
    while changed:
        new = {p: min(group[q] for q in signed if ((p ^ q) % 2**64).bit_count() <= 2) for p in signed}
        changed, group = new != group, new
    assert {p: found.get(p, p) for p in signed} == group


def test_repeated_passage_inside_lines_is_found_and_cut(docs, none):
    rows = passages.repeated_passages(docs, "doc_id", "text").collect()
    found = {(r["id"], r["kept_id"]) for r in rows}
    assert (27, 24) in found and (3, 0) in found and not {18, 21} & {i for i, _ in found}
    assert [(r["first_word"], r["n_words"], r["kept_word"]) for r in rows if r["id"] == 27] == [(25, 55, 30)]
    left = {r["doc_id"]: r["text"] for r in passages.without_repeats(docs, "doc_id", "text").collect()}
    assert left[24] == TEXTS[8] and left[27] == words(7, 25) and 3 not in left and left[6] == "changed"
    assert left[9] is None and left[12] == "" and passages.without_repeats(none, "doc_id", "text").count() == 0


def test_paragraphs_that_differ_at_an_end_are_all_linked(spark):
    rows = []
    for k in range(400):
        own = words(1_000 + k, 16).split()
        other = [[*own[:-1], "last"], ["first", *own[1:]], [*own[1:], "next"], ["before", *own[:-1]]][k % 4]
        rows += [(k, " ".join(own)), (1_000 + k, " ".join(other))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").where("id <> kept_id")
    assert sorted((r["id"], r["kept_id"]) for r in found.collect()) == [(1_000 + k, k) for k in range(400)]


def test_all_similar_paragraphs_of_repeating_words_are_linked(spark):
    rng, texts = random.Random(5), []
    for _ in range(60):
        period = words(rng.random(), rng.randint(6, 13)).split()
        for _ in range(6):  # made up: the same words going round, begun anywhere, some with one word changed
            turn = rng.randrange(len(period))
            text = ((period[turn:] + period[:turn]) * 3)[:16]
            if rng.random() < 0.3:
                text[rng.choice([0, 15])] = "changed"
            texts.append(text)
    sets = [{tuple(t[k : k + 5]) for k in range(12)} for t in texts]
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = passages.paragraphs(rows, "doc_id", "text").checkpoint()
    links = passages.run_links(found).union(passages.similar_links(found.where("sketch is not null").select("node", "sketch")))
    node = {r["id"]: r["node"] for r in found.collect()}
    root = {r["node"]: r["root"] for r in components(links, "node", "low").collect()}
    place = [root.get(node[k], node[k]) for k in range(len(texts))]
    similar = [(a, b) for a in range(len(texts)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(similar) > 300 and all(place[a] == place[b] for a, b in similar)


def test_edited_benchmark_items_are_found(spark, docs, none):
    item = words(50, 40).split()
    edited = " ".join(w if k % 9 else "other" for k, w in enumerate(item))
    tests = spark.createDataFrame([(1, " ".join(item)), (2, words(51, 40)), (3, None), (4, "a")], "item long, text string")
    more = docs.union(spark.createDataFrame([(900, f"{words(8, 50)} {edited}, {words(9, 50)}", *["x", 1, 2, 3, None])], SCHEMA))
    assert [(r["id"], r["item_id"]) for r in decontamination.benchmark_leaks(more, "doc_id", "text", tests, "item", "text").collect()] == [(900, 1)]
    assert decontamination.benchmark_leaks(none, "doc_id", "text", tests, "item", "text").count() == 0
    assert decontamination.benchmark_leaks(docs, "doc_id", "text", tests.where("false"), "item", "text").count() == 0


def test_benchmark_items_with_every_fourth_word_changed_are_found(spark):
    items = [words(500 + k, 40).split() for k in range(50)]
    edited = [" ".join(f"edit{n}" if n % 4 == 3 else w for n, w in enumerate(item)) for item in items]  # made up for the test
    rows = [(k, f"{words(600 + k, 50)} {text} {words(700 + k, 50)}") for k, text in enumerate(edited)]
    tests = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item long, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", tests, "item", "text")
    assert sorted((r["id"], r["item_id"]) for r in found.collect()) == [(k, k) for k in range(50)]


def test_frequent_edited_copies_of_an_item_are_all_found(spark):
    item = words(41, 60).split()
    edited = [f"edit{k}" if k % 7 == 3 else w for k, w in enumerate(item)]  # made up: every seventh word differs
    rows = [(k, " ".join([words(100 + k, 30), *edited, words(200 + k, 30)])) for k in range(40)]
    rows += [(50 + k, " ".join([words(300 + k, 200), *item[:5], words(400 + k, 200)])) for k in range(40)]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, words(42, 50)), (3, " ".join([*item[:5], words(43, 40)]))], "item long, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", tests, "item", "text")
    assert sorted((r["id"], r["item_id"], r["last_word"]) for r in found.collect()) == [(k, 1, 88) for k in range(40)]


def test_rows_with_null_and_repeated_ids_are_judged_by_themselves(spark, tmp_path):
    rows = [(None, words(60 + k, 80)) for k in range(4)] + [(7, words(70 + k, 80)) for k in range(3)]
    copies = [(None, rows[0][1]), (7, rows[4][1]), (9, rows[1][1]), (3, rows[5][1])]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [rows[0], (9, rows[1][1]), rows[2], rows[3], rows[4], (3, rows[5][1]), rows[6]]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
    spark.createDataFrame([(1, rows[2][1]), (2, rows[4][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((r for r in want if r not in (rows[2], rows[4])), key=str)


def test_base_scores_equal_exact_counts(docs, none):
    learn = F.col("doc_id") % 2 == 0
    tokens = {3 * k: [*(t or "").encode().lower().split(), None] for k, t in enumerate(TEXTS)}
    seen = Counter(w for k, t in tokens.items() if k % 2 == 0 for w in t)
    total = sum(seen.values())
    for r in ngram_filter.score_documents(docs, "doc_id", "text", learn).collect():
        mine = tokens[r["doc_id"]]
        want = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in mine)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(seen[w] > 0 for w in mine), total)
        assert math.isclose(r["base_score"], want, rel_tol=1e-9) and r["score"] < 0
    assert ngram_filter.score_documents(none, "doc_id", "text", learn).count() == 0


def test_pairs_seen_once_and_rare_tokens_count_in_the_score(spark):
    rng, common = random.Random(3), words(90, 40).split()
    texts = [" ".join(rng.choice(common) if rng.random() < 0.5 else f"rare{rng.randrange(400)}" for _ in range(60)) for _ in range(80)]
    big = 2**60 + 1  # ids that a 64-bit float can't tell apart
    rows = spark.createDataFrame([(big + k, t) for k, t in enumerate(texts)] + [(None, "a")], "doc_id long, text string")
    learned = [[None, *t.split(), None] for t in texts]
    single, pairs = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in zip(t, t[1:]))
    total, level = sum(single.values()), {n: max(1, 1.5 * 2 ** (n.bit_length() - 1)) if n > 1 else n for n in range(999)}
    trust = min(0.99, (total - len(pairs)) / total)
    found = {r["doc_id"]: r["score"] for r in ngram_filter.score_documents(rows, "doc_id", "text", F.col("doc_id").isNotNull()).collect()}
    assert len(found) == 81 and None in found
    for k, t in enumerate(learned):
        want = sum(math.log10(trust * min(level[pairs[a, b]], single[a]) / single[a] + (1 - trust) * (single[b] + 1) / (total + len(single) + 1))
                   for a, b in zip(t, t[1:]))
        assert abs(found[big + k] - want) < 1  # the filter may take a pair for a more frequent one now and then


def test_filter_returns_quantised_counts():
    hashes = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    counts = np.arange(5000) % 40 + 1
    found = ngram_filter.look_up(ngram_filter.build_part(hashes, counts, 40_000)[None, :], hashes)
    assert (ngram_filter.levels(np.maximum(found, 1)) >= ngram_filter.levels(counts)).all()
    assert (ngram_filter.look_up(ngram_filter.build_part(hashes, counts, 40_000)[None, :], hashes + np.uint64(1)) > 0).mean() < 0.02


def test_languages_of_held_out_texts(spark, docs):
    known = {"en": "the house and the garden of this with that", "de": "das haus und der garten nicht mit einer schönen",
             "fr": "la maison et le jardin des une avec être"}
    rows = [(k, " ".join(random.Random(k).choices(t.split(), k=20)), lang) for k, (lang, t) in enumerate(list(known.items()) * 20)]
    table = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language.learn(table.where("id < 45"), "id", "text", "lang", language_vocabulary())
    got = table.where("id >= 45").select("lang", language.predict(model, F.col("text")).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang_pred"] for r in got)
    odd = {r["doc_id"]: r["p"]["lang_pred"] for r in docs.select("doc_id", language.predict(model, docs["text"]).alias("p")).collect()}
    assert odd[9] == odd[12] == "und" != odd[15]


def test_licence_phrases_and_expressions():
    finder = licences.automaton()
    assert licences.scan("x, CC-BY! y cc by", finder)[:5] == (6, 2, 1, 4, "cc-by")
    assert licences.scan(None, finder) == (0, 0, None, None, "", "", 0.0)
    assert licences.evaluate("GPL-3.0 AND (MIT OR Apache-2.0)") == (["gpl-3.0", "mit", "apache-2.0"], 0.6)
    assert licences.evaluate("MIT OR GPL-2.0 WITH Classpath-exception-2.0")[1] == 0.1
    assert licences.evaluate("AND MIT") is None and licences.evaluate("(MIT") is None
    assert "gpl-3.0" in licences.scan("# SPDX-License-Identifier: GPL-3.0", finder)[5]


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; short", "plain & short"), ("<", "<"), ("<script>x", ""), ("<p>a<b>b</b>c<p>d", "abc d"),
    ("<nav>menu</nav><article><h1>T</h1><p>one<br>two  three</article><footer>f", "T one two three"),
    ("<div class='post'><p>long enough text in here</p><p>and more of it</p></div><div id=comments>no</div>",
     "long enough text in here and more of it"),
    ("<div class='has-sidebar'><article><p>one text of some length</p></article><div class=sidebar>no</div></div>", "one text of some length"),
    ("<div class='widget'><p>one text of some length</p></div><div class='widget'><p>and more of the text</p></div><div class=share>no</div>",
     "one text of some length and more of the text"),
    ("<form id=page><div><p>one text of some length</p><p>and more of it</p></div><div class=search>no</div></form>",
     "one text of some length and more of it"),
    ("<div class=ad>a long notice that says more than the text does</div><article><p>one short text</p></article>", "one short text"),
    ("<article><p>one text of some length, and more</p></article><div id=comments><article>not this</article></div>",
     "one text of some length, and more"),
    ("<div class=post><p>one short post</p></div><div id=comments>" + "<div class=comment><p>a remark, longer than the post</p></div>" * 20 + "</div>",
     "one short post"),
    ("<div class='cookie-notice'><p>a notice that is longer than the text of the page itself</p></div><div><p>one text of some length</p></div>",
     "one text of some length"),
    ("<div><p>one text of some length</p></div><div class=sidebar><p>other texts, and what else there is to be read</p></div>",
     "one text of some length"),
    ("<div class='right-sidebar'><div><p>one text of a page whose theme has a sidebar</p></div></div><p>2024", "one text of a page whose theme has a sidebar"),
    ("<p title=Bob's>one text</p><p>and it's more</p>", "one text and it's more"),
])
def test_main_text(page, text):
    assert main_text.extract(page) == text


@pytest.mark.parametrize("part", ["<a ", '<a b=">" ', "<!", "<b>x", "<div class=ad>x", "<b></i>", "<h1>x<b>"])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    began = time.perf_counter()
    main_text.extract("<p><table>" + part * 40_000)
    assert time.perf_counter() - began < 20


def test_edit_fingerprints(docs, none):
    rows = {r["id"]: r for r in edit_embedding.compare_with_edits(docs, "doc_id", "text").collect()}
    for k, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(k + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        assert rows[3 * k]["edited"] == text[: len(text) - half] + after[:half]
    assert rows[0]["fingerprint"] == rows[3]["fingerprint"] and rows[0]["near_next"] == 1
    assert rows[18]["near_edited"] > 0.3 > rows[18]["near_next"]
    assert edit_embedding.compare_with_edits(none, "doc_id", "text").count() == 0
    assert edit_embedding.edit_distance("kitten", "sitting") == 3
    copies = {r["doc_id"]: r["class_id"] for r in edit_embedding.edited_copies(docs, "doc_id", "text").collect()}
    assert copies == {0: 0, 3: 0, 6: 0}


def test_checksum_of_ids_matches_its_bytes(spark):
    assert spark.sql("select crc32(X'01000000')").first()[0] == zlib.crc32(b"\x01\0\0\0")
