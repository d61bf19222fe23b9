"""Each text operator against a plain version of what it computes, on small rows
made up for the test: nulls, empty and very long texts, ties, repeated rows,
empty tables and columns whose names clash with the operators' own."""

import gc
import hashlib
import itertools
import os
import pickle
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import (
    bpe, decontaminate, fingerprints, html_text, quality, set_links, sharding, shingle_join, signature_forest,
    suffix_dedup, token_files, toxicity,
)
from marketlens.llm.rows import Scratch, map_columns

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")
WORDS = ("river stone lamp quiet copper window seven garden under paper cloud orange little hammer winter coast "
         "bridge yellow candle forest market silver engine planet").split()


def story(seed, n=120):
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{chr(97 + j % 20)}{chr(97 + j // 20)}" for i, j in zip(rng.integers(0, len(WORDS), n), rng.integers(0, 40, n)))


def edited(text, seed, n):
    words = text.split()
    for k, at in enumerate(np.random.default_rng(seed).choice(len(words), n, replace=False)):
        words[at] = f"new{seed}x{k}"
    return " ".join(words)


TEXTS = [None, "", "   ", "one", "one two", story(1), story(1), story(1).upper(), story(2) + " " + story(3), story(3),
         "été naïve 🙂 " + story(4), story(5, 4000), *[edited(story(9), k, k % 4) for k in range(40)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash", 0.5) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, prefix string, score double")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words, similarity, link", [
    (3, 0.9, shingle_join.link_documents), (5, 0.8, shingle_join.link_documents),
    (2, 0.8, signature_forest.link_near_copies), (5, 0.8, signature_forest.link_near_copies)])
def test_linked_documents_match_brute_force(docs, nothing, words, similarity, link):
    sets = [shingles(t, words) for t in TEXTS]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = by_id(link(docs, words, similarity))
    assert [found[k]["component_id"] for k in range(len(sets))] == group
    assert [found[k]["n_shingles"] for k in range(len(sets))] == [len(s) for s in sets]
    assert link(nothing, words, similarity).count() == 0


def test_repeated_strings_match_brute_force(docs, nothing):
    first, expected = {}, {}
    raw = [(t or "").encode() for t in TEXTS]
    for k, body in enumerate(raw):
        gone = bytearray(len(body))
        for i in range(len(body) - 49):
            if first.setdefault(body[i:i + 50], k) < k:
                gone[i:i + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(body, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[k] = (len(body), sum(gone), spans, hashlib.sha256(left).hexdigest())
    found = by_id(suffix_dedup.remove_repeats(docs, keep_text=False))
    assert {k: tuple(r)[1:] for k, r in found.items()} == expected
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_tables_of_repeated_keys_are_sent_in_small_pieces(docs):
    packed = suffix_dedup.repeated_keys(docs.select("doc_id", F.lit(0).alias("mark"), "text"))
    sent = pickle.dumps(packed)
    bits = pickle.loads(sent).values
    assert len(sent) < len(bits) // 50 and len(bits) == 1 << (suffix_dedup.BITS - 3)
    segments = suffix_dedup.Segments([TEXTS[5]])  # two documents have this text
    slots = segments.slots()
    assert ((bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1).all()


def test_keys_that_occur_once_are_not_marked_as_repeated(spark):
    # made up for the test: no two of these texts share a string of 20 characters
    rows = [(k, 0, random.Random(k).randbytes(50_000).hex()) for k in range(40)]
    packed = suffix_dedup.repeated_keys(spark.createDataFrame(rows, "doc_id long, mark int, text string"))
    assert not pickle.loads(pickle.dumps(packed)).values.any()


def test_suffixes_of_a_text_that_ends_in_zero_bytes_are_sorted():
    for text in (b"ab\0\0", b"\0" * 40, b"a\0" * 30 + b"\0"):
        order = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffixes_are_sorted_with_their_common_prefixes():
    data = np.frombuffer(b"abracadabra" * 7 + b"aaaaaaaaaa", np.uint8)
    text = data.tobytes()
    order = suffix_dedup.suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
    assert suffix_dedup.common_prefixes(data, order).tolist() == [0, *shared]


def test_a_key_in_several_shards_has_one_owner_for_each_string():
    bodies = [(w * 50)[:90].encode() for w in ("ab", "abc", "ab", "ba", "abc", "xy")]
    found = suffix_dedup.settle(np.zeros(6, np.int64), bodies, np.array([5, 4, 3, 9, 8, 7]), shard_bytes=100)
    smallest = {}
    for body, k in zip(bodies, [5, 4, 3, 9, 8, 7]):
        for i in range(41):
            smallest[body[i:i + 50]] = min(k, smallest.get(body[i:i + 50], 99))
    assert [list(o) for o in found] == [[smallest[b[i:i + 50]] for i in range(41)] for b in bodies]


def test_leaks_are_found_whole_and_reworded(spark, nothing):
    items = spark.createDataFrame([(k, story(100 + k, 30)) for k in range(20)] + [(50, None), (51, "")],
                                  "item_id bigint, text string")
    texts = {k: story(200 + k, 300) for k in range(60)}
    texts[7] += " " + story(103, 30)
    texts[8] = story(300, 90) + " " + edited(story(104, 30), 1, 4) + " " + story(301, 90)
    rows = spark.createDataFrame([*texts.items(), (900, None), (901, "")], "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(rows, items).collect()}
    assert found == {(7, 3), (8, 4)}
    assert decontaminate.find_leaks(rows, items.where("false")).count() == 0
    assert decontaminate.find_leaks(nothing, items).count() == 0


def test_leaks_of_long_items_are_found(spark):
    lengths = [48, 49, 60, 100, 200, 300, 600]
    items = [(k, " ".join(f"{WORDS[k]}x{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n))) for k, n in enumerate(lengths)]
    texts = [(k, story(400 + k, 200 + k) + " " + (items[k][1] if k < len(items) else "") + " " + story(500 + k, 200))
             for k in range(40)]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"),
                                     spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["common"]) for r in found) == [(k, k, 1.0) for k in range(len(items))]


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark, nothing):
    rows = spark.range(3000).selectExpr("id doc_id", "cast(id as string) text").union(spark.sql("select 5L, null"))
    placed = sharding.shard_documents(rows, 24).toPandas()
    assert set(placed.loc[placed["shard"] != placed["grown_shard"], "grown_shard"]) == {24}
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert placed["size"].min() == 8 and len(placed) == 3001
    assert sharding.shard_documents(nothing, 24).count() == 0


@needs_tokenizers
def test_encoding_equals_the_library(docs, nothing):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, found = Tokenizer.from_file(path), by_id(bpe.encode_documents(docs, path))
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[k]["ids"] == ids
        assert found[k]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(nothing, path).count() == 0


@needs_tokenizers
def test_token_files_give_back_what_was_written(spark, docs, nothing):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    manifest = token_files.write_tokens(docs, token_files.token_folder(spark), path, end_id=2)
    found, start = by_id(token_files.read_tokens(manifest)), 0
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[k]["start"], found[k]["ids"]) == (start, ids)
        assert found[k]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    assert set(by_id(token_files.read_tokens(manifest, [3, 11]))) == {3, 11}
    none = token_files.write_tokens(nothing, token_files.token_folder(spark), path, end_id=2)
    assert token_files.read_tokens(none).count() == 0


@needs_tokenizers
def test_token_files_keep_missing_and_repeated_ids(spark):
    path, big = os.path.join(FOLDER, "byte_bpe_50k.json"), (1 << 60) + 1
    rows = [(big, "b b"), (None, "one"), (7, "z"), (7, "a a a"), (None, None), (big - 1, "c")]
    library = Tokenizer.from_file(path)
    manifest = token_files.write_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                        token_files.token_folder(spark), path, end_id=2)
    found = token_files.read_tokens(manifest).orderBy("start").collect()
    ordered = [(None, ""), (None, "one"), (7, "a a a"), (7, "z"), (big - 1, "c"), (big, "b b")]
    assert [(r["doc_id"], r["ids"]) for r in found] == [
        (k, [*library.encode(t, add_special_tokens=False).ids, 2]) for k, t in ordered]


@pytest.mark.parametrize("ids", [
    [1, 2, 3, 4, 5, None, None], [None, None], [None], [3], [5, 5, 5, 9, None], [*range(-30, 30), None, None, None]])
def test_every_document_is_edited_with_the_next_one(spark, ids):
    rows = [(k, story(n, 9)) for n, k in enumerate(ids)]
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = [(k, hashlib.sha256((a[:len(a) - len(a) // 3] + b[:len(a) // 3]).encode()).hexdigest())
                for (k, a), (_, b) in zip(ordered, ordered[1:] + ordered[:1])]
    found = fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(((r["doc_id"], r["edited_sha256"]) for r in found.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("text", [story(31, 4)[:25], "again " * 500, "ab" * 40, story(32, 3000)])
def test_short_and_repetitive_texts_stay_like_their_edited_copy(text):
    third = len(text) // 3
    one, other = fingerprints.fingerprints([text, text[:-third] + story(33, 1500)[:third]])
    assert 0.4 < fingerprints.likeness(one, other) < 0.9


def test_fingerprints_follow_the_shared_part(docs, nothing):
    found = by_id(fingerprints.fingerprint_documents(docs))
    assert len(found) == len(TEXTS)
    assert found[5]["fingerprint"] == found[6]["fingerprint"] != found[9]["fingerprint"]
    assert 0.5 < found[11]["near_edited"] < 0.85 and found[11]["near_next"] < 0.2
    text, after = TEXTS[11], TEXTS[10]
    third = len(text) // 3
    assert found[11]["edited_sha256"] == hashlib.sha256((text[:-third] + after[:third]).encode()).hexdigest()
    assert fingerprints.fingerprint_documents(nothing).count() == 0


def test_words_put_in_or_left_out_keep_fingerprints_alike():
    words = story(21, 1500).split()
    fewer = [w for k, w in enumerate(words) if k % 33]
    longer = [*words[:750], *story(22, 10).split(), *words[750:]]
    whole, *others = fingerprints.fingerprints([" ".join(w) for w in (words, fewer, longer, words[::-1])])
    less, more, backwards = (fingerprints.likeness(whole, other) for other in others)
    assert less > 0.8 and more > 0.9 and backwards < 0.3


def test_pages_follow_their_hosts_container(spark):
    page = ("<html><body><nav><a href=/>Home</a></nav><div class='post-{0}'><h1>Title {0}</h1><p>First &amp; {0}"
            "<p>Second<br>line</div><div class=comments><p>{1}</p></div><footer>(c)</footer></body></html>")
    rows = [(k, "http://a.example/x", page.format(k, "a long reader comment " * (k == 3) * 20)) for k in range(9)]
    pages = spark.createDataFrame([*rows, (20, None, None), (21, "b", "")], "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_pages(pages).collect()}
    assert found == {**{k: f"Title {k}\nFirst & {k}\nSecond line" for k in range(9)}, 20: "", 21: ""}
    assert html_text.extract_pages(pages.where("false")).count() == 0


@pytest.mark.parametrize("times", [1, 10, 1000])
def test_the_commonest_word_is_counted_in_texts_of_every_length(times):
    found = quality.features("one two two two three four five six seven eight " * times)
    assert found[quality.FEATURES.index("commonest_word")] == 0.3


def test_quality_separates_held_out_junk(spark, nothing):
    good = [(k, story(k), 1) for k in range(300)]
    junk = [(300 + k, " ".join([WORDS[k % 24]] * 80), 0) for k in range(100)]
    rows = spark.createDataFrame([*good, *junk, (900, None, None), (901, "", None)], "doc_id bigint, text string, label int")
    model = quality.train(rows, rows.where("doc_id % 4 > 0").select("doc_id", "label"))
    scores = by_id(quality.score_documents(rows, model))
    column = rows.select("doc_id", quality.score_column(model, rows["text"]).alias("score"))
    assert by_id(column) == scores
    assert min(scores[k]["score"] for k in range(0, 300, 4)) > max(scores[k]["score"] for k in range(300, 400, 4))
    assert 0 <= scores[900]["score"] == scores[901]["score"] <= 1
    assert quality.score_documents(nothing, quality.train(nothing, rows.select("doc_id", "label"))).count() == 0


def test_marginals_match_all_paths():
    tokens, model = toxicity.Tokens(["aa bb cc dd", "", "ee ff", None, "gg"]), toxicity.SpanField()
    model.weights[tokens.slots.ravel()] = np.random.default_rng(0).normal(0, 1, tokens.slots.size)
    model.enter = np.array([0.1, 0.2, 0.6])
    toxic, clean = model.marginals(tokens)
    odds = np.exp(model.weights[tokens.slots].sum(1))
    for k in range(5):
        own = np.flatnonzero(tokens.document == k)
        paths = np.array(list(itertools.product([0, 1], repeat=len(own))))
        weights = np.array([np.prod([model.enter[1 + path[j - 1] if j else 0] * odds[t] if path[j]
                                     else 1 - model.enter[1 + path[j - 1] if j else 0] for j, t in enumerate(own)])
                            for path in paths])
        assert np.allclose(toxic[own], weights @ paths / weights.sum())
        assert np.isclose(clean[k], weights[0] / weights.sum())


def test_insults_too_rare_to_be_cues_are_learned():
    # insults made up for this test, each in few of the toxic texts
    texts = [story(k, 40) + f" grob{chr(97 + k // 4 % 26)}nik" * (k % 4 == 0) * 3 for k in range(600)]
    toxic = np.array([k % 4 == 0 for k in range(600)], float)
    model = toxicity.fit(texts[:400], toxic[:400])
    clean = model.marginals(toxicity.Tokens(texts[400:]))[1]
    assert np.array_equal(clean < 0.3, toxic[400:] > 0)


def test_toxic_spans_are_found_in_unseen_texts(spark, nothing):
    def insult(text, k):  # "grobnik" is an insult made up for this test
        words = text.split()
        return " ".join([*words[:k % 90], "grobnik", *words[k % 90:]])

    rows = [(k, insult(story(k), k) if k % 4 == 0 else story(k), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id bigint, text string, label int")
    model = toxicity.train(table, table.where("doc_id < 300").select("doc_id", "label"))
    found = by_id(toxicity.tag_documents(table, model))
    for k, text, toxic in rows[300:]:
        assert (found[k]["score"] >= 0.7) == bool(toxic)
        assert [text[a:b] for a, b in zip(found[k]["starts"], found[k]["ends"])] == ["grobnik"] * toxic
    assert found[900]["score"] == 0
    assert toxicity.tag_documents(nothing, model).count() == 0


def test_shingle_counts_cover_all_documents(spark):
    docs = spark.range(200_000).selectExpr("id doc_id", "string(id) text")
    assert shingle_join.count_table(docs, 3).sum() == 200_000


def test_candidates_are_ruled_out_only_by_true_differences(spark):
    sets = set_links.shingle_sets([story(9, 200), edited(story(9, 200), 1, 2), story(9, 200) + " " + story(8, 90), story(7, 700)], 3)
    bits = [set_links.set_parity(s) for s in sets]
    assert len({len(b) for b in bits}) > 1
    for a, b in itertools.product(range(len(sets)), repeat=2):
        assert set_links.least_difference(bits[a], bits[b]) <= len(np.setxor1d(sets[a], sets[b]))
    parities = spark.createDataFrame([(k, len(s), b) for k, (s, b) in enumerate(zip(sets, bits))],
                                     "doc_id bigint, size bigint, parity binary")
    pairs = spark.createDataFrame([(a, b, 3) for b in range(4) for a in range(b)], "u bigint, v bigint, likeness bigint")
    assert [r[:2] for r in set_links.plausible(pairs, parities, 0.9).collect()] == [(0, 1)]


@needs_tokenizers
def test_workers_drop_the_encoder_after_its_job(spark, docs):
    def encoders(batches):
        for batch in batches:
            gc.collect()
            held = sum(type(o).__name__ == "WordPairEncoder" for o in gc.get_objects())
            yield [[held] * len(batch[0])]

    assert bpe.encode_documents(docs, os.path.join(FOLDER, "word_bpe_49k.json")).count() == len(TEXTS)
    assert map_columns(spark.range(0, 800, 1, 8), "held int", encoders).agg(F.max("held")).first()[0] == 0


def test_documents_of_overlapping_crowds_are_searched_once(spark):
    class Kept(Scratch):
        tables = {}

        def store(self, df, purpose):
            self.tables[purpose] = super().store(df, purpose)
            return self.tables[purpose]

    own = {k: list(range(1000 * k, 1000 * k + 30)) for k in range(1, 61)}
    own[9] = own[8][1:]  # these two are near copies; the others only share a passage
    sets = spark.createDataFrame([(k, [*range(100), *rest]) for k, rest in own.items()], "doc_id bigint, shingles array<bigint>")
    crowds = [(0, k) for k in own] + [(t, k) for t in range(1, 5) for k in own if 10 * t - 10 < k <= 10 * t + 10]
    listed = spark.createDataFrame([(t, k, len(own[k]) + 100, float(k)) for t, k in crowds],
                                   "token bigint, doc_id bigint, size bigint, common double")
    links = set_links.pivot_links(listed, sets, spark.createDataFrame([], "u bigint, v bigint"), 0.8, Kept())
    assert {tuple(sorted(r)) for r in links.collect()} == {(8, 9)}
    assert Kept.tables["pivot-differences"].count() == len(crowds)
    assert Kept.tables["unsettled-differences"].count() == len(own)
