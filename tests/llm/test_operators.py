"""Each operator against a brute-force version, an exact round trip or held-out
accuracy, with odd rows.  All texts, chats and vectors are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (chat_format, chunked_bpe, components, embedding_dedup, html_extraction, language_id, ngram_join,
                          source_mixing, toxicity, url_trust, vector_graph)

WORDS = "stone river cloud lamp tree glass paper wind chair road salt bread window green seven under light".split()


def documents(spark, rows):
    """Rows (doc_id, text) as documents with a column that clashes with results."""
    return spark.createDataFrame([(i, t, "en", "a", 0, 9) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, component_id int")


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


def smallest_linked(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_documents(spark):
    rng = random.Random(1)
    rows, passage = [(0, None), (1, ""), (2, " \n "), (3, "One two"), (4, "one TWO"), (5, "É é"), (6, "é é")], sentence(rng, 60)
    for family in range(6):
        base = sentence(rng, rng.choice([8, 40, 300])).split()
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, 2 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, sentence(rng, 40) + " " + passage) for i in range(12)]
    rows.append((len(rows), "long " * 50_000 + sentence(rng, 5000)))
    sets = {i: shingle_set(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = {r.doc_id: r for r in ngram_join.near_duplicates(documents(spark, rows)).collect()}
    assert {i: r.component_id for i, r in found.items()} == smallest_linked(sets, links)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_stock_sentences_make_no_crowd(spark):
    """Texts of the same stock sentences: compared by few hashes, not by whole texts."""
    rng = random.Random(12)
    stock = [sentence(rng, 30) for _ in range(60)]
    rows = [(i, " ".join(rng.sample(stock, 12))) for i in range(1500)]
    rows += [(1500 + i, rows[i][1] + " one more word") for i in range(5)]
    table = documents(spark, rows)
    sketched = table.mapInArrow(ngram_join._sketches, "doc_id long, n_shingles long, digest binary, shown array<long>")
    groups = ngram_join._candidate_groups(sketched)
    split = ngram_join._split_crowds(groups, table)
    assert groups.groupBy("part").count().agg(F.max("count")).first()[0] > ngram_join.TILE_DOCS
    assert split.agg(F.sum("tiles")).first()[0] < 300
    found = ngram_join.near_duplicates(table)
    assert {r.doc_id: r.component_id for r in found.where("doc_id != component_id").collect()} == {1500 + i: i for i in range(5)}


def test_near_duplicates_read_all_texts_twice_at_most(spark, monkeypatch):
    """Once for their hashes and once to find the texts of groups, also when a group is split."""
    monkeypatch.setattr(ngram_join, "TILE_DOCS", 4)
    rng = random.Random(13)
    near = sentence(rng, 80)
    rows = [(i, f"{near} {i}") for i in range(20)] + [(20 + i, sentence(rng, 80)) for i in range(30)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = documents(spark, rows).select("doc_id", "text").mapInArrow(counted, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(table).collect()}
    assert found == {i: 0 if i < 20 else i for i in range(50)}
    assert read.value <= 2 * len(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}


def test_chunked_encoding_equals_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    pieces = [" ", "  ", "\n", "a", "ß", "漢", "😀", "!", "<|endoftext|>", "'s", "12", "\x1c", " ", "word", "\r\n"]
    shared = sentence(rng, 900)
    texts = [None, "", " ", "x" * 5000, shared, "new start " + shared, *("".join(rng.choices(pieces, k=rng.randint(1, 3000))) for _ in range(30))]
    rows = documents(spark, list(enumerate(texts)))
    ids = {r.doc_id: r.ids for r in chunked_bpe.encode(rows).collect()}
    digests = {r.doc_id: r for r in chunked_bpe.encoding_digests(rows).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want
        assert digests[i].n_tokens == len(want)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(0, 60)) if i % 9 else None, rng.choice(["a", "a", "a", "b", "é", None])) for i in range(400)]
    rows.append((400, "few words here", "tiny"))
    taken = source_mixing.take_words(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    taken["source"] = taken.doc_id.map({i: str(s) for i, _, s in rows})
    sums = taken.groupby("source").agg(size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sums["size"] == sums.source_size).all() and ((sums.taken - sums.target).abs() <= 0.5).all()
    assert abs(sums.target.sum() - sums["size"].sum()) < 1e-6
    assert sums.target["tiny"] == 9 and (taken.taken <= 3 * taken["size"]).all()
    free = sums.drop("tiny")
    free = free[free.target < 3 * free["size"] - 1e-6]
    weights = {"a": 1, "b": 2, "tiny": 3, "é": 1, "None": 2}  # in code-point order, null last
    assert np.ptp([row.target / weights[s] for s, row in free.iterrows()]) < 1e-6


def test_repeated_rows_and_missing_ids(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 50) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts[:10])] + [(3, texts[3])] * 4 + [(None, texts[10])] * 3 + [(None, texts[11]), (5, "~ " + texts[5])]
    table = documents(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns and kept.where("doc_id is null").count() == 0
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    assert sorted(r.text for r in source_mixing.mix_documents(table).collect()) == sorted(texts)


def test_log_without_conversation_ids(spark):
    rows = [(2**60, 1, "user", "a"), (2**60 + 1, 1, "user", "b"), (None, 1, "user", "c"), (None, 2, "user", "d"), (0, 1, "user", "e")]
    table = spark.createDataFrame(rows, "conv_id long, seq long, role string, text string").coalesce(1)
    found = {r.conv_id: [t for _, t in chat_format.read_turns(r.formatted)] for r in chat_format.format_conversations(table).collect()}
    assert found == {2**60: ["a"], 2**60 + 1: ["b"], None: ["c", "d"], 0: ["e"]}


def test_corpus_from_end_to_end(spark, sf001, tmp_path):
    """All stages over whole tables, with repeated, null and empty rows added."""
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", "web", 0), (10**9, " ", None, None, 1)], table.schema)
    table.unionByName(table.limit(20)).unionByName(odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    copies = found.groupBy("doc_id").agg(F.count("*").alias("copies"), F.count_distinct("ids").alias("texts"))
    assert found.columns == ["doc_id", "ids"] and found.where("size(ids) = 0 or doc_id is null").count() == 0
    assert copies.where("copies > 3 or texts > 1").count() == 0
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert found.join(labels.where("toxic = 1"), "doc_id").count() <= 0.05 * found.count()
    kept = table
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, sf001)
    clean = table.join(labels.where("toxic = 0"), "doc_id", "left_semi").where("text rlike '[A-Za-z]'")
    assert clean.join(kept, "doc_id", "left_anti").count() <= 0.02 * clean.count()


def test_mix_is_the_same_again(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    take = lambda rows: {r.doc_id: r.taken for r in source_mixing.take_words(rows).collect()}
    assert take(table) == take(table.repartition(13))


def test_conversation_round_trip(spark):
    nasty = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", "<\\|end|>", "[\\INST]", "", "a\nb", "\\", "<|\\|"]
    turns = [("user" if i % 2 else "assistant", t) for i, t in enumerate(nasty)]
    formatted, spans = chat_format.render(turns)
    assert chat_format.read_turns(formatted) == turns
    assert [chat_format.unescape(formatted[s["start"]:s["end"]]) for s in spans] == [t for r, t in turns if r == "assistant"]
    assert formatted.count(chat_format.END) == len(turns) and "[INST]" not in formatted and "</s>" not in formatted
    events = spark.createDataFrame([
        (1, 3, "delta", None, "lo", None), (1, 1, None, "user", "hi", None), (1, 2, "message", "assistant", "hel", None),
        (1, 4, "regenerate", None, None, None), (1, 5, "delta", "assistant", "he", None), (1, 6, "delta", "assistant", "y", None),
        (2, 1, None, "user", "first", None), (2, 2, None, "assistant", "old", None), (2, 3, "edit", None, "second", 1),
        (3, None, None, None, None, None)], "conv_id long, seq long, kind string, role string, text string, target long")
    rows = {r.conv_id: chat_format.read_turns(r.formatted) for r in chat_format.format_conversations(events).collect()}
    assert rows == {1: [("user", "hi"), ("assistant", "hey")], 2: [("user", "second")], 3: [("", "")]}


def vectors(spark, n=1500, size=24):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((n, size)).astype(np.float32)
    x[::7] = x[0] + rng.standard_normal((len(x[::7]), size)) * 0.25
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(n, None), (n + 1, [0.0] * size), (n + 2, [float("nan")] * size), (n + 3, [None] * size), (n + 4, [])]
    return x.astype(np.float64), spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")


def test_vectors_with_repeated_and_missing_ids(spark):
    near, far = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0]
    rows = [(2**60 + 1, near), (2**60 + 2, near), (2**60 + 3, far), (2**60 + 3, far), (2**60 + 3, None), (None, near), (5, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for tile in (1, 3, 100):  # some tiles stay empty
        found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(table, tile=tile).collect()}
        assert found == {5: (2, 5), 2**60 + 1: (2, 5), 2**60 + 2: (2, 5), 2**60 + 3: (0, 2**60 + 3)}
    found = vector_graph.nearest(table.where("vec_id = 5"), *vector_graph.build_index(table), 9).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 2**60 + 1), (2, 2**60 + 2), (3, 2**60 + 3)]


def test_embedding_groups_against_brute_force(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = embedding_dedup.near_duplicates(table, tile=400).toPandas().set_index("vec_id").sort_index()
    assert found.n_links.tolist() == [*linked.sum(1), 0, 0, 0, 0, 0]
    group = smallest_linked(range(len(x) + 5), np.argwhere(linked).tolist())
    assert found.component_id.tolist() == [group[i] for i in range(len(x) + 5)]


def test_vector_search_recall(spark):
    x, table = vectors(spark)
    index, shards = vector_graph.build_index(table, shard=600)
    found = vector_graph.nearest(table.where("vec_id % 20 = 0"), index, shards, 10).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        assert sorted(rows["rank"]) == list(range(1, 11)) and query not in set(rows.vec_id)
        assert np.allclose(rows.score, score[rows.vec_id])
        hits += len(set(rows.vec_id) & set(np.argsort(-score)[:10]))
    assert found.query_id.nunique() == 75 and hits >= 0.9 * 750


def test_vector_search_finds_copies(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((2400, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[1200:] = np.repeat(x[:30], 40, 0)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = vector_graph.nearest(table.where("vec_id < 30"), *vector_graph.build_index(table), 20).toPandas()
    for query, rows in found.groupby("query_id"):
        assert rows.sort_values("rank").vec_id.tolist() == list(range(1200 + 40 * query, 1220 + 40 * query))
    assert found.query_id.nunique() == 30


def test_languages_held_out(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 + 3!"), (-4, "—")], "doc_id long, text string")
    found = language_id.identify_languages(table.unionByName(odd, allowMissingColumns=True))
    right = found.where("held_out").join(table.select("doc_id", "lang"), "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95
    assert {(r.lang_pred, r.score) for r in found.where("doc_id < 0").collect()} == {("und", 0.0)}


def test_foreign_texts_are_dropped(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
               "Все люди рождаются свободными и равными в своем достоинстве и правах.",
               "xqj vkzw pqgh zzkt wvxq jjhk qpwz kxv bqzj wqkx", None, "12 + 3!"]
    rows = table.unionByName(spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)], table.schema))
    kept = language_id.keep_identified(rows, language_id.train(table), language_id.learn_known(table))
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in table.where("text rlike '[A-Za-z]'").collect()}


def test_toxicity_on_unseen_documents(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 80) + (" you vile wretch" * (1 + i % 3) if i % 5 == 0 else "") + " " + sentence(rng, 30)) for i in range(600)]
    table = documents(spark, rows + [(600, None), (601, "")])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    found = toxicity.score_toxicity(table, model).where("doc_id >= 400")
    assert {r.doc_id for r in found.where("toxic").collect()} == set(range(400, 600, 5))
    kept = toxicity.keep_clean(table, model)
    assert kept.columns == table.columns and kept.where("doc_id % 5 = 0 and doc_id < 600").count() == 0
    # Over 1 MB each: made-up words of letters that the toxic phrase lacks, alone and around it.
    long = " ".join("".join(rng.choices("abdfgjkmnpqsxz", k=6)) for _ in range(180_000))
    texts = documents(spark, [(1, long), (2, long + " you vile wretch you vile wretch " + long)])
    assert [r.doc_id for r in toxicity.keep_clean(texts, model).collect()] == [1]
    nothing = toxicity.train(table, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(table, nothing).where("toxic").count() == 0


def test_urls_by_rule_and_by_links(spark):
    link = lambda *hosts: "".join(f'<p><a class="x" href="https://{h}/y">z</a>' for h in hosts)
    pages = [(1, "https://A.org/x?q", link("good.net")), (2, "http://example.org/es/1", None), (3, "http://www.example.org/en/12", ""),
             (4, "http://bad.com/de/", ""), (5, "https://friend.net/a#b", link("bad.com", "bad.com")), (6, "https://good.net/", link("x.net")),
             (7, None, None), (8, "no address", ""), (9, "http://notorg/", ""), (10, "http://x.org", "")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("example.org", "/es/1", "example.org/es/", "block"),
        3: ("www.example.org", "/en/12", "example.org/en/1", "block"), 4: ("bad.com", "/de/", "com/de/", "block"),
        5: ("friend.net", "/a", None, "block"), 6: ("good.net", "/", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("notorg", "/", None, "allow"), 10: ("x.org", "", None, "allow")}


def test_ranks_against_power_iteration(spark):
    rng = np.random.default_rng(4)
    hosts, weights = 12, rng.integers(0, 4, (2, 12, 12)) * (rng.random((2, 12, 12)) < 0.3)
    seeds = {("trust", 0): 3, ("trust", 5): 1, ("distrust", 7): 2}
    kinds = ("trust", "distrust")
    links = [(kinds[k], f"h{a}", f"h{b}", int(weights[k, a, b])) for k in range(2) for a in range(hosts) for b in range(hosts)
             if a != b and weights[k, a, b]]
    found = url_trust.spread(spark.createDataFrame(links, "kind string, source string, target string, links long"),
                             spark.createDataFrame([(k, f"h{h}", n) for (k, h), n in seeds.items()], "kind string, host string, weight long"))
    found = {(r.kind, r.host): r["rank"] for r in found.collect()}
    for k, kind in enumerate(kinds):
        w = weights[k] * (1 - np.eye(hosts))
        share = w / np.maximum(w.sum(1, keepdims=True), 1)
        start = np.array([seeds.get((kind, h), 0) for h in range(hosts)], float)
        start /= start.sum()
        rank = start
        for _ in range(300):
            rank = url_trust.DAMPING * rank @ share + (1 - url_trust.DAMPING) * start
        got = np.array([found.get((kind, f"h{h}"), 0) for h in range(hosts)])
        assert ((got > 0) == (rank > 0)).all() and np.abs(got - rank).max() < 1e-3


def test_distrust_reaches_far_hosts(spark):
    hosts = [f"h{i}.net" for i in range(25)] + ["bad.com"]
    pages = [(i, f"http://{h}/de/", f'<a href="http://{to}/">z</a>') for i, (h, to) in enumerate(zip(hosts, hosts[1:]))]
    found = url_trust.judge_pages(spark.createDataFrame([*pages, (25, "http://bad.com/de/", "")], "page_id long, url string, html string"))
    assert {r.verdict for r in found.collect()} == {"block"}


def test_main_text_of_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    network = html_extraction.train(pages)
    odd = spark.createDataFrame([(-1, "u", None), (-2, "u", ""), (-3, "u", "<p"), (-4, "u", "<script>x")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(pages.unionByName(odd), network).collect()}
    assert [found[i] for i in (-1, -2, -4)] == ["", "", ""]
    for page in pages.collect():
        blocks = html_extraction.blocks(page.html)
        assert found[page.page_id] == " ".join(b.text for b in blocks if html_extraction.marked_main(b))


def test_main_text_without_article_markup(spark, sf001):
    """Pages laid out by hand, with a long one among short ones."""
    network = html_extraction.train(spark.read.parquet(f"{sf001}/pages.parquet"))
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">About us</a></li></ul>'
    story = ["The bridge opens again", "After two years of work the old bridge carries traffic again.",
             "What has changed", "Its deck is wider now, and both paths have rails.", "Trams will follow in the autumn of next year."]
    body = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*story)
    end = "<footer><p>All rights reserved</p></footer>"
    pages = [f"<html><body><nav>{menu}</nav><div>{body}</div>{end}</body></html>",
             f"<html><body><header>{menu}</header><div><div>{body}</div></div>{end}</body></html>",
             "<html><body><div><table>" + "<tr><td>Cell</td></tr>" * 100_000 + "</table></div></body></html>"]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(table, network).collect()}
    assert found[0] == found[1] == " ".join(story)
    assert set(found[2].split()) <= {"Cell"}


def test_text_after_open_head_and_empty_svg():
    texts = lambda page: [b.text for b in html_extraction.blocks(page)]
    assert texts("<html><head><title>t</title><meta charset=utf-8><style>s</style><body><p>one<p>two") == ["one", "two"]
    assert texts("<head><title>t</title><p>one</p>") == ["one"]
    assert texts('<p>one <svg class="a>b" width="1"/> two</p><svg><text>no</text></svg><p>three') == ["one two", "three"]


def test_network_learns_from_rare_marks(spark):
    plain = [(i, "u", f"<body><div><p>Some plain text {i}.</div>") for i in range(400)]
    marked = (400, "u", "<body><nav>Menu</nav><ARTICLE><p>The text that counts.</ARTICLE><footer>End</footer>")
    table = lambda rows: spark.createDataFrame(rows, "page_id long, url string, html string")
    assert html_extraction.train(table([*plain, marked]), sample=2) is not None
    with pytest.raises(Exception, match="no page marks an article"):
        html_extraction.extract_main_text(table(plain)).collect()


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert ngram_join.near_duplicates(docs).count() == 0
    assert source_mixing.take_words(docs).count() == 0
    assert chunked_bpe.encode(docs).count() == 0
    assert language_id.identify_languages(docs).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicates(none).count() == 0
    assert vector_graph.nearest(none, *vector_graph.build_index(none), 5).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extraction.extract_main_text(pages).count() == 0
    assert url_trust.judge_pages(pages).count() == 0
