"""Document changes and search on three small documents, and replay against a plain loop."""

from __future__ import annotations

import json

import pytest

from topuplens.operators import documents as dx
from topuplens.operators import search as sx

# Three small documents made up for the tests.
DOCS = [
    ("store", "books", "1", "1", "es是一个基于lucence的搜索服务器", "es是一个分布式的全文搜索引擎", 1),
    ("blog", "article", "2", "2", "学习大数据方法", "多思考，多看源码", 1),
    ("bolg", "article", "3", "3", "es是java开发的", "es是开源的", 1),
]
SCHEMA = "collection string, doc_type string, doc_key string, id string, title string, content string, version long"
REQ_SCHEMA = ("req_id long, seq long, action string, collection string, doc_type string, doc_key string, "
              "body string, upsert_body string")


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


def keys(df):
    return sorted(r["doc_key"] for r in df.collect())


def test_searches(docs):
    assert keys(sx.search_text(docs, "源码", ["title", "content"])) == ["2", "3"]
    assert keys(sx.search_term(docs, "content", "源")) == ["2", "3"]
    assert keys(sx.search_term(docs, "content", "源码")) == []
    assert keys(sx.search_all_terms(docs, "content", ["源", "码"])) == ["2"]
    assert keys(sx.search_wildcard(docs, "content", "多*")) == ["2"]
    assert keys(sx.search_fuzzy(docs, "title", "lucene", 1)) == ["1"]
    assert keys(sx.search_phrase_prefix(docs, "title", "大数据")) == ["2"]
    assert keys(sx.search_range(docs, "title", "学习", "方法", True, True)) == ["1", "2", "3"]
    assert keys(sx.search_range(docs, "title", "学", "学", True, True)) == ["2"]
    assert keys(sx.search_range(docs, "title", "学", "学", False, False)) == []


def test_wildcard_treats_percent_and_underscore_literally(spark):
    df = spark.createDataFrame([("c", "t", "1", None, None, "ab x86_64", 1)], SCHEMA)
    assert keys(sx.search_wildcard(df, "content", "a?")) == ["1"]
    assert keys(sx.search_wildcard(df, "content", "a*")) == ["1"]
    assert keys(sx.search_wildcard(df, "content", "a_")) == []
    assert keys(sx.search_wildcard(df, "content", "a%")) == []
    # '_' separates tokens, so no token ever holds it.
    assert keys(sx.search_wildcard(df, "content", "x86_*")) == []


def test_batch_search_equals_single_searches(spark, docs):
    reqs = spark.createDataFrame(
        [(1, "text", ["title", "content"], ["源码"], None, None, None, None, None),
         (2, "all_terms", ["content"], ["源", "码"], None, None, None, None, None),
         (3, "wildcard", ["content"], ["*思*"], None, None, None, None, None),
         (4, "fuzzy", ["title"], ["lucene"], None, None, None, None, 1),
         (5, "phrase_prefix", ["title"], ["大数"], None, None, None, None, None),
         (6, "range", ["title"], [], "学", "学", True, True, None),
         (7, "term", ["content"], ["源码"], None, None, None, None, None)],
        "search_id long, kind string, fields array<string>, terms array<string>, lo string, hi string, "
        "include_lo boolean, include_hi boolean, max_edits int",
    )
    got = sorted((r["search_id"], r["doc_key"]) for r in sx.batch_search(docs, reqs).collect())
    assert got == [(1, "2"), (1, "3"), (2, "2"), (3, "2"), (4, "1"), (5, "2"), (6, "2")]


def test_get_documents_reports_found(spark, docs):
    wanted = spark.createDataFrame([("store", "books", "1"), ("blog", "article", "3")],
                                   "collection string, doc_type string, doc_key string")
    got = {r["doc_key"]: r["found"] for r in dx.get_documents(docs, wanted).collect()}
    assert got == {"1": True, "3": False}


def test_upsert_twice(spark, docs):
    body = json.dumps({"title": "new title"}, ensure_ascii=False)
    insert = json.dumps({"id": "6", "title": "t6", "content": "c6"})
    req = [(1, 1, "upsert", "blog", "article", "6", body, insert)]
    once = dx.upsert_documents(docs, spark.createDataFrame(req, REQ_SCHEMA))
    row = once.where("doc_key = '6'").first()
    assert (row["title"], row["content"], row["version"], row["created"]) == ("t6", "c6", 1, True)
    twice = dx.upsert_documents(docs, spark.createDataFrame(req + [(2, 2, "upsert", "blog", "article", "6", body, insert)], REQ_SCHEMA))
    row = twice.where("doc_key = '6'").first()
    assert (row["title"], row["content"], row["version"]) == ("new title", "c6", 2)


def replay(docs: list[tuple], reqs: list[tuple]) -> dict:
    """Requests applied one at a time in seq order: the plain definition."""
    store = {d[:3]: {"id": d[3], "title": d[4], "content": d[5], "version": d[6]} for d in docs}

    def parse(text):
        try:
            v = json.loads(text) if text is not None else None
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    seen = set()
    for r in sorted(reqs, key=lambda r: r[1]):
        if r[0] in seen:
            continue
        seen.add(r[0])
        _, _, action, c, t, k, body, ub = r
        key = (c, t, k)
        m, u = parse(body), parse(ub)
        doc = store.get(key)
        if action == "index" and m is not None:
            store[key] = {f: (None if m.get(f) is None else str(m.get(f))) for f in ("id", "title", "content")}
            store[key]["version"] = doc["version"] + 1 if doc else 1
        elif action in ("update", "upsert") and doc is not None and m is not None:
            for f in ("id", "title", "content"):
                if f in m:
                    doc[f] = None if m[f] is None else str(m[f])
            doc["version"] += 1
        elif action == "upsert" and doc is None and u is not None:
            store[key] = {f: (None if u.get(f) is None else str(u.get(f))) for f in ("id", "title", "content")}
            store[key]["version"] = 1
        elif action == "delete":
            store.pop(key, None)
    return store


def test_apply_requests_equals_plain_replay(spark):
    # Made-up requests exercising every branch: retries, bad JSON, deletes and re-creation.
    docs = [("c", "t", "1", "a", "A", "x", 3), ("c", "t", "2", "b", "B", "y", 1)]
    reqs = [
        (1, 1, "update", "c", "t", "1", '{"title": "T1"}', None),
        (1, 1, "update", "c", "t", "1", '{"title": "T1"}', None),
        (2, 2, "update", "c", "t", "9", '{"title": "nobody"}', None),
        (3, 3, "delete", "c", "t", "2", None, None),
        (4, 4, "update", "c", "t", "2", '{"title": "gone"}', None),
        (5, 5, "upsert", "c", "t", "2", '{"title": "p"}', '{"id": "n", "title": "N", "content": "z"}'),
        (6, 6, "upsert", "c", "t", "2", '{"content": null}', '{"id": "q"}'),
        (7, 7, "index", "c", "t", "3", '{"id": "i3"', None),
        (8, 8, "index", "c", "t", "3", '{"id": "i3", "tags": "x"}', None),
        (9, 9, "update", "c", "t", "3", '{"content": "C3"}', None),
        (10, 10, "index", "c", "t", "1", '{"title": "whole"}', None),
        (11, 11, "get", "c", "t", "1", None, None),
        (12, 12, "delete", "c", "t", "3", None, None),
        (13, 13, "upsert", "c", "t", "4", '{"title": "p"}', '[1, 2]'),
        (14, 14, "upsert", "c", "t", "4", None, '{"title": "late"}'),
    ]
    want = replay(docs, reqs)
    got = dx.apply_requests(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(reqs, REQ_SCHEMA))
    got = {(r["collection"], r["doc_type"], r["doc_key"]): {"id": r["id"], "title": r["title"],
           "content": r["content"], "version": r["version"]} for r in got.collect()}
    assert got == want


def test_apply_requests_on_tables_equals_plain_replay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/doc_store.parquet")
    reqs = spark.read.parquet(f"{sf001}/doc_requests.parquet")
    want = replay([tuple(r) for r in docs.select(*dx.DOC_COLUMNS).distinct().collect()],
                  [tuple(r) for r in reqs.select("req_id", "seq", "action", "collection", "doc_type", "doc_key",
                                                  "body", "upsert_body").collect()])
    got = {(r["collection"], r["doc_type"], r["doc_key"]): {"id": r["id"], "title": r["title"],
           "content": r["content"], "version": r["version"]} for r in dx.apply_requests(docs, reqs).collect()}
    assert got == want


def test_tokens_use_simple_lower_case(spark):
    from topuplens.functions.text import tokens

    row = spark.createDataFrame([("İSTANBUL ΟΔΟΣ 学习Data2031_x",)], "t string").select(tokens("t").alias("k")).first()
    assert row["k"] == ["istanbul", "οδοσ", "学", "习", "data2031", "x"]


def test_bodies_must_be_whole_objects(spark):
    # Made-up bodies: text after the object spoils it; a number becomes its text.
    rows = spark.createDataFrame([('{"id": "1"} junk',), ('{"id": 5, "title": null}',), ("[]",), (None,)], "b string")
    assert [r["m"] for r in rows.select(dx.body_map("b").alias("m")).collect()] == [
        None, {"id": "5", "title": None}, None, None]
