"""Keyed document tables and bulk change requests.

Documents are keyed by (collection, doc_type, doc_key); the body's own ``id``
is a separate field.  Change requests are applied in ``seq`` order per key.
Instead of replaying requests one by one (a per-key sort that a hot key would
pin to one task), the replay is expressed with per-key aggregates, which Spark
combines map-side:

1. the last delete per key;
2. the first request after it that (re)creates the document;
3. for each field, the last request after that which sets it, and the number
   of applied changes, which gives the version.

A request whose JSON does not parse changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topuplens.config import reliable_checkpoint
from topuplens.functions.values import json_object

DOC_KEY = ("collection", "doc_type", "doc_key")
BODY_FIELDS = ("id", "title", "content")
DOC_COLUMNS = DOC_KEY + BODY_FIELDS + ("version",)

DOC_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), c not in DOC_KEY) for c in DOC_KEY + BODY_FIELDS]
    + [T.StructField("version", T.LongType(), False)]
)

# Sequence number below every real one.
NEVER_SEQ = -(2 ** 62)


def create_collection(spark, target: str, schema=DOC_SCHEMA) -> None:
    """Create an empty document collection at ``target``; fails if it already exists."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(target)


def body_map(c) -> Column:
    """A JSON body as map<string,string>; null unless it is a JSON object.

    Values other than strings, such as numbers, become their JSON text.
    """
    return json_object(c, "map<string,string>")


def distinct_store(docs: DataFrame) -> DataFrame:
    """One row per document key (stored copies are identical)."""
    return docs.select(*DOC_COLUMNS).dropDuplicates(list(DOC_KEY))


def distinct_requests(requests: DataFrame, actions=None) -> DataFrame:
    """Requests with retries collapsed by ``req_id``, optionally of some actions only."""
    reqs = requests
    if actions is not None:
        reqs = reqs.where(F.col("action").isin(list(actions)))
    return reqs.dropDuplicates(["req_id"])


def _body_struct(m: Column) -> Column:
    return F.struct(*[m[f].alias(f) for f in BODY_FIELDS])


def put_documents(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Index requests as a bulk put: per key the highest-seq parsable body replaces the document.

    New keys get version 1 and ``created`` true; replaced keys get old
    version + 1; untouched documents stay with ``created`` false.
    """
    reqs = distinct_requests(requests, ["index"]).withColumn("__m", body_map("body"))
    reqs = reqs.where(F.col("__m").isNotNull())
    latest = reqs.groupBy(*DOC_KEY).agg(
        F.max_by(_body_struct(F.col("__m")), F.col("seq")).alias("__b")
    )
    store = distinct_store(docs).withColumn("__old", F.lit(True))
    merged = store.join(latest, list(DOC_KEY), "full_outer")
    put = F.col("__b").isNotNull()
    return merged.select(
        *DOC_KEY,
        *[F.when(put, F.col("__b")[f]).otherwise(F.col(f)).alias(f) for f in BODY_FIELDS],
        F.when(put, F.coalesce(F.col("version") + 1, F.lit(1).cast("long")))
        .otherwise(F.col("version")).alias("version"),
        F.col("__old").isNull().alias("created"),
    )


def get_document(docs: DataFrame, key) -> DataFrame:
    """The document with exactly this (collection, doc_type, doc_key), or no row."""
    cond = F.lit(True)
    for c, v in zip(DOC_KEY, key):
        cond = cond & (F.col(c) == F.lit(v))
    return distinct_store(docs.where(cond))


def get_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per distinct requested key with ``found`` and the stored fields.

    The store is semi-joined with the key list, so copies collapse and match among
    the wanted documents alone.  Adaptive execution broadcasts a small key list.
    """
    wanted = keys.select(*DOC_KEY).distinct()
    hits = distinct_store(docs.join(wanted, list(DOC_KEY), "left_semi"))
    hits = hits.withColumn("found", F.lit(True))
    out = wanted.join(hits, list(DOC_KEY), "left")
    return out.select(*DOC_COLUMNS, F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def delete_documents(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete by key.  Returns (report with ``found`` per requested key, remaining store)."""
    wanted = keys.select(*DOC_KEY).distinct()
    store = distinct_store(docs)
    present = store.select(*DOC_KEY).join(wanted, list(DOC_KEY), "left_semi")
    report = wanted.join(present.withColumn("found", F.lit(True)), list(DOC_KEY), "left").select(
        *DOC_KEY, F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )
    remaining = store.join(wanted, list(DOC_KEY), "left_anti")
    return report, remaining


def _join_keys(big: DataFrame, small: DataFrame, how: str = "left") -> DataFrame:
    """Join per-key summaries to requests; adaptive execution picks the join from their real size."""
    return big.join(small, list(DOC_KEY), how)


def apply_requests(docs: DataFrame, requests: DataFrame, actions=None) -> DataFrame:
    """Apply index, update, upsert and delete requests in seq order per key.

    index: replace id, title and content from the body (absent fields null);
    version + 1, or 1 when the key is new.  update: on an existing key set the
    fields the body names (JSON null sets null, other names are ignored);
    version + 1; no effect on a missing key.  upsert: as update when the key
    exists, otherwise insert ``upsert_body`` with version 1.  delete: remove.
    get: nothing.  Returns the whole store plus ``created``: true for keys
    absent from ``docs`` that exist at the end.
    """
    store = distinct_store(docs)
    # The replay reads the requests in several passes; parse the bodies once.
    reqs = reliable_checkpoint(distinct_requests(requests, actions).select(
        *DOC_KEY, "seq", "action",
        body_map("body").alias("__m"), body_map("upsert_body").alias("__u"),
    ))
    m_ok, u_ok = F.col("__m").isNotNull(), F.col("__u").isNotNull()
    act = F.col("action")

    # 1. Last delete per key and whether the key is stored.
    deletes = reqs.where(act == "delete").groupBy(*DOC_KEY).agg(F.max("seq").alias("__del"))
    stored_keys = store.select(*DOC_KEY, F.lit(True).alias("__stored"))
    reqs1 = _join_keys(_join_keys(reqs, deletes), stored_keys)
    missing_at_start = F.col("__del").isNotNull() | F.col("__stored").isNull()
    after_delete = F.col("seq") > F.coalesce(F.col("__del"), F.lit(NEVER_SEQ).cast("long"))

    # 2. First (re)creating request after the last delete, when the key is missing then.
    creates = ((act == "index") & m_ok) | ((act == "upsert") & u_ok)
    created_body = F.when(act == "index", _body_struct(F.col("__m"))).otherwise(_body_struct(F.col("__u")))
    firsts = (
        reqs1.where(missing_at_start & after_delete & creates)
        .groupBy(*DOC_KEY)
        .agg(F.min("seq").alias("__c1"), F.min_by(created_body, F.col("seq")).alias("__base"))
    )

    # 3. Changes after the base: whole-body index and field patches.
    reqs2 = _join_keys(reqs1, firsts)
    after_base = F.when(missing_at_start, F.col("seq") > F.col("__c1")).otherwise(F.lit(True))
    index_change = (act == "index") & m_ok
    patch_change = act.isin("update", "upsert") & m_ok
    change = after_base & (index_change | patch_change)
    agg_cols = [F.count(F.when(change, F.lit(1))).alias("__changes")]
    for f in BODY_FIELDS:
        sets_f = change & (index_change | F.map_contains_key(F.col("__m"), f))
        agg_cols.append(
            F.max_by(F.struct(F.col("__m")[f].alias("v")), F.when(sets_f, F.col("seq"))).alias(f"__set_{f}")
        )
    changes = reqs2.groupBy(*DOC_KEY).agg(*agg_cols)

    # Final state: base (stored row or creating request) plus later changes.
    keys_touched = reqs.select(*DOC_KEY).distinct()
    state = (
        _join_keys(_join_keys(_join_keys(keys_touched, deletes), firsts), changes)
        .join(store, list(DOC_KEY), "full_outer")
    )
    stored = F.col("version").isNotNull()
    recreated = F.col("__c1").isNotNull()
    deleted = F.col("__del").isNotNull()
    exists = recreated | (stored & ~deleted)
    from_store = stored & ~deleted & ~recreated
    base_version = F.when(from_store, F.col("version")).otherwise(F.lit(1).cast("long"))
    fields = []
    for f in BODY_FIELDS:
        base_val = F.when(from_store, F.col(f)).otherwise(F.col("__base")[f])
        setter = F.col(f"__set_{f}")
        fields.append(F.when(setter.isNotNull(), setter["v"]).otherwise(base_val).alias(f))
    result = state.where(exists).select(
        *DOC_KEY, *fields,
        (base_version + F.coalesce(F.col("__changes"), F.lit(0).cast("long"))).alias("version"),
        (~stored).alias("created"),
    )
    return result


def patch_documents(docs: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply update requests.  Returns (whole store, update requests for unknown keys)."""
    store = apply_requests(docs, requests, ["update"]).drop("created")
    updates = distinct_requests(requests, ["update"])
    unknown = updates.join(distinct_store(docs).select(*DOC_KEY), list(DOC_KEY), "left_anti")
    return store, unknown.select("req_id", "seq", *DOC_KEY, "body")


def upsert_documents(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply upsert requests; ``created`` marks documents inserted by them."""
    return apply_requests(docs, requests, ["upsert"])


def failed_requests(requests: DataFrame) -> DataFrame:
    """Requests that carry JSON which does not parse as an object, with a reason."""
    reqs = distinct_requests(requests)
    bad_body = F.col("body").isNotNull() & body_map("body").isNull() & F.col("action").isin(
        "index", "update", "upsert")
    bad_upsert = (F.col("action") == "upsert") & F.col("upsert_body").isNotNull() & body_map("upsert_body").isNull()
    no_body = F.col("action").isin("index", "update") & F.col("body").isNull()
    reason = (
        F.when(no_body, F.lit("missing_body"))
        .when(bad_body, F.lit("bad_body"))
        .when(bad_upsert, F.lit("bad_upsert_body"))
    )
    return reqs.select("req_id", "seq", "action", *DOC_KEY, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
