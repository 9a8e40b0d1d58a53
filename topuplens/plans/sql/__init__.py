"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` selects from the input tables or from three shared views:
``records`` (distinct bus records with ``obj``, the value when it is a JSON
object), ``facts`` (valid notifications), ``ledger`` (latest stored
positions), ``all_facts`` (facts of both topics), ``order_events`` (log lines
that name an order), ``docs`` (distinct stored documents), ``doc_reqs`` (distinct
document requests with their bodies checked) and ``doc_tokens`` (search
tokens per document field) and ``applied_store`` (documents after all requests).  :func:`reference_sql` inlines the views a query uses.
"""

from __future__ import annotations

import re
from importlib import resources

VIEWS = ("records", "facts", "all_facts", "order_events", "ledger", "docs", "doc_reqs", "doc_tokens",
         "applied_store")


# Queries whose result is by definition another query's result.
SAME_AS = {
    "stream_daily_overview": "daily_overview",
    "stream_hourly_order_trend": "hourly_order_trend",
    "stream_province_failure_ratio": "province_failure_ratio",
    "stream_daily_counters_job": "daily_counters",
    "batch_province_revenue_job": "province_hourly_revenue",
    "province_failure_ratio_job": "province_failure_ratio",
    "replace_top10_snapshot": "province_top10",
    "merge_hourly_totals": "hourly_revenue",
}


def _read(name: str) -> str:
    if name == "all_facts":
        return _read("facts").replace("FROM topup_messages", "FROM (FROM topup_messages UNION ALL FROM order_messages)")
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted({n for n in names if n not in VIEWS} | set(SAME_AS))


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` over tables registered under their own names."""
    body = _strip_comments(_read(SAME_AS.get(name, name))).strip()
    texts = {v: _strip_comments(_read(v)).strip() for v in VIEWS}
    needed: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for v in VIEWS:
            if v not in needed and re.search(rf"\b{v}\b", text):
                needed.add(v)
                pending.append(texts[v])
    ctes = [f"{v} AS (\n{texts[v]}\n)" for v in VIEWS if v in needed]
    if not ctes:
        return body
    if found := re.match(r"(?i)with\s+(recursive\s+)?", body):
        return f"WITH {found[1] or ''}{', '.join(ctes)},\n{body[found.end():]}"
    return f"WITH {', '.join(ctes)}\n{body}"
