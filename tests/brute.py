"""A plain-Python, row-by-row version of the publication flow, for comparison.

It reads the raw tables with pyarrow and recomputes cleaning, parsing,
mentions and the graph questions with ordinary loops and dictionaries.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ESCAPE = re.compile(r"\\{1,2}x[0-9a-fA-F]{2} ?")
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6, "july": 7,
    "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
}
SHORT = {k[:3]: v for k, v in MONTHS.items()}


def read(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def strip_escapes(value):
    return None if value is None else ESCAPE.sub("", value)


def clean(value):
    return ESCAPE.sub("", ("" if value is None else value).strip())


def _date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def parse_date(value):
    if value is None:
        return None
    v = value.strip()
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", v)
    if m and _date(*m.groups()):
        return _date(*m.groups())
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", v)
    if m:
        a, b, y = m.groups()
        got = _date(y, a, b) or _date(y, b, a)
        if got:
            return got
    m = re.fullmatch(r"([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})", v)
    if m:
        d, name, y = m.groups()
        month = MONTHS.get(name.lower()) or SHORT.get(name.lower())
        if month and _date(y, month, d):
            return _date(y, month, d)
    m = re.fullmatch(r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", v)
    if m:
        name, d, y = m.groups()
        month = MONTHS.get(name.lower())
        if month and _date(y, month, d):
            return _date(y, month, d)
    return None


def generated_id(date, journal, title):
    text = f"{date.isoformat() if date else 'nan'},{journal},{title}"
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, hashlib.md5(text.encode("utf-8")).hexdigest()))


def json_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_record(record):
    """The record's fields as text, or None when it is not one JSON object."""
    try:
        obj = json.loads(record, parse_float=str, parse_int=str)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    return {k: json_text(obj.get(k)) for k in ("id", "title", "date", "journal")}


def merged(root):
    out = []
    for r in read(root, "pubmed"):
        out.append(dict(origin="pubmed", line_no=r["line_no"], id=r["id"], title=r["title"],
                        date=r["date"], journal=r["journal"]))
    for r in read(root, "pubmed_json"):
        fields = parse_record(r["record"])
        if fields is not None:
            out.append(dict(origin="pubmed_json", line_no=r["line_no"], **fields))
    return out


def clean_rows(rows, origin=None, title_key="title"):
    out = []
    for r in rows:
        title, journal = clean(r[title_key]), clean(r["journal"])
        if title == "" or journal == "":
            continue
        date = parse_date(r["date"])
        rid = r["id"] if r["id"] not in (None, "") else generated_id(date, journal, title)
        out.append(dict(origin=origin or r["origin"], line_no=r["line_no"], id=rid, title=title,
                        date=date, journal=journal))
    return out


def clean_pubmed(root):
    return clean_rows(merged(root))


def clean_trials(root):
    return clean_rows(read(root, "trials"), origin="trials", title_key="scientific_title")


def effective_drugs(root):
    best = {}
    for r in read(root, "drugs"):
        code = r["atccode"]
        first, last, name, lines = best.get(code, (r["line_no"], -1, None, 0))
        if r["line_no"] > last:
            last, name = r["line_no"], r["drug"]
        best[code] = (min(first, r["line_no"]), last, name, lines + 1)
    return {k: dict(drug=v[2], first_line=v[0], last_line=v[1], lines=v[3]) for k, v in best.items()}


def mentions(root, regex=False):
    drugs = effective_drugs(root)
    pubs = [dict(p, source="pubmed") for p in clean_pubmed(root)]
    pubs += [dict(p, source="clinical_trials") for p in clean_trials(root)]
    out = []
    for code, d in drugs.items():
        name = d["drug"]
        if name is None or name.strip() == "":
            continue
        if regex:
            try:
                pattern = re.compile(name, re.IGNORECASE | re.DOTALL)
            except re.error:
                continue
        for p in pubs:
            hit = pattern.search(p["title"]) if regex else name.lower() in p["title"].lower()
            if hit:
                out.append(dict(p, atccode=code))
    return out


ORIGIN_RANK = {"pubmed": 1, "pubmed_json": 2, "trials": 3}


def graph(root):
    drugs = effective_drugs(root)
    lists = defaultdict(lambda: {"pubmed": [], "clinical_trials": []})
    for m in sorted(mentions(root), key=lambda m: (ORIGIN_RANK[m["origin"]], m["line_no"])):
        date = m["date"].isoformat() if m["date"] else None
        lists[m["atccode"]][m["source"]].append((m["id"], m["title"], date, m["journal"]))
    return {code: (d["first_line"], lists[code]["pubmed"], lists[code]["clinical_trials"])
            for code, d in drugs.items()}


def journal_counts(root):
    per = defaultdict(set)
    for m in mentions(root):
        per[m["atccode"]].add(m["journal"])
    return {code: len(per[code]) for code in effective_drugs(root)}


def most_repeated(root):
    out = {}
    for code, (_, pub, trials) in graph(root).items():
        items = pub + trials
        if not items:
            continue
        counts = Counter(items)
        best = max(counts.values())
        rec = next(x for x in items if counts[x] == best)
        out[code] = (*rec, best)
    return out


def pubmed_edges(root):
    edges = defaultdict(set)
    for m in mentions(root):
        if m["source"] == "pubmed":
            edges[m["journal"]].add(m["atccode"])
    return edges


def related_pairs(root, pubmed_only=False):
    excluded = {m["journal"] for m in mentions(root) if m["source"] == "clinical_trials"}
    pairs = set()
    for journal, codes in pubmed_edges(root).items():
        if pubmed_only and journal in excluded:
            continue
        pairs |= {(a, b) for a in codes for b in codes if a != b}
    return pairs


def clusters(root):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for codes in pubmed_edges(root).values():
        for c in codes:
            parent.setdefault(c, c)
        codes = sorted(codes)
        for c in codes[1:]:
            ra, rb = find(codes[0]), find(c)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}
