"""Brute-force, row-by-row versions of the parsing and acceptance rules, for tests."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from ledgerflow.schemas import HEADER_WIDTHS, LINE_WIDTHS


def key(s):
    return None if s is None else s.rstrip(" ").upper()


def amount(s):
    if s is None:
        return None
    t = s.replace(" ", "")
    if re.search(r",.*\.", t, re.S):
        t = t.replace(",", "")
    elif re.search(r"\..*,", t, re.S):
        t = t.replace(".", "")
    t = t.replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    v = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 15 else None


def _day(y, m, d):
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def date(s):
    if s is None:
        return None
    if re.fullmatch(r"[1-3][0-9]{7}", s):
        return _day(int(s[:4]), int(s[4:6]), int(s[6:]))
    t = re.sub(r"[-/_ ]", ".", s)
    if re.fullmatch(r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}", t):
        y, m, d = t.split(".")
        return _day(int(y), int(m), int(d))
    if re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", t):
        d, m, y = t.split(".")
        return _day(int(y), int(m), int(d))
    return None


def line_no(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def known_accounts(accounts, entities):
    ent_rows = defaultdict(set)
    for e in entities:
        ent_rows[e["entity_id"]].add(tuple(e.values()))
    good_entities = {k for k, rows in ent_rows.items() if len(rows) == 1 and None not in next(iter(rows))}
    acc = defaultdict(set)
    for a in accounts:
        acc[key(a["account_no"])].add(a["entity_id"])
    return {k for k, ents in acc.items() if len(ents) == 1 and next(iter(ents)) in good_entities}


def acceptance(headers, lines, deliveries, entities, accounts, currencies, as_of=dt.date(2026, 1, 1)):
    """``{(delivery_id, statement_no): (sorted reasons, loaded)}`` by the written rules."""
    codes = {c["code"].strip(" ").upper() for c in currencies if c["code"] is not None} - {""}
    known = known_accounts(accounts, entities)
    by_key_h, by_key_l = defaultdict(list), defaultdict(list)
    for h in headers:
        by_key_h[(h["delivery_id"], key(h["statement_no"]))].append(h)
    for l in lines:
        by_key_l[(l["delivery_id"], key(l["statement_no"]))].append(l)
    arrival = {d["delivery_id"]: d["arrived_at"] for d in deliveries}
    last = dt.datetime(9999, 12, 31, 23, 59, 59)
    out = {}
    for k, hs in by_key_h.items():
        ls = by_key_l.get(k, [])
        r = set()
        if any(h[c] is not None and len(h[c]) > w for h in hs for c, w in HEADER_WIDTHS.items()) or any(
                l[c] is not None and len(l[c]) > w for l in ls for c, w in LINE_WIDTHS.items()):
            r.add("S3")
        if any(not key(h[c]) for h in hs for c in ("statement_no", "account_no", "currency")) or any(
                date(h[c]) is None for h in hs for c in ("created_date", "period_from", "period_to")) or any(
                amount(h[c]) is None for h in hs for c in ("opening_balance", "closing_balance")) or any(
                not key(l["statement_no"]) or line_no(l["line_no"]) is None or date(l["op_date"]) is None
                or amount(l["amount"]) is None or amount(l["balance_after"]) is None or l["description"] is None
                for l in ls):
            r.add("L3")
        if len(hs) >= 2:
            r.add("V2")
        for h in hs:
            c, f, t = date(h["created_date"]), date(h["period_from"]), date(h["period_to"])
            if f and t and t < f:
                r.add("V3")
            if c and f and t and f > c and t > c:
                r.add("V4")
            if any(x is not None and x >= as_of for x in (c, f, t)):
                r.add("V5")
            if key(h["currency"]) not in codes:
                r.add("V6")
            if key(h["account_no"]) not in known:
                r.add("V7")
        if not ls:
            r.add("V8")
        periods = [(date(h["period_from"]), date(h["period_to"])) for h in hs]
        periods = [(f, t) for f, t in periods if f and t]
        for l in ls:
            d = date(l["op_date"])
            if d is not None and not any(f < d < t for f, t in periods):
                r.add("V10")
        nums = [line_no(l["line_no"]) for l in ls]
        nums = [n for n in nums if n is not None]
        if len(nums) != len(set(nums)):
            r.add("L1")
        out[k] = r
    first = {}
    for (d, s), r in out.items():
        if not r:
            order = (arrival.get(d) or last, d)
            if s not in first or order < first[s]:
                first[s] = order
    result = {}
    for (d, s), r in out.items():
        order = (arrival.get(d) or last, d)
        loaded = s in first and first[s] == order
        if s in first and order > first[s]:
            r = r | {"loaded"}
        result[(d, s)] = (sorted(r), loaded)
    return result
