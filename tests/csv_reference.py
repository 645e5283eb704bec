"""A line-by-line Python reading of delivered CSV files, used as the brute-force reference in tests."""

from __future__ import annotations

import datetime as dt
import re

COLUMNS = ["customer_id", "date", "transaction_amount", "plan_type", "issuing_date", "churn"]
MISSING = {"", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A", "#NA"}
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")


def split_fields(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def value(field: str):
    t = field.strip()
    if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
        t = t[1:-1].replace('""', '"')
    t = t.strip()
    return None if t in MISSING else t


def files(rows):
    out = {}
    for name, no, line in rows:
        out.setdefault(name, {})[no] = line
    return out


def scan(rows):
    result = {}
    for name, lines in files(rows).items():
        header = [h.strip() for h in split_fields(lines.get(1, "").removesuffix("\r"))]
        for no, line in lines.items():
            text = line.removesuffix("\r")
            if no == 1 or text == "":
                continue
            fields = split_fields(text)
            rec = {"field_count": len(fields), "line": text}
            for c in COLUMNS:
                rec[c] = value(fields[header.index(c)]) if c in header and header.index(c) < len(fields) else None
            result[(name, no)] = rec
    return result


def parse_date(text):
    if text is None:
        return None, True
    if not DATE.match(text):
        return None, False
    try:
        if len(text) > 10:
            dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return dt.datetime.strptime(text[:10], "%Y-%m-%d").date(), True
    except ValueError:
        return None, False


def validate(rec):
    d, d_ok = parse_date(rec["date"])
    i, i_ok = parse_date(rec["issuing_date"])
    amt, churn = rec["transaction_amount"], rec["churn"]
    amt_ok = amt is None or bool(DECIMAL.match(amt))
    churn_ok = churn is None or (bool(DECIMAL.match(churn)) and float(churn) in (0.0, 1.0))
    accepted = (
        rec["field_count"] == 6 and rec["customer_id"] is not None and rec["date"] is not None
        and d_ok and i_ok and amt_ok and churn_ok
    )
    typed = {
        "customer_id": rec["customer_id"], "date": d,
        "transaction_amount": float(amt) if amt is not None and amt_ok else None,
        "plan_type": rec["plan_type"], "issuing_date": i,
        "churn": int(float(churn)) if churn is not None and churn_ok else None,
    }
    return accepted, typed
