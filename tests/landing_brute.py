"""A plain-Python reading of landed files, as an independent check.

It walks each file line by line with the standard ``csv`` module and
applies the validation rules directly.  Only for small test inputs.
"""

from __future__ import annotations

import csv
import datetime
import decimal
import io
import re
from collections import defaultdict

SALES = ("date", "region", "product", "quantity", "price", "sales_rep")
EVENTS = ("user_id", "event_type", "timestamp", "page", "session_id", "device_type")


csv.field_size_limit(1 << 30)


def file_records(lines):
    """Per file: (header names, [(first line_no, record text)])."""
    files = defaultdict(list)
    for path, no, line in lines:
        files[path].append((no, line))
    out = {}
    for path, rows in files.items():
        rows.sort()
        texts = [(no, line[:-1] if line.endswith("\r") else line) for no, line in rows]
        header = None
        if texts[0][0] == 1:
            header = [n.strip().lower() for n in texts.pop(0)[1].removeprefix("\ufeff").split(",")]
        reader = csv.reader(iter([text + "\n" for _, text in texts]))
        recs, done = [], 0
        for row in reader:
            if row:
                recs.append((texts[done][0], "\n".join(t for _, t in texts[done:reader.line_num])))
            done = reader.line_num
        out[path] = (header, recs)
    return out


def fields(record):
    row = next(csv.reader(io.StringIO(record, newline="")), [])
    return [None if f == "" else f for f in row] or [None]


def _date(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False, None
    try:
        return True, datetime.date.fromisoformat(v)
    except ValueError:
        return False, None


def _int(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"-?[0-9]+", v) or not -2**31 <= int(v) < 2**31:
        return False, None
    return True, int(v)


def _price(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,6})?", v):
        return False, None
    return True, decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))


def _ts(v):
    if v is None:
        return True, None
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?", v)
    if not m:
        return False, None
    try:
        base = datetime.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return False, None
    micros = int((m.group(3) or "0").ljust(6, "0"))
    return True, base.replace(microsecond=micros)


def check(lines, kind):
    """(valid rows, rejected rows) for the ``kind`` files of ``lines``."""
    columns = SALES if kind == "sales" else EVENTS
    prefix = f"landing/{kind}/"
    parsers = ({"date": _date, "quantity": _int, "price": _price} if kind == "sales"
               else {"timestamp": _ts})
    reasons = ({"date": "bad_date", "quantity": "bad_quantity", "price": "bad_price"}
               if kind == "sales" else {"timestamp": "bad_timestamp"})
    valid, rejected = [], []
    for path, (header, recs) in file_records([l for l in lines if l[0].startswith(prefix)]).items():
        header_ok = header is not None and sorted(header) == sorted(columns)
        for no, rec in recs:
            if not header_ok:
                rejected.append((path, no, rec, "bad_header"))
                continue
            fs = fields(rec)
            if len(fs) != len(columns):
                rejected.append((path, no, rec, "field_count"))
                continue
            raw = dict(zip(header, fs))
            row = dict(raw)
            reason = None
            for col in columns:
                if col in parsers:
                    ok, value = parsers[col](raw[col])
                    if not ok:
                        reason = reasons[col]
                        break
                    row[col] = value
            if reason:
                rejected.append((path, no, rec, reason))
            else:
                valid.append((path, no, *[row[c] for c in columns]))
    return valid, rejected


def manifest(lines):
    per = defaultdict(lambda: [0, 0])
    for path, _, line in lines:
        per[path][0] += len(line.encode("utf-8")) + 1
        per[path][1] += 1
    recs = file_records(lines)
    return sorted((p, p.split("/")[1], b, n, len(recs[p][1])) for p, (b, n) in per.items())
