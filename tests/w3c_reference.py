"""A plain-Python, line-at-a-time W3C log loader used as the brute-force reference in tests."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

FIELD_COLUMNS = {
    "date": "date_part", "time": "time_part", "s-ip": "server", "cs-method": "method",
    "cs-uri-stem": "request", "cs-uri-query": "param", "s-port": "port", "cs-username": "user",
    "c-ip": "client", "cs(User-Agent)": "agent", "cs(Referer)": "referer", "sc-status": "status",
    "sc-substatus": "substatus", "sc-win32-status": "win32", "time-taken": "duration",
}
TRIM = " \t\n\r\x00\x0b"
SPLIT = re.compile(r"[ \t\n\r\f\x0b]+")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?")


def text_of(line_no, line):
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line.strip(TRIM)


def kind_of(text):
    if text == "":
        return "blank"
    if text[:8].lower() == "#fields:" and text[:8].isascii():
        return "fields"
    if text.startswith("#"):
        return "directive"
    return "record"


def fields_of(text):
    return [p for p in SPLIT.split(text[8:]) if p != ""]


def parse_ts(date):
    if date is None or not TS.fullmatch(date):
        return None
    try:
        day = dt.date(int(date[0:4]), int(date[5:7]), int(date[8:10]))
    except ValueError:
        return None
    if len(date) == 10:
        return dt.datetime(day.year, day.month, day.day)
    hh, mm = int(date[11:13]), int(date[14:16])
    ss = int(date[17:19]) if len(date) > 16 else 0
    frac = date[20:26].ljust(6, "0") if len(date) > 19 else "0"
    if hh > 23 or mm > 59 or ss > 59:
        return None
    return dt.datetime(day.year, day.month, day.day, hh, mm, ss, int(frac))


def to_int(tok):
    if tok is None or not re.fullmatch(r"[+-]?[0-9]+", tok):
        return None
    v = int(tok)
    return v if -(2**31) <= v < 2**31 else None


def to_duration(tok):
    if tok is None:
        return None
    return float(tok) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", tok) else 0.0


def load(lines, uploads):
    """Return (rows, manifest, rejected, inventory) as plain Python structures.

    ``lines``: iterable of (file, line_no, line); ``uploads``: iterable of
    (file, upload_id, client_name, mime_type, uploaded_at).
    """
    meta = {u[0]: u for u in uploads}
    by_file = defaultdict(list)
    for file, line_no, line in lines:
        by_file[file].append((line_no, line))
    text_files = sorted(
        (f for f, u in meta.items() if u[3] == "text/plain"), key=lambda f: (meta[f][1], meta[f][4], f)
    )
    rows, rejected, manifest, inventory = [], {}, {}, []
    layout, current_upload = None, object()
    for file in text_files:
        if meta[file][1] != current_upload:
            layout, current_upload = None, meta[file][1]
        n_rows = n_dropped = 0
        anchor, run = None, None
        for line_no, line in sorted(by_file.get(file, [])):
            text = text_of(line_no, line)
            kind = kind_of(text)
            if kind == "fields":
                layout = fields_of(text)
                anchor = line_no
                run = None
                continue
            if kind != "record":
                continue
            eff = layout if layout else None
            if run is None or run["anchor"] != anchor:
                run = {"file": file, "anchor": anchor, "first_line": line_no, "last_line": line_no,
                       "fields": eff, "records": 0, "inherited": anchor is None and eff is not None}
                inventory.append(run)
            run["last_line"] = line_no
            run["records"] += 1
            if not eff:
                rejected[(file, line_no)] = (line, "no_layout")
                n_dropped += 1
                continue
            if not any(f in FIELD_COLUMNS for f in eff):
                rejected[(file, line_no)] = (line, "no_known_field")
                n_dropped += 1
                continue
            tokens = SPLIT.split(text)
            values = {}
            for name, col in FIELD_COLUMNS.items():
                if name in eff:
                    p = len(eff) - 1 - eff[::-1].index(name)
                    values[col] = tokens[p] if p < len(tokens) else "-"
                else:
                    values[col] = None
            d, t = values["date_part"], values["time_part"]
            date = f"{d} {t}" if d is not None and t is not None else (d if d is not None else t)
            rows.append({
                "file": file, "line_no": line_no, "upload_id": meta[file][1], "date": date,
                "server": values["server"], "method": values["method"], "request": values["request"],
                "param": values["param"], "port": to_int(values["port"]), "user": values["user"],
                "client": values["client"], "agent": values["agent"], "referer": values["referer"],
                "status": to_int(values["status"]), "substatus": to_int(values["substatus"]),
                "win32": values["win32"], "duration": to_duration(values["duration"]),
                "ts": parse_ts(date),
                "log_day": date[:10] if date is not None and re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) else None,
            })
            n_rows += 1
        manifest[file] = (n_rows, n_dropped)
    for i, r in enumerate(rows, 1):
        r["id"] = i
    for file, u in meta.items():
        if u[3] != "text/plain":
            for line_no, line in by_file.get(file, []):
                if kind_of(text_of(line_no, line)) == "record":
                    rejected[(file, line_no)] = (line, "file_not_text")
    full_manifest = {
        f: (u[1], u[3] == "text/plain", *(manifest.get(f, (0, 0)) if u[3] == "text/plain" else (0, 0)))
        for f, u in meta.items()
    }
    return rows, full_manifest, rejected, inventory
