"""A plain-Python, character-by-character reading of export records, used as the test oracle."""

import re

RESULTS = {"1-0", "0-1", "1/2-1/2", "*"}
TAG_LINE = re.compile(r'\[([A-Za-z0-9_]+)\s+"((?:[^"\\]|\\.)*)"')


def split_record(value: str):
    text = value.replace("\r", "").replace("\ufeff", "")
    lines = text.split("\n")
    i = 0
    while i < len(lines) and lines[i].startswith("["):
        i += 1
    return lines[:i], "\n".join(lines[i:])


def tags_of(head_lines):
    tags = {}
    for line in head_lines:
        m = TAG_LINE.match(line)
        if m:
            tags[m.group(1)] = re.sub(r'\\(["\\])', r"\1", m.group(2))
    return tags


def main_line(body: str):
    """Tokens of the main line, result token included."""
    kept = []
    depth = 0
    i = 0
    n = len(body)
    while i < n:
        ch = body[i]
        if ch == "{":
            j = body.find("}", i)
            i = n if j < 0 else j + 1
            kept.append(" ")
            continue
        if ch == ";":
            j = body.find("\n", i)
            i = n if j < 0 else j
            kept.append(" ")
            continue
        if ch == "(":
            depth += 1
            kept.append(" ")
        elif ch == ")":
            depth = max(depth - 1, 0)
            kept.append(" ")
        elif depth == 0:
            kept.append(ch)
        else:
            kept.append(" ")
        i += 1
    tokens = []
    for tok in "".join(kept).split():
        tok = re.sub(r"^(\d+\.+)+", "", tok)
        while True:
            m = re.match(r"^(.*?)(\d+\.+)(.*)$", tok)
            if not m:
                break
            if m.group(1):
                tokens.append(m.group(1))
            tok = m.group(3)
        if not tok or re.fullmatch(r"\$\d+", tok):
            continue
        tokens.append(tok)
    return tokens


def parse(value: str):
    """dict of PGN columns (Event is the full text here), plus `valid` and `final`."""
    head, body = split_record(value)
    tags = tags_of(head)
    tokens = main_line(body)
    final = tokens[-1] if tokens and tokens[-1] in RESULTS else None
    site = tags.get("Site")
    row = {k: tags.get(k) for k in (
        "Event", "White", "Black", "Result", "UTCDate", "UTCTime", "WhiteRatingDiff", "BlackRatingDiff",
        "WhiteTitle", "BlackTitle", "ECO", "Opening", "TimeControl", "Termination")}
    ev = tags.get("Event")
    parts = ev.split(" ") if ev is not None else []
    row["Event"] = parts[1] if len(parts) >= 2 else None
    row["Site"] = site.split("/")[-1] if site is not None else None
    for k in ("WhiteElo", "BlackElo"):
        v = tags.get(k)
        row[k] = int(v) if v is not None and re.fullmatch(r"[0-9]+", v) and len(v) < 19 else None
    row["Notations"] = [t for t in tokens if t not in RESULTS]
    row["valid"] = site is not None and final is not None
    row["final"] = final
    row["tags"] = tags
    return row


def games(records):
    """Latest valid record per Site. `records` is an iterable of dicts with the export columns."""
    best = {}
    for r in records:
        p = parse(r["value"])
        if not p["valid"]:
            continue
        key = (r["fetched_at"], r["record_id"])
        if p["Site"] not in best or key > best[p["Site"]][0]:
            best[p["Site"]] = (key, p)
    return {s: p for s, (k, p) in best.items()}


def compat_plies(value: str):
    """(result, plies) as the original line parser counted, or None when the record is dropped."""
    text = value.replace("\r", "").replace("\ufeff", "")
    lines = text.split("\n")
    result = ""
    for line in lines:
        if re.match(r"^\[ *Result *\"", line):
            result = line.split('"')[1] if line.count('"') >= 1 else ""
    moves = " ".join(ln for ln in lines if ln != "" and not re.match(r'^\[[A-Za-z0-9_]+\s+"', ln))
    if result == "" or "1. " not in moves:
        return None
    pieces = [p for p in moves.split(" ") if not any(c in p for c in ".{}%")]
    return result, len(pieces)


def annotated_moves(body: str):
    """[(move, [comment texts])] along the main line; comments inside variations are ignored."""
    comments = []
    kept = []
    depth = 0
    i = 0
    n = len(body)
    while i < n:
        ch = body[i]
        if ch == "{":
            j = body.find("}", i)
            if j >= 0 and depth == 0:
                kept.append(f" \x01{len(comments)} ")
                comments.append(body[i + 1:j])
            else:
                kept.append(" ")
            i = n if j < 0 else j + 1
            continue
        if ch == ";":
            j = body.find("\n", i)
            i = n if j < 0 else j
            kept.append(" ")
            continue
        kept.append(ch if ch not in "()" else f" {ch} ")
        i += 1
    moves = []
    for tok in main_line("".join(kept)):
        if tok.startswith("\x01"):
            if moves:
                moves[-1][1].append(comments[int(tok[1:])])
        elif tok not in RESULTS:
            moves.append((tok, []))
    return moves


def clocks(comments):
    found = [m for c in comments for m in re.findall(r"\[%clk\s*(\d+):(\d+):(\d+)", c)]
    if not found:
        return None
    h, m, s = found[-1]
    return int(h) * 3600 + int(m) * 60 + int(s)


def evaluation(comments):
    from decimal import Decimal, InvalidOperation

    found = [m.replace(" ", "") for c in comments for m in re.findall(r"\[%eval([^\]]+)\]", c)]
    if not found:
        return None
    text = found[-1]
    if text.startswith("#-"):
        return Decimal(-100)
    if text.startswith("#"):
        return Decimal(100)
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def compat_landings(value: str):
    """(piece, square) landings as the original line parser found them, or None when the record is dropped."""
    text = value.replace("\r", "").replace("\ufeff", "")
    lines = text.split("\n")
    moves = " ".join(ln for ln in lines if ln != "" and not re.match(r'^\[[A-Za-z0-9_]+\s+"', ln))
    if "1. " not in moves:
        return None
    castles = {("O-O", 0): [("K", "g1"), ("R", "f1")], ("O-O-O", 0): [("K", "c1"), ("R", "d1")],
               ("O-O", 1): [("K", "g8"), ("R", "f8")], ("O-O-O", 1): [("K", "c8"), ("R", "d8")]}
    out = []
    pieces = [p for p in moves.split(" ") if not any(c in p for c in ".{}%")]
    for i, t in enumerate(pieces):
        if (t, i % 2) in castles:
            out.extend(castles[(t, i % 2)])
            continue
        if t[:1] in ("K", "Q", "R", "B", "N", "P"):
            piece = t[0]
        elif t[:1] and t[0] in "abcdefgh":
            piece, t = "P", t.split("=")[0]
        else:
            continue
        out.append((piece, "".join(c for c in t if c not in "+?#x!")[-2:]))
    return out


def compat_opening_row(value: str):
    """(opening, white rating, black rating) as the original job read them, or None when dropped."""
    text = value.replace("\r", "").replace("\ufeff", "")
    lines = text.split("\n")
    tags = {}
    for line in lines:
        m = re.match(r'^\[ *([A-Za-z]+) *"([^"\n]*)', line)
        if m:
            tags[m.group(1)] = m.group(2)
    moves = " ".join(ln for ln in lines if ln != "" and not re.match(r'^\[[A-Za-z0-9_]+\s+"', ln))
    if "1. " not in moves:
        return None

    def rating(name):
        v = tags.get(name, "")
        if v == "":
            return 0
        return int(v) if re.fullmatch(r"[0-9]+", v) else None

    return tags.get("Opening", ""), rating("WhiteElo"), rating("BlackElo")
