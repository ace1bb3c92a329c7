"""Plain-Python statement of the product payload rules, for brute-force checks."""

from __future__ import annotations

import json
import re


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _is_ws(ch):
    return ch.isspace()


def parse(text):
    """Return ('none'|'bad'|'ok', record, is_object)."""
    if text is None:
        return "none", None, False
    try:
        v = json.loads(text.strip(), object_pairs_hook=_no_dups)
    except (ValueError, _Dup):
        return "bad", None, False
    is_obj = isinstance(v, dict)
    if not v:
        return "ok", dict.fromkeys(["base_price", "net_price", "discount_amount", "model", "colors"]), is_obj
    if not is_obj:
        return "bad", None, False
    rec = {}
    for f in ["base_price", "net_price", "discount_amount"]:
        x = v.get(f)
        if isinstance(x, str):
            d = re.sub(r"\D", "", x)
            rec[f] = float(int(d)) if d else None
        elif isinstance(x, bool):
            rec[f] = 1.0 if x else 0.0
        elif isinstance(x, (int, float)) or x is None:
            rec[f] = None if x is None else float(x)
        else:
            return "bad", None, True
    m = v.get("model")
    if m is not None and not isinstance(m, str):
        return "bad", None, True
    rec["model"] = m
    c = v.get("colors")
    if isinstance(c, str):
        c = [p.strip() for p in c.split(",") if p.strip()]
    elif isinstance(c, list):
        if not all(isinstance(e, str) for e in c):
            return "bad", None, True
    elif c is not None:
        return "bad", None, True
    rec["colors"] = c
    return "ok", rec, True


SUSPECT = re.compile(r"-|[.,]\d{1,2}(\D|$)")


def coerce_rows(text):
    """(field, raw, value, suspect) rows of a payload that is a JSON object."""
    try:
        v = json.loads(text.strip(), object_pairs_hook=_no_dups)
    except (ValueError, _Dup):
        return []
    if not isinstance(v, dict):
        return []
    out = []
    for f in ["base_price", "net_price", "discount_amount"]:
        x = v.get(f)
        if isinstance(x, str):
            d = re.sub(r"\D", "", x)
            out.append((f, x, float(int(d)) if d else None, bool(SUSPECT.search(x))))
    return out
