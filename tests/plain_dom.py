"""Plain-Python statements of the DOM rules over (page_id, url, html, images)
rows, used as brute-force expectations for the Spark jobs."""

from __future__ import annotations

import re
from urllib.parse import urljoin

from motocat.functions.dom import Selector, scan

RYDER = "https://www.rydermx.com/web/image/product.product/{v}/image_1024/{m}%20%28{c}%29?unique=b3a6ac0"
ZMOTO = "https://www.zmoto.com.mx/web/image/product.product/104795/image_1024/"


def _blocks(html, sel):
    return [(o, outer, " ".join(t)) for o, _, _, outer, t in scan(html, [sel])]


def first_block(rows, sel):
    out = []
    for pid, _url, html, _imgs in rows:
        b = _blocks(html, sel)
        if b:
            out.append((pid, b[0][1], b[0][2]))
    return out


def all_blocks(rows, sel):
    out = []
    for pid, _url, html, _imgs in rows:
        for i, (_, outer, text) in enumerate(_blocks(html, sel), 1):
            out.append((pid, i, outer, text))
    return out


def yamaha(rows):
    out = []
    for pid, url, html, _imgs in rows:
        slug = url.rsplit("/", 1)[-1]
        for _, _, attrs, _, _ in scan(html, [Selector("a", "href", "has")]):
            if "/sheet/" + slug in attrs["href"]:
                out.append((pid, attrs["href"]))
                break
    return out


def ryder_pairs(html):
    els = scan(html, [Selector("h1"), Selector("span"), Selector("input", "class", "token", "js_product_change")],
               want_html=False)
    heads = ["".join(t) for _, tag, _, _, t in els if tag == "h1"]
    if not heads:
        return None
    model = heads[0]
    colors = []
    for _, tag, _, _, t in els:
        text = "".join(t)
        if tag == "span" and model + " (" in text:
            m = re.search(r"\(([^)]+)\)", text)
            if m:
                colors.append(m.group(1))
    values = [a.get("value") for _, tag, a, _, _ in els if tag == "input"]
    return model, list(zip(colors, values))


def ryder_variants(rows):
    out = []
    for pid, _url, html, _imgs in rows:
        got = ryder_pairs(html)
        if got:
            model, pairs = got
            out += [(pid, i, model, c, v) for i, (c, v) in enumerate(pairs, 1)]
    return out


def ryder_images(rows):
    out = []
    for pid, _url, html, imgs in rows:
        got = ryder_pairs(html)
        if not got:
            continue
        model, pairs = got
        items = [(RYDER.format(v=v, m=model, c=c), "generated", c) for c, v in pairs if v is not None]
        items += [(u, "observed", None) for u in (imgs or []) if "/image_1024/" in u]
        out += [(pid, i, u, o, c) for i, (u, o, c) in enumerate(items, 1)]
    return out


def zmoto_images(rows):
    out = []
    for pid, _url, html, _imgs in rows:
        els = scan(html, [Selector("input", "class", "token", "js_variant_change")], want_html=False)
        out += [(pid, i, ZMOTO, a.get("title")) for i, (_, _, a, _, _) in enumerate(els, 1)]
    return out


def page_links(rows):
    out = []
    for pid, task, url, html in rows:
        els = scan(html, [Selector("a", "href", "has")], want_html=False, want_text=False)
        for i, (_, _, a, _, _) in enumerate(els, 1):
            href = a["href"].strip()
            out.append((pid, task, i, href, urljoin(url, href)))
    return out
