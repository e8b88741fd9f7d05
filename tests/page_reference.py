"""A direct, row-by-row reading of forecast pages with Python's HTML parser.

Used only to check the Spark extraction: it builds a real element tree per
page and applies each rule literally.
"""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Node:
    def __init__(self, tag, attrs):
        self.tag = tag
        self.classes = set((dict(attrs).get("class") or "").split())
        self.children = []


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [])
        self.stack = [self.root]
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.stack[-1].children.append(node)
        if tag in ("script", "style"):
            self.skip += 1
        if tag not in VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        if not self.skip:
            self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def find_all(node: Node, tag: str, *classes: str):
    out = []
    for ch in node.children:
        if isinstance(ch, Node):
            if ch.tag == tag and set(classes) <= ch.classes:
                out.append(ch)
            out.extend(find_all(ch, tag, *classes))
    return out


def first(node, tag, *classes):
    if node is None:
        return None
    found = find_all(node, tag, *classes)
    return found[0] if found else None


def _strings(node):
    for ch in node.children:
        if isinstance(ch, str):
            yield ch
        elif ch.tag not in ("script", "style"):
            yield from _strings(ch)


def text(node):
    if node is None:
        return None
    return re.sub(r"\s+", " ", " ".join(_strings(node))).strip()


def digits(s):
    if s is None:
        return None
    d = "".join(ch for ch in s if "0" <= ch <= "9")
    return float(d) if d else None


def hour24(label):
    if label is None:
        return None
    m = re.fullmatch(r"([1-9]|1[0-2]) (AM|PM)", label.strip(), re.IGNORECASE)
    if not m:
        return None
    h = int(m.group(1)) % 12 + (12 if m.group(2).upper() == "PM" else 0)
    return f"{h:02d}:00"


def labelled(block, label):
    for p in find_all(block, "p"):
        if label.lower() in text(p).lower():
            return text(first(p, "span", "value"))
    return None


def millimetres(raw):
    if raw is None:
        return Decimal("0.00")
    raw = raw.strip()
    head, _, rest = raw.partition(" ")
    factor = {"mm": 1, "cm": 10, "dm": 100, "m": 1000}.get(rest.strip())
    try:
        number = Decimal(head)
    except InvalidOperation:
        return None
    if factor is None or not number.is_finite():
        return None
    return (number * factor).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def wind(raw):
    if raw is None:
        return None, None
    parts = raw.strip().split(" ")
    direction = parts[0] or None
    try:
        speed = float(parts[1]) if len(parts) > 1 else None
    except ValueError:
        speed = None
    return direction, speed


def zero_if_missing(s):
    return 0.0 if s is None else digits(s)


def block_row(block):
    direction, speed = wind(labelled(block, "Wind"))
    h2 = first(block, "h2", "date")
    return {
        "forecast_time": hour24(text(first(h2, "div"))),
        "temperature": digits(text(first(block, "div", "temp", "metric"))),
        "feel_like": digits(text(first(block, "div", "real-feel__text"))),
        "description": text(first(block, "div", "phrase")),
        "wind_direction": direction,
        "wind_speed": speed,
        "humidity": zero_if_missing(labelled(block, "Humidity")),
        "uv_index": zero_if_missing(labelled(block, "Max UV Index")),
        "cloud_cover": zero_if_missing(labelled(block, "Cloud Cover")),
        "precipitation": zero_if_missing(text(first(block, "div", "precip"))),
        "accumulation": millimetres(labelled(block, "Rain")),
    }


def page_view(html):
    root = parse(html)
    return text(first(root, "h1", "header-loc")), find_all(root, "div", "accordion-item", "hour")


def extract(pages, hours=24):
    """pages: iterable of (page_id, link_id, captured_at, day_offset, html)."""
    chosen = {}
    for pid, link, cap, day, html in pages:
        key = (link, cap, day)
        if key not in chosen or pid < chosen[key][0]:
            chosen[key] = (pid, html)
    out = []
    for (link, cap, day), (pid, html) in chosen.items():
        if day != 0 or html is None:
            continue
        loc, today = page_view(html)
        if loc is None:
            continue
        blocks = [(0, b) for b in today]
        tomorrow = chosen.get((link, cap, 1))
        if tomorrow and tomorrow[1] is not None:
            blocks += [(1, b) for b in page_view(tomorrow[1])[1]]
        for i, (d, b) in enumerate(blocks[:hours]):
            row = block_row(b)
            out.append(
                (link, cap, i + 1, d, loc, row["forecast_time"], cap.date() + datetime.timedelta(days=d),
                 *[row[k] for k in ("temperature", "feel_like", "description", "wind_direction", "wind_speed",
                                    "humidity", "uv_index", "cloud_cover", "precipitation", "accumulation")])
            )
    return out


def stitch_counts(pages, hours=24):
    chosen = {}
    for pid, link, cap, day, html in pages:
        key = (link, cap, day)
        if key not in chosen or pid < chosen[key][0]:
            chosen[key] = (pid, html)
    out = []
    for (link, cap, day), (pid, html) in chosen.items():
        if day != 0 or html is None:
            continue
        loc, blocks = page_view(html)
        if loc is None:
            continue
        today = len(blocks)
        t = chosen.get((link, cap, 1))
        tomorrow = len(page_view(t[1])[1]) if t and t[1] is not None else 0
        rows = min(hours, today + min(tomorrow, max(0, hours - today)))
        out.append((link, cap, rows, rows - min(today, hours)))
    return out
