"""Brute-force listing parser in plain Python, used only to check the Spark jobs.

It walks tags with a tokenizer and reads fields with the standard library's
HTML parser, so it shares no logic with the column expressions under test.
"""

import datetime
import re
from html.parser import HTMLParser

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)\b([^>]*)>", re.S)
CLASS_ATTR = re.compile(r"""\sclass\s*=\s*(["'])(.*?)\1""", re.S | re.I)


def class_of(tag_text):
    m = CLASS_ATTR.search(tag_text)
    return None if m is None else m.group(2)


def spans(html, tag, accept):
    out, depth, start, inner = [], 0, 0, 0
    for m in TOKEN.finditer(html):
        if m.group(0).startswith("<!--") or m.group(2).lower() != tag:
            continue
        if m.group(1) != "/":
            if depth == 0:
                if accept(m.group(0)):
                    depth, start, inner = 1, m.start(), m.end()
            else:
                depth += 1
        elif depth > 0:
            depth -= 1
            if depth == 0:
                out.append((start, inner, m.start(), m.end()))
    if depth > 0:
        out.append((start, inner, len(html), len(html)))
    return out


def entries(html):
    if html is None:
        return []
    found = spans(html, "li", lambda t: "list-entry" in (class_of(t) or "").split())
    return [html[s:e] for s, _, _, e in found]


def fragment(html, container="events-list events-list-pic100 events-list-psmall"):
    if html is None:
        return None
    found = spans(html, "ul", lambda t: class_of(t) == container)
    if not found:
        return None
    _, i, j, _ = found[0]
    return html[i:j]


class _Fields(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = []
        self.attrs = {}
        self.texts = {}
        self.capture = []
        self.counts_spans = None
        self.fee_strong = None
        self.title_link = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        self.stack.append((tag, a, classes))
        prop = a.get("itemprop")
        if prop and prop not in self.attrs:
            self.attrs[prop] = a
            if prop == "summary":
                self.capture.append(["summary", len(self.stack), []])
        in_counts = any("counts" in c for _, _, c in self.stack[:-1])
        if tag == "span" and in_counts:
            if self.counts_spans is None:
                self.counts_spans = []
            self.capture.append(["span", len(self.stack), []])
        if "counts" in classes and self.counts_spans is None:
            self.counts_spans = []
        if tag == "strong" and any(t == "li" and "fee" in c for t, _, c in self.stack[:-1]) and self.fee_strong is None:
            self.capture.append(["fee", len(self.stack), []])
        if tag == "a" and self.title_link is None and any("title" in c for _, _, c in self.stack[:-1]):
            self.title_link = a

    def handle_endtag(self, tag):
        while self.stack:
            depth = len(self.stack)
            t, _, _ = self.stack.pop()
            for cap in [c for c in self.capture if c[1] == depth]:
                self.capture.remove(cap)
                text = "".join(cap[2])
                if cap[0] == "summary":
                    self.texts.setdefault("summary", text)
                elif cap[0] == "span":
                    self.counts_spans.append(text)
                elif cap[0] == "fee":
                    self.fee_strong = text
            if t == tag:
                break

    def handle_data(self, data):
        for cap in self.capture:
            cap[2].append(data)


def java_trim(s):
    return None if s is None else s.strip("".join(chr(i) for i in range(0x21)))


def strict_ts(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return datetime.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def event_id(href):
    if href is None:
        return None
    seg = re.sub(r"[?#].*$", "", href).rstrip("/").rsplit("/", 1)[-1] if not href.endswith("//") else ""
    return int(seg) if re.fullmatch(r"[0-9]+", seg) and int(seg) < 2**63 else None


def count(text, suffix):
    if text is None:
        return None
    v = java_trim(text).replace(suffix, "")
    if re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31:
        return int(v)
    return None


def parse_entry(entry_html):
    """(fields dict, reason) of one entry, like the record extraction."""
    p = _Fields()
    p.feed(re.sub(r"<!--.*?(?:-->|\Z)", "", entry_html, flags=re.S))
    p.close()
    url = p.attrs.get("url", {})
    eid = event_id(url.get("href")) if "url" in p.attrs else None
    spans_ = p.counts_spans or []
    join = count(spans_[0], "人参加") if len(spans_) >= 1 else None
    interest = count(spans_[2], "人感兴趣") if len(spans_) >= 3 else None
    reason = None
    if eid is None:
        reason = "bad id"
    elif len(spans_) < 3 or join is None or interest is None:
        reason = "bad count"
    loc = p.attrs.get("location", {}).get("content") if "location" in p.attrs else None
    summary = p.texts.get("summary")
    fields = {
        "id": eid,
        "title": java_trim(summary) if "summary" in p.attrs else None,
        "address": loc if loc else None,
        "start_date": strict_ts(p.attrs.get("startDate", {}).get("datetime")),
        "end_date": strict_ts(p.attrs.get("endDate", {}).get("datetime")),
        "people_join": join,
        "people_interested": interest,
        "raw_title": None if p.title_link is None else p.title_link.get("title"),
        "start_text": p.attrs.get("startDate", {}).get("datetime"),
        "end_text": p.attrs.get("endDate", {}).get("datetime"),
        "fee": java_trim(p.fee_strong),
        "joined_text": java_trim(spans_[0]) if len(spans_) >= 1 else None,
        "interested_text": java_trim(spans_[2]) if len(spans_) >= 3 else None,
    }
    return fields, reason


DISTRICTS = ("黄浦区", "徐汇区", "静安区", "闸北区", "杨浦区", "宝山区", "浦东新区", "松江区", "奉贤区",
             "卢湾区", "长宁区", "普陀区", "虹口区", "闵行区", "嘉定区", "金山区", "青浦区", "崇明县")
TYPES = ("music", "drama", "salon", "party", "film", "exhibition", "commonweal", "travel", "sports", "others")


def first_in(text, terms, default=None):
    if text is None:
        return default
    for t in terms:
        if t in text:
            return t
    return default
