"""Plain-Python restatements of the parsing rules, for brute-force comparison with the Spark expressions."""

from __future__ import annotations

import datetime as dt
import html
import re
from decimal import Decimal

WS = r"\s"  # Python's \s already covers Unicode white space, U+00A0 included


def count(text):
    if text is None or text == "":
        return 0
    try:
        float(text)
        whole = int(Decimal(text.strip()))
    except (ValueError, OverflowError, ArithmeticError):
        return 0
    return whole if -(1 << 63) <= whole < 1 << 63 else 0


def mixed_date(text):
    if text is None or text == "":
        return None
    try:
        number = float(text)
    except ValueError:
        number = None
    if number is not None:
        if number != number or number in (float("inf"), float("-inf")):
            return None
        seconds = number / 1e9 if number > 1e15 else number / 1e3 if number > 1e12 else number
        try:
            return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).date()
        except OverflowError:
            return None
    head = text[:10]
    for fmt in ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(head, fmt).date()
        except ValueError:
            continue
    return None


def page_text(page):
    if page is None:
        return None
    out = re.sub(r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>", "", page)
    out = re.sub(r"(?s)<!--.*?-->", "", out)
    out = re.sub(r"<[^>]*>", "", out)
    return re.sub(r"&(#[0-9]+;|#[xX][0-9a-fA-F]+;|[A-Za-z][A-Za-z0-9]*;)",
                  lambda m: html.unescape(m.group(0)) if m.group(0)[1:] in html.entities.html5
                  or m.group(0)[1] == "#" else m.group(0), out)


def durations(text):
    if text is None:
        return None, None
    unit_h, unit_m = r"(?:hour|hr|h)s?", r"(?:minute|min|m)"
    for pattern, pick in ((rf"([0-9]+){WS}*{unit_h}{WS}+([0-9]+){WS}*{unit_m}", lambda m: (int(m[1]), int(m[2]))),
                          (rf"([0-9]+){WS}*{unit_h}", lambda m: (int(m[1]), 0)),
                          (rf"([0-9]+){WS}*{unit_m}", lambda m: (0, int(m[1])))):
        found = re.search(pattern, text)
        if found:
            return pick(found)
    return 0, 0


def keyed(text, key):
    if text is None:
        return None
    m = re.search(re.escape(key) + rf"([0-9]+){WS}*Hour\(s\){WS}*and{WS}*([0-9]+){WS}*Minute\(s\)", text, re.I)
    return (int(m[1]), int(m[2])) if m else None


def nearby(text, name):
    if text is None:
        return None
    m = re.search(re.escape(name) + rf".*?([0-9]+){WS}*(?:hour|hr).*?([0-9]+){WS}*(?:minute|min)", text, re.I | re.S)
    if m:
        return int(m[1]), int(m[2])
    m = re.search(re.escape(name) + rf".*?([0-9]+){WS}*(?:minute|min)", text, re.I | re.S)
    return (0, int(m[1])) if m else None


def rendered(text, city, name):
    if text is None:
        return None
    m = re.search(rf"(?:{re.escape(city)}|{re.escape(name)}).*?([0-9]+){WS}*(?:hour|hr)(?:([0-9]+){WS}*(?:minute|min)?)?",
                  text, re.I | re.S)
    return (int(m[1]), int(m[2] or 0)) if m else None


def last_updated(page):
    if page is None:
        return None
    m = re.search(rf"Last Updated:{WS}*([^<]*)", page)
    if not m:
        return None
    value = m[1].strip()
    return value or None
