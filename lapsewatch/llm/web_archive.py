"""Derivative records of a web archive: metadata and plain text of each response.

Every response gives two records that refer to it by its record id and keep its
address, date and payload digest: a ``metadata`` record with the response's
headers, title and links as JSON, and a ``conversion`` record with the visible
text.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, "
           "date string, content_type string, source_digest string, block_digest string, "
           "content_length long, block string")
# A tag's name ends at white space, "/" or ">": <nav-menu> is not a <nav>.
TAG = re.compile(r"<!--|<(?P<end>/?)(?:(?P<name>[a-z]+[1-6]?)(?=[\s/>])|[a-z!])", re.I)
LINE = {"p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article",
        "section", "header", "footer", "blockquote", "pre", "hr", "body"}
CODE, UNSEEN = ("script", "style"), ("noscript", "template", "nav")
CODE_OR_COMMENT = re.compile(r"<!--|<(?:script|style)(?=[\s/>])", re.I)
LINK = re.compile(r"""<a(?=[\s/])[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


def digest(block: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block.encode()).digest()).decode()


class _Next:
    """The first match at or after a place; places only move forward, so each is sought once."""

    def __init__(self, pattern: str, html: str):
        self.pattern, self.html, self.span = re.compile(pattern, re.I), html, (-1, -1)

    def __call__(self, place: int) -> tuple[int, int]:
        if self.span[0] < place:
            found = self.pattern.search(self.html, place)
            self.span = found.span() if found else (len(self.html) + 1,) * 2
        return self.span


class Page:
    """Text, title and links of a page, read in one pass over its tags.

    Scripts, styles and comments that are never closed run to the end of the page;
    of titles, menus and templates that are never closed, the content stays.
    """

    def __init__(self, html: str):
        self.html, self.title, self.links = html, None, []
        self.parts: list[tuple[int, int, str]] = []  # start, end, and what the text has instead
        opened: dict[str, list[int]] = {name: [] for name in UNSEEN}
        closing = {name: _Next(rf"</{name}\s*>", html) for name in (*CODE, "title")}
        closing["!"], title, bracket = _Next("-->", html), _Next(r"<title(?=[\s/>])", html), _Next(">", html)
        at = 0
        while tag := TAG.search(html, at):
            start, name = tag.start(), (tag["name"] or "").lower()
            if bracket(start)[0] > len(html):  # nothing closes any more
                if rest := CODE_OR_COMMENT.search(html, start):
                    self.parts.append((rest.start(), len(html), " "))
                break
            at, text = bracket(start)[1], "\n" if name in LINE else ""
            if tag[0] == "<!--" or name in CODE and not tag["end"]:
                at, text = min(closing[name or "!"](tag.end())[1], len(html)), " "
            elif name == "title" and not tag["end"]:
                end = closing[name](at)
                if end[1] <= len(html) and title(start + 1)[0] > end[0]:
                    self.title = self.title or " ".join(unescape(html[at:end[0]]).split())
                    at, text = end[1], " "
            elif name == "a" and (link := LINK.match(html, start)):
                self.links.append(unescape("".join(g or "" for g in link.groups())))
            elif name in UNSEEN and not tag["end"]:
                opened[name].append(start)
            elif name in UNSEEN and opened[name]:
                first = opened[name].pop()
                self.parts.append((first, at, " "))
                for inner in opened.values():  # what was opened inside ends here too
                    while inner and inner[-1] > first:
                        inner.pop()
            self.parts.append((start, at, text))

    def text(self) -> str:
        """What a reader sees, a line for each block element."""
        seen, at = [], 0
        for start, end, instead in sorted(self.parts, key=lambda part: (part[0], -part[1])):
            if start >= at:
                seen += self.html[at:start].replace("\n", " "), instead
                at = end
        seen.append(self.html[at:].replace("\n", " "))
        lines = unescape("".join(seen)).split("\n")
        return "\n".join(line for part in lines if (line := " ".join(part.split())))


def visible_text(html: str) -> str:
    """Text outside scripts, styles, menus and comments, a line for each block element."""
    return Page(html).text()


def metadata(page: Page, headers: str) -> str:
    """The response's status line, headers, title and links in order, as JSON."""
    status, *lines = headers.splitlines() or [""]
    return json.dumps({
        "status": status,
        "headers": [[name.strip(), value.strip()] for name, colon, value
                    in (line.partition(":") for line in lines) if colon],
        "title": page.title, "links": page.links,
    }, ensure_ascii=False)


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two RECORDS rows for each row of ``responses``.

    Needs the columns ``record_id, target_uri, date, headers, html``.  A column
    ``payload_digest`` gives the stored response's own digest; where it is absent or
    null, one of the html is made.  Other columns are ignored.  Record ids follow from
    the response's id and the record's type, so a repeated run gives the same ids; a
    response without an id is known by its address, date and digest.  Null headers or
    html count as empty, and repeated responses give repeated rows.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]
    stored = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for source, uri, date, headers, html, payload in rows.itertuples(index=False, name=None):
                page, payload = Page(html or ""), payload or digest(html or "")
                known = f"{source} {uri}" if source else f"{source} {uri} {date} {payload}"
                for kind, content_type, block in (
                        ("metadata", "application/json", metadata(page, headers or "")),
                        ("conversion", "text/plain", page.text())):
                    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {known}").urn
                    out.append((f"<{own}>", kind, source, uri, date, content_type, payload,
                                digest(block), len(block.encode()), block))
            yield pd.DataFrame(out, columns=names)

    return responses.select("record_id", "target_uri", "date", "headers", "html",
                            stored.cast("string").alias("payload_digest")).mapInPandas(convert, RECORDS)


def archive_text(records: DataFrame) -> DataFrame:
    """Each record in the archive format, as ``value``, without its closing blank lines."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fields = [("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"),
                  ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri"),
                  ("WARC-Date", "date"), ("WARC-Refers-To-Payload-Digest", "source_digest"),
                  ("WARC-Block-Digest", "block_digest"),
                  ("Content-Type", "content_type"), ("Content-Length", "content_length")]
        for rows in batches:
            yield pd.DataFrame({"value": ["\r\n".join(
                ["WARC/1.1", *(f"{name}: {row[c]}" for name, c in fields if row[c] is not None),
                 "", row["block"]]) for row in rows.to_dict("records")]}, dtype=object)

    return records.mapInPandas(write, "value string")


def write_archive(records: DataFrame, path: str) -> None:
    """Writes ``records`` as compressed archive files into the new folder ``path``."""
    archive_text(records).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
