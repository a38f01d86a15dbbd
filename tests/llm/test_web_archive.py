"""Derivative records, their links to the response, and the written form."""

import gzip
import glob
import json
import os
import time
from html.parser import HTMLParser

from lapsewatch.llm.web_archive import Page, derivative_records, digest, visible_text, write_archive
from lapsewatch.session import new_run_dir

HTML = """<html><head><title>A &amp; B</title><script>var x="<p>";</script></head><body><nav>menu</nav>
<!-- no --><p>One <b>two</b>&nbsp;three<p>if a &lt; b <a class=x href='/c?d=1&amp;e'>link</a></p></body></html>"""


def test_visible_text():
    assert visible_text(HTML) == "One two three\nif a < b link"
    assert visible_text("a < b and <unclosed") == "a < b and <unclosed"
    assert visible_text("<!-- never closed <p>x") == "" and visible_text("<" * 20_000)


def test_custom_and_unclosed_elements_keep_the_text():
    article = "<p>All of the article.</p>"
    for before in ("<nav-menu>x</nav-menu>", "<title-bar>x</title-bar>", "<nav>x", "<template>x", "<title>x",
                   "<nav><noscript>y</nav>x"):
        assert visible_text(before + article).split() == ["x", "All", "of", "the", "article."], before
    assert visible_text("<nav>x" + article + "<nav>menu</nav>").endswith("All of the article.")
    assert visible_text("<nav>a<nav>b</nav>c</nav>" + article) == "All of the article."
    assert visible_text("<title>The <script> tag</title>" + article) == "All of the article."
    assert visible_text(article + "<script>never closed <p>x") == "All of the article."
    assert visible_text("<nav>" * 50_000 + "<title>" * 50_000) == ""
    assert Page("<title-bar>x</title-bar><title>y</title>").title == "y"


def test_unclosed_tags_take_time_in_proportion():
    # Made-up pages: megabytes of tags that never close, with and without a last bracket.
    for tag in ("<a ", "<title ", "<title>", "<nav ", "<nav>", "<p ", "<a href=", "<a<", "</nav>", "<!--", "< ",
                "<script ", "</title ", "<a href='", "<!-- -->", "<title></nav>"):
        for end in ("", ">", "</title>"):
            start = time.process_time()
            visible_text(tag * (1_000_000 // len(tag)) + end)
            assert time.process_time() - start < 10, tag


class Reader(HTMLParser):
    """Text by the standard library's parser, without menus, code and titles."""

    def __init__(self, html):
        super().__init__()
        self.hidden, self.seen = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style", "title", "nav", "noscript", "template"):
            self.hidden.append(tag)

    def handle_endtag(self, tag):
        if tag in self.hidden:
            self.hidden.remove(tag)

    def handle_data(self, data):
        if not self.hidden:
            self.seen.append(data)


def test_pages_read_as_by_the_standard_parser(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")).collect()
    for page in pages:
        assert "".join(visible_text(page.html).split()) == "".join("".join(Reader(page.html).seen).split())


def test_records_refer_to_their_response(spark, tmp_path):
    rows = [("<urn:1>", "http://x.example/", "2024-06-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s: t", HTML, 1),
            (None, None, None, None, None, 2)]
    responses = spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, headers string, html string, block int")
    records = derivative_records(responses)
    found = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert len(found) == 4 and len({r.record_id for r in found.values()}) == 4
    meta = json.loads(found["<urn:1>", "metadata"].block)
    assert meta == {"status": "HTTP/1.1 200 OK", "headers": [["Server", "s: t"]], "title": "A & B",
                    "links": ["/c?d=1&e"]}
    text = found["<urn:1>", "conversion"]
    assert text.source_digest == digest(HTML) and text.content_length == len(text.block.encode())
    assert found[None, "conversion"].block == ""
    path = new_run_dir(spark, "archive-test")
    write_archive(records.where("refers_to IS NOT NULL"), path)
    data = b"".join(gzip.open(f).read() for f in sorted(glob.glob(path.removeprefix("file:") + "/*.gz")))
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert fields["WARC-Refers-To"] == "<urn:1>" and digest(rest[:size].decode()) == fields["WARC-Block-Digest"]
        assert fields["WARC-Refers-To-Payload-Digest"] == digest(HTML)
        assert rest[size:size + 4] == b"\r\n\r\n"
        data = rest[size + 4:]


def test_digests_are_kept_and_unnamed_responses_told_apart(spark):
    responses = spark.createDataFrame(
        [(None, None, None, None, "<p>a", "sha1:OWN"), (None, None, None, None, "<p>b", None)],
        "record_id string, target_uri string, date string, headers string, html string, payload_digest string")
    records = derivative_records(responses).collect()
    assert len({r.record_id for r in records}) == 4
    assert {r.source_digest for r in records} == {"sha1:OWN", digest("<p>b")}
    assert derivative_records(responses.limit(0)).count() == 0
