import hashlib

from vitrine.llm import rendering, warc

PAGE = """<!DOCTYPE html><html><head><title>Not shown</title><style>p{}</style><script>var t="</p>";</script></head><body>
<h1>Head &amp; line</h1><p>One  two<br>three<p><b>Bold <i>text</b> on<div hidden>gone</div><div style="display: none">gone</div>
<ul><li>first<li>second<ol><li>a<li>b</ol></ul><table><caption>Cap</caption><tr><th>Name<th>No<tr><td>Long name<td>7</table>
<pre>x
  y</pre><div>end</div>after"""


def test_page_layout():
    assert rendering.visible_text(PAGE) == """Head & line

One two
three

Bold text on

- first
- second

  1. a
  2. b

Cap
Name       No
Long name  7

x
  y

end
after"""


def test_all_that_browsers_show_is_kept():
    text = rendering.visible_text
    assert text('<p style="backface-visibility: hidden">front</p><p style="color:red; VISIBILITY:hidden">gone</p>') == "front"
    assert text("<html><head><title>T</title><meta charset=utf-8><p>shown</p>more") == "shown\n\nmore"
    assert text("<head><template><p>gone</p></template><link href=x>shown") == "shown"
    assert text("<p>Size <select><option>small<option selected>large</select> now</p>") == "Size\nsmall\nlarge\nnow"
    assert text("<p>Note <textarea>one\n  two</textarea></p>") == "Note\none\n  two"
    assert text("<svg><title>gone</title><defs><text>gone</text></defs><text>North</text><text>South</text></svg>") == "North\nSouth"


def test_comments_hide_nothing_else():
    text = rendering.visible_text
    assert text("<p>a</p><!-- x --!><p>b</p>") == "a\n\nb"
    assert text('<script>var x="<!--";</script>hello') == "hello"
    assert text("a<!-->b<!--->c<!-- > -- > <p>gone</p> -->d<!-- open <p>gone") == "abcd"


def test_cells_keep_their_columns():
    text = rendering.visible_text
    assert text("<table><tr><th rowspan=2>Year<th colspan=2>Sold<tr><td>old<td>new<tr><td>1999<td>7<td>12</table>") == (
        "Year  Sold\n      old  new\n1999  7    12")
    assert text("<table><tr><td colspan=3>A long title<td>x<tr><td>1<td>2<td>3<td>4</table>") == "A long title  x\n1  2  3       4"
    assert text("<table><tr><td><td>b<tr><td colspan=x rowspan=-1>a<td colspan=99999999999>c</table>") == "   b\na  c"


def test_list_numbers_and_dialogs():
    text = rendering.visible_text
    assert text("<ol start=5><li>a<li value=9>b<li>c</ol><ol start=x><li>d<ul><li>e</ul></ol>") == (
        "5. a\n9. b\n10. c\n\n1. d\n\n   - e")
    assert text("<dialog>gone</dialog><dialog open>shown</dialog>") == "shown"


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", "a"), (3, "<b>" * 5000 + "deep" + "</b>" * 5000, "b"), (4, "plain", None), (4, "plain", None),
            (5, "<p>" + "word " * 200_000, None), (6, "<td>cell</td></table></p>&#x27;<!-- x", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted((r["page_id"], r["text"]) for r in rendering.render_pages(pages).collect())
    assert got == [(1, ""), (2, ""), (3, "deep"), (4, "plain"), (4, "plain"), (5, ("word " * 200_000).strip()), (6, "cell'")]
    assert rendering.render_pages(pages.limit(0)).count() == 0


def test_archives_round_trip(spark):
    html = {7: "same ü", 3: "same ü", 9: "", 2: None, 5: "x\r\n\r\nWARC/1.1\r\n", 8: "other", 11: "same ü", 12: "z" * 3_000_000}
    pages = spark.createDataFrame([(i, None if i == 8 else f"https://example.org/{i}\n", h) for i, h in html.items()],
                                  "page_id long, url string, html string").repartition(3)
    captures = warc.assemble_captures(warc.read_records(warc.write_archives(pages))).collect()
    assert len(captures) == len(html)
    page_of = {r["record_id"]: int(r["metadata"][0]["fields"].split(":")[1]) for r in captures}
    first = {}
    for i in sorted(html):
        first.setdefault(html[i] or "", i)
    for r in captures:
        i, response = page_of[r["record_id"]], r["response"]
        payload = (html[i] or "").encode()
        holder = first[html[i] or ""]
        assert (response["payload_bytes"], response["payload_digest"]) == (len(payload), warc.digest(payload))
        assert response["record_type"] == ("response" if holder == i else "revisit")
        assert bytes(response["payload"]) == (payload if holder == i else b"")
        assert page_of.get(response["refers_to"]) == (None if holder == i else holder)
        assert len(r["requests"]) == len(r["metadata"]) == 1
    assert warc.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").digest_size == 20
    assert warc.assemble_captures(warc.read_records(warc.write_archives(pages.limit(0)))).count() == 0
