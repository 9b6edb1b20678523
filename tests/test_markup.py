"""Reading of HTML that leaves elements open, closes them twice or ends early."""

from kinora.functions.markup import attributes, walk


def shape(html):
    return "".join({"open": f"<{name}>", "close": f"</{name}>", "text": name}[kind] for kind, name, _ in walk(html))


def test_every_element_is_closed_within_its_parent():
    assert shape("<p><b>one<br><p>two") == "<p><b>one<br></br></b></p><p>two</p>"
    assert shape("<ul><li>a<li>b<ul><li>c</ul></ul>d") == (
        "<ul><li>a</li><li>b<ul><li>c</li></ul></li></ul>d")
    assert shape("<table><tr><td>a<td>b<tr><td>c</table>") == (
        "<table><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></table>")
    assert shape("a</p></div>b<div></b>c</DIV>") == "ab<div>c</div>"


def test_texts_and_references():
    assert shape("a &lt;b&gt; &amp;lt; 1 < 2 &eacute;&#233;") == "a <b> &lt; 1 < 2 éé"
    assert shape("<script>if (a<b) '</p>'</script>c<!-- <p> -->d<!--->e<title>&amp;</title>") == (
        "<script></script>cde<title>&</title>")
    assert shape("a<!-- no end <p>") == shape("a<p") == "a"
    assert shape("a<script>b") == "a<script></script>"
    assert shape("") == ""


def test_attributes():
    start = next(walk("<a href=\"/x?a=1&amp;b=>\" CLASS='b c' hidden id=d>"))
    assert attributes(start[2]) == {"href": "/x?a=1&b=>", "class": "b c", "hidden": "", "id": "d"}


def test_deep_nesting_takes_one_pass():
    assert sum(kind == "close" for kind, *_ in walk("<div><p>" * 50_000)) == 100_000
