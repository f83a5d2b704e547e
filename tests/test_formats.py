"""Test the HTML, XBRL and ZIP readers. All malformed input is synthetic."""

import time
import warnings
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boursework.formats import archive, page, xbrl
from tests.helpers import make_zip

MARKUP = "<div> </div> <p> </p> <li> </li> <ul> </ul> <td> <tr> </table> <a </a> <!-- --> = ' > < & x"


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("<p>One<br>two</p><div>three</div><script>x</script>", "One\ntwo\nthree"),
        ("a\n b&nbsp;&#10;c\u2028d", "a b c d"),
        ("in<b>line</b> <i>tags</i><hr>only", "inline tagsonly"),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", "ab\nc\nd"),
        ("a<!-- </div> -->b<style>p{}</div></style>c", "abc"),
        ("<SCRIPT>if (a<b) '</p>'</SCRIPT >z", "z"),
        ('<img alt="a > b">1 < 2 &amp;lt; &eacute', "1 < 2 &lt; é"),
        ("a</p>b</br>c</h2>d", "a\nb\ncd"),
        ("<b><p>a</b>b</p>c", "ab\nc"),
        ("<p>unclosed<p><span>too", "unclosed\ntoo"),
        ("<div/>inside</div>after", "inside\nafter"),
        ("<textarea></div>&amp;</textarea>", "</div>&"),
        ("  ", ""),
        ("a<svg><title/></svg>b", "ab"),
        ("<td>a", "a"),
        ("<h1>a</h2>b", "a\nb"),
        ("a<!-->b<![if x]>c<!-- -- > --!>d", "abcd"),
    ],
)
def test_extracts_visible_text(inner, text):
    tree = page.parse(f"<p>before<DIV ID=x>{inner}</div>behind")
    assert page.get_visible_text(tree.find(".//div[@id='x']")) == text


@pytest.mark.parametrize(
    ("attributes", "href"),
    [
        ("HREF='/a?x=1&amp;y=2'", "/a?x=1&y=2"),
        ('href="/a?x=1&copy=2&region=3"', "/a?x=1&copy=2&region=3"),
        ("href=/a/b/", "/a/b/"),
        ('title="href=no >" href = "&#47;a" href="second"', "/a"),
        ("href", ""),
        ('data-href="/a"', None),
    ],
)
def test_parses_html_attributes(attributes, href):
    assert page.parse(f"<a {attributes}>x</a>").find("a").get("href") == href


@pytest.mark.parametrize(
    "html",
    [
        "<form><div id=x>a</form>b</div>",
        "<template><div id=x>no</template><div id=x>ab</div>",
    ],
)
def test_surrounding_markup_does_not_change_element_text(html):
    assert page.get_visible_text(page.parse(html).find(".//div[@id='x']")) == "ab"


def test_parses_unmatched_end_tags_in_linear_time():
    start = time.process_time()
    page.parse("<a><div>" + "<span>" * 100_000 + "</a>" * 100_000)
    assert time.process_time() - start < 10


def test_unresolvable_link_is_returned_unchanged():
    anchor = page.parse('<a href="http://[broken">').find("a")
    assert page.resolve_link(anchor, "http://news.example/") == "http://[broken"


@given(st.lists(st.sampled_from(MARKUP.split()) | st.just(" "), max_size=30))
@settings(database=None, derandomize=True)
def test_html_parser_handles_arbitrary_markup(fragments):
    assert isinstance(page.get_visible_text(page.parse("".join(fragments))), str)


@pytest.mark.parametrize(
    "piece", ["<span>x", "<div>", "<a href='", "<!--", "<script ", "<", "<li>"]
)
def test_parses_large_malformed_pages_in_linear_time(piece):
    start = time.process_time()
    page.get_visible_text(page.parse(piece * 50_000))
    assert time.process_time() - start < 5


@pytest.mark.parametrize(
    "xml",
    [
        None,
        "",
        "<xbrl>",
        "<xbrl/><xbrl/>",
        "<xbrl>&nbsp;</xbrl>",
        "<!DOCTYPE xbrl><xbrl/>",
        '<!DOCTYPE xbrl [<!ENTITY e SYSTEM "file:///nowhere">]><xbrl>&e;</xbrl>',
    ],
)
def test_xbrl_parser_returns_none_for_malformed_documents(xml):
    assert xbrl.parse(xml) is None


@pytest.mark.parametrize(
    "start", ["\ufeff", '<?xml version="1.0" encoding="UTF-16"?>', "<!--a-->"]
)
def test_fact_text_concatenates_character_data_and_excludes_descendants(start):
    root = xbrl.parse(
        f"{start}<r><p:a> 1<!--x-->&amp;<b>no</b><![CDATA[é]]> </p:a></r>"
    )
    children = [("b", False, None, False, "no")]
    assert xbrl.extract_facts(root, None) == {
        "p:a": [(0, None, False, "1&é", children)]
    }


def test_unpack_decodes_members_and_keeps_last_duplicate():
    with warnings.catch_warnings(action="ignore"):
        content = make_zip(
            ("a.xbrl", "old"),
            ("a.xbrl", "\ufeffnew\r\n"),
            ("d/b.xbrl", b"\xff"),
            ("c.XBRL", ""),
        )
    assert archive.unpack(content, ".xbrl") == {
        "a.xbrl": "\ufeffnew\r\n",
        "d/b.xbrl": None,
    }


def test_unpack_rejects_corrupt_oversized_or_truncated_archives():
    content = make_zip(
        ("a.xbrl", "good"), ("t.xsd", "schema"), method=zipfile.ZIP_STORED
    )
    assert archive.unpack(content, ".xbrl") == {"a.xbrl": "good"}
    assert archive.unpack(content.replace(b"schema", b"SCHEMA"), ".xbrl") is None
    assert archive.unpack(content, ".xbrl", max_bytes=9) is None
    assert all(
        archive.unpack(content[:end], ".xbrl") is None for end in range(len(content))
    )


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_unpack_handles_single_byte_corruption(method):
    content = make_zip(("a.xbrl", "text " * 20), method=method)
    for offset in range(len(content)):
        for mask in (0x01, 0x80, 0xFF):
            corrupted = bytearray(content)
            corrupted[offset] ^= mask
            assert archive.unpack(bytes(corrupted), ".xbrl") in (
                None,
                {},
                {"a.xbrl": "text " * 20},
            )
