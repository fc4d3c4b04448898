"""Text blocks of pages whose elements lack an end tag."""

import pytest

from edgeweave.llm.main_text import blocks


@pytest.mark.parametrize("before", [
    "<html><head><title>No</title><meta charset=utf-8><body>", "<head><style>p {}</style>",
    "<head><title>No</title></head><svg width='1'/>", "<svg><text>No</text></svg><button>",
    "<select><option>No</select>", "<script>No</script><svg viewBox='0 0 1 1' />"])
def test_elements_without_end_tag_do_not_swallow_the_page(before):
    assert [b.text for b in blocks(f"{before}<p>First.<p>Second.")] == ["First.", "Second."]


def test_apostrophes_in_unquoted_attributes():
    page = "<p title=it's>One.</p><p>Two.</p><p>It isn't three.</p><p title='a > b' id = \"c>d\">Four.</p>"
    assert [b.text for b in blocks(page)] == ["One.", "Two.", "It isn't three.", "Four."]
