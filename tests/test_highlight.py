"""Pages with a query's words marked."""

import re

from rankforge.functions.marks import mark_words
from rankforge.plans import ranking
from tests import brute


def test_only_visible_words_are_marked():
    # Made-up pages.
    def check(page, expected):
        assert mark_words(page, {"cat", "dog,"}) == (expected, expected.count("<mark>"))
    check("", "")
    check("Cat cats dog DOG,", "<mark>Cat</mark> cats dog <mark>DOG,</mark>")
    check("<title>cat</title><p class='x cat y'>cat<!-- cat --></p>", "<title>cat</title><p class='x cat y'><mark>cat</mark><!-- cat --></p>")
    check("c<b>at</b> <i>cat</i>s", "c<b>at</b> <i><mark>cat</mark></i>s")
    check("<script> cat </script ><script-x>cat", "<script> cat </script ><script-x><mark>cat</mark>")
    check("<sc<!-- x -->ript> cat </script> cat", "<sc<!-- x -->ript> cat </script> <mark>cat</mark>")
    check("<x <b> cat > cat &#99;at  cat", "<x <b> cat > <mark>cat</mark> &#99;at  cat")
    check("1 < 2 cat <", "1 < 2 <mark>cat</mark> <")


def test_pages_of_missing_screenshots(spark, small, odd):
    for tables in (small, odd):
        titles = {t.query_id: set(brute.tokenize(t.title)) - {""} for t in brute.table(tables, "topics").itertuples()}
        assets = set(brute.table(tables, "asset_files")["path"])
        pages = {}
        for r in brute.table(tables, "crawl_records").itertuples():
            if r.warc_type == "response" and isinstance(r.trec_id, str):
                pages[r.trec_id] = max(pages.get(r.trec_id, ()), (r.warc_date, r.record_id, bytes(r.payload)))
        expected = {(j.query_id, j.doc_id) for j in brute.table(tables, "judgments").itertuples()
                    if j.query_id in titles and j.doc_id in pages and f"shots_query/{j.query_id}-{j.doc_id}.png" not in assets}
        rows = ranking.highlighted_pages(spark, tables).collect()
        assert expected and sorted((r.query_id, r.doc_id) for r in rows) == sorted(expected)
        for r in rows:
            page = pages[r.doc_id][2].decode("utf-8", "replace")
            assert r.image_path == f"shots_query/{r.query_id}-{r.doc_id}.png"
            assert (r.html, r.n_marks) == mark_words(page, titles[r.query_id])
            assert re.sub("</?mark>", "", r.html) == re.sub("</?mark>", "", page)
        assert any(r.n_marks for r in rows)
