"""Ratings of a page's site and directory, against a plain version."""

import re

import pytest

from rankforge.llm.quality import neighbour_ratings
from rankforge.llm.queries import quality_sites, table

# Made-up addresses.
PAGES = [
    (1, "http://A.test/x/1", 1), (2, "http://a.test:80/x/2", 0), (3, "http://a.test/X/2", 1), (4, "http://a.test/x/1", None),
    (5, "http://a.test?u=http://b.test/x/1", 1), (6, "http://b.test/page", 1), (7, "a.test/x/1", 0), (8, None, 1),
    (9, "http://a.test//1", 0), (10, "http://\u00c4.test/x#/y/", None), (11, "http://", None), (12, "http://a.test/x/1", 1),
]


def _place(url):
    if not url or "://" not in url:
        return "", ""
    after = url.split("://", 1)[1]
    site = re.split("[/?#:]", after)[0]
    steps = re.split("[?#]", after)[0].split("/")
    return "".join(c.lower() if c.isascii() else c for c in site), steps[1] if len(steps) > 2 else ""


def _expected(pages):
    placed = [(p, q, *_place(u)) for p, u, q in pages]
    rows = []
    for i, (page, quality, site, directory) in enumerate(placed):
        row = [page, quality, site, directory]
        for same in (lambda o: o[2] == site, lambda o: o[2:] == (site, directory)):
            rated = [o[1] for j, o in enumerate(placed) if j != i and o[1] is not None and same(o)]
            row += [len(rated), sum(rated) / len(rated) if rated else None]
        rows.append(tuple(row))
    return sorted(rows, key=repr)


def test_neighbour_ratings_of_odd_addresses(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, quality int")
    assert sorted(map(tuple, neighbour_ratings(pages).collect()), key=repr) == _expected(PAGES)
    assert neighbour_ratings(pages.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, which):
    folder = f"{data_root}/{which}"
    pages = [tuple(r) for r in table(spark, folder, "site_pages").select("page_id", "url", "quality").collect()]
    assert sorted(map(tuple, quality_sites(spark, folder).collect()), key=repr) == _expected(pages)
