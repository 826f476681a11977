"""Fighters by profile link, and figures found by column header."""

import re

from cornerman.plans import directory, extract

import pages as P
from helpers import bag


def _linked(page: str, *fighters: tuple[str, str]) -> str:
    links = "".join(f'<a href="{P.SITE}/fighter-details/{k}">\n {name} </a>' for k, name in fighters)
    return page.replace("<body>", f"<body>{links}")


def _crawl(spark, pages):
    return P.crawl_table(spark, [(i, f"{P.SITE}/fight-details/{i}", i, 200, html) for i, html in enumerate(pages)])


def test_namesakes_keep_separate_records(spark):
    page = P.bout_page("Ana Reyes", "Bo Lind")
    crawl = _crawl(spark, [
        _linked(page, ("a1", "Ana Reyes"), ("a1", "Ana  Reyes"), ("b", "Bo Lind"), ("c", "Ringside Guest")),
        _linked(P.bout_page("Bo Lind", "Ana Reyes", "D"), ("b", ""), ("a2", "Ana Reyes")),
        _linked(P.bout_page("Ana Reyes", "Cy Moss", "L"), ("a1", "Ana Reyes-Vale"), ("d", "Ana Reyes-Vale")),
        _linked(page, ("a1", "Alone"), ("a1", "Alone")),
        _linked(P.bout_page("Eve Ode", "Flo Park", totals=False), ("e", "Eve Ode"), ("f", "Flo Park")),
    ])
    found = {r.fighter_url.rsplit("/", 1)[1]: tuple(r)[1:] for r in directory.fighter_directory(crawl).collect()}
    assert found == {
        "a1": (["Ana Reyes", "Ana Reyes-Vale"], 2, 1, 1, 2),
        "a2": (["Ana Reyes"], 1, 0, 0, 1),
        "b": (["Bo Lind"], 2, 0, 1, 0),
        "d": (["Ana Reyes-Vale"], 1, 1, 0, 1),
    }


def test_shared_names_equal_comparing_all(spark):
    import random

    rng = random.Random(3)
    rows = [(k, sorted(rng.sample("ABCDEFGHIJ", rng.choice([0, 1, 1, 2, 3])))) for k in range(60)]
    df = directory.with_namesakes(spark.createDataFrame(rows, "fighter_url int, names array<string>"))
    want = {k: sum(bool(set(own) & set(names)) for j, names in rows if j != k) for k, own in rows}
    assert {r.fighter_url: r.n_namesakes for r in df.collect()} == want


def _control(spark, *pages):
    return extract.bout_control(extract.parse_bout_pages(_crawl(spark, pages)))


def test_figures_follow_their_headers(spark):
    late = P.bout_page("Ana Reyes", "Bo Lind")
    early = late.replace("<th>Rev.</th><th>Ctrl</th>", "<th> PASS </th><th>Rev.</th>")
    # The last two columns change places together with their headers.
    cells = re.findall(r'<td class="c">.*?</td>', late, re.S)
    moved = late.replace("<th>Rev.</th><th>Ctrl</th>", "<th>Ctrl</th><th>Rev.</th>")
    moved = moved.replace(cells[-2] + cells[-1], cells[-1] + cells[-2])
    unnamed = re.sub("<thead>.*?</thead>", "", late)
    rows = _control(spark, late, early, moved, unnamed).collect()
    found = {(int(r.url.rsplit("/", 1)[1]), r.side): tuple(r)[2:] for r in rows}
    assert found == {
        (0, 1): ("Ana Reyes", None, 2, 83), (0, 2): ("Bo Lind", None, 0, 4),
        (1, 1): ("Ana Reyes", 2, None, None), (1, 2): ("Bo Lind", 0, None, None),
        (2, 1): ("Ana Reyes", None, 2, 83), (2, 2): ("Bo Lind", None, 0, 4),
        (3, 1): ("Ana Reyes", None, None, None), (3, 2): ("Bo Lind", None, None, None),
    }


def test_totals_in_another_layout(spark):
    parsed = extract.parse_bout_pages(_crawl(spark, [P.bout_page("Ana Reyes", "Bo Lind")]))
    row = extract.bout_totals(parsed, [*extract.CELL_ORDER[:8], "rev", "control"]).first()
    assert (row.fighter_1_rev, row.fighter_1_pass, row.fighter_2_sub_attempts) == (2, None, 1)
    usual = extract.bout_totals(parsed)
    assert usual.first().fighter_1_pass == 2
    assert bag(usual.select("url").collect()) == bag([[row.url]])
