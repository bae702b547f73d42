"""Connected components against a walk over the same links."""

import random

from opslake.llm.components import connected


def walked(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


def components(spark, links):
    rows = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_chain_star_and_random_links_match_a_walk(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(-7, 300), (300, -7), (9, 9), (500, 500)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    assert components(spark, links) == walked(links)


def test_no_links_give_no_nodes(spark):
    assert components(spark, []) == {}
    assert components(spark, [(3, 3)]) == {}
