"""Connected components against a plain search."""

from __future__ import annotations

import random

from tickloom.llm.components import components


def _plain(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        queue = [start] if start not in root else []
        while queue:
            node = queue.pop()
            if node not in root:
                root[node] = start
                queue.extend(near[node])
    return root


def test_stars_chains_and_random_graphs(spark):
    rng = random.Random(8)
    star = [(500, x) for x in range(501, 900)]
    chain = [(x, x + 1) for x in range(1000, 1060)]
    loose = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    edges = [e for e in star + chain + loose + star[:9] + [(b, a) for a, b in loose[:9]] if e[0] != e[1]]
    got = components(spark.createDataFrame(edges + [(7, 7)], "a long, b long")).collect()
    assert len(got) == len({r["node"] for r in got}) and {r["node"]: r["root"] for r in got} == _plain(edges)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_finished_stars_take_few_stages(spark):
    """Each stage costs every task some files, however few edges there are."""
    context, group = spark.sparkContext, f"stars-{random.random()}"
    edges = spark.createDataFrame([(x % 5, x) for x in range(5, 3000)], "a long, b long")
    context.setJobGroup(group, "components of stars")
    try:
        got = {r["node"]: r["root"] for r in components(edges).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert got == {x: x % 5 for x in range(3000)}
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    ran = [s for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks]
    assert len(ran) <= 8, len(ran)
