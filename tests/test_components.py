"""Connected components: exact against a union-find over the same edges."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb

from streamsight.operators.components import component_roots
from streamsight.plans import login


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_long_path_and_cycle_converge(spark):
    # A path of 200 nodes needs many rounds of plain label propagation.
    pairs = [(i, i + 1) for i in range(1000, 1199)] + [(5, 6), (6, 7), (7, 5), (42, 42)]
    edges = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = {r.node: r.root for r in component_roots(edges).collect()}
    expected = _union_find([p for p in pairs if p[0] != p[1]])
    expected[42] = 42
    got.setdefault(42, 42)
    assert got == expected


def test_login_components_match_union_find(spark, odd_dir):
    got = {r.user_id: (r.component, r.component_users, r.component_ips)
           for r in login.login_ip_user_components(spark, odd_dir).collect()}
    path = os.path.join(odd_dir, "login_events.parquet")
    pairs = duckdb.sql(
        f"SELECT DISTINCT user_id, ip FROM read_parquet('{path}') "
        "WHERE event_type = 'fail' AND ip IS NOT NULL").fetchall()
    roots = _union_find([((0, u, ""), (1, 0, ip)) for u, ip in pairs])
    members = defaultdict(list)
    for node, root in roots.items():
        members[root].append(node)
    expected = {}
    for nodes in members.values():
        users = [n[1] for n in nodes if n[0] == 0]
        ips = [n for n in nodes if n[0] == 1]
        for u in users:
            expected[u] = (min(users), len(users), len(ips))
    assert got == expected
