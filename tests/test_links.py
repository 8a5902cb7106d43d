import random

from logwarden.operators.links import connected_components
from logwarden.plans.investigation import linked_account_groups
from tests.support import collect_by_key
from tests.tables import make_event, write_inputs


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    shuffled_nodes = rng.sample(range(1_000, 1_120), k=120)
    edges = [
        *((node, node + 1) for node in range(120)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_500, node) for node in range(2_000, 2_400)),
        *(
            (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300))
            for _ in range(160)
        ),
        (9_000, 9_000),
        (1, 0),
    ]
    components = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_by_key(
        components, "node", "component"
    ) == reference_connected_components(edges)


def test_accounts_are_linked_only_by_ips_with_majority_failures(spark, tmp_path):
    attempts = [
        ("half", "a", "failure"),
        ("half", "b", "success"),
        ("most", "c", "failure"),
        ("most", "c", "failure"),
        ("most", "d", "success"),
        ("single", "d", "failure"),
        ("alone", "e", "failure"),
        ("alone", None, "failure"),
    ]
    log = [
        make_event(event_id, source_ip=ip, user_id=user, status=status)
        for event_id, (ip, user, status) in enumerate(attempts)
    ]
    groups = linked_account_groups(spark, write_inputs(tmp_path, access_log=log))
    assert sorted(map(tuple, groups.collect())) == [
        ("c", "c", 2, 2, 0),
        ("d", "c", 2, 2, 1),
    ]
