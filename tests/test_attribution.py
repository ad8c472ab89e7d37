from collections import Counter, defaultdict
from itertools import pairwise, product

from footfall.models import markov
from footfall.models.attribution import removal_attribution
from footfall.models.markov import compute_hitting_probabilities
from footfall.plans.bounded import create_local_dataframe
from footfall.plans.lineage import materialize
from footfall.reports.models import (
    origin_removal_attribution,
    purchase_reach_probability,
)
from footfall.sources.tables import EVENT_LOG
from tests.brute_force import complete, group_by, sort_events, read_rows, unit_of
from tests.builders import event, create_dataframe
from tests.compare import assert_same_rows

START, SUCCESS, FAILURE = range(3)


def count_transitions(walks):
    transitions = defaultdict(Counter)
    for walk in walks:
        for source, target in pairwise(walk):
            transitions[source][target] += 1
    return transitions


def compute_conversion_probabilities(transitions, removed_state=None):
    probabilities = defaultdict(float, {SUCCESS: 1.0})
    converged = False
    while not converged:
        converged = True
        for state, targets in transitions.items():
            probability = (
                sum(n * probabilities[target] for target, n in targets.items())
                / targets.total()
            )
            if state != removed_state and probability > probabilities[state]:
                probabilities[state], converged = probability, False
    return probabilities


def session_walk(rows):
    walk, previous = [], None
    for name in (row["event_name"] for row in sort_events(rows)):
        if name == "purchase":
            return [*walk, SUCCESS]
        walk.append((previous, name))
        previous = name
    return [*walk, FAILURE]


def device_walk(rows):
    walk = [START]
    for session in group_by(sort_events(rows), lambda row: row["session_id"]).values():
        origin = session[0]["origin"]
        walk.append("unknown" if origin is None else origin.lower())
        if any(row["event_name"] == "purchase" for row in session):
            return [*walk, SUCCESS]
    return [*walk, FAILURE]


def test_reach_probabilities_match_fixed_point_iteration(spark, data_dir):
    rows = complete(
        read_rows(EVENT_LOG, data_dir), "device_id", "session_id", "ts", "event_name"
    )
    actions = [row for row in rows if row["event_name"] != "experiment_participate"]
    transitions = count_transitions(
        map(session_walk, group_by(actions, unit_of).values())
    )
    probabilities = compute_conversion_probabilities(transitions)
    expected = [
        (*state, targets.total(), probabilities[state])
        for state, targets in transitions.items()
    ]
    assert_same_rows(purchase_reach_probability(spark, data_dir), expected)


def test_removal_effects_match_solving_the_chain_without_each_origin(spark, data_dir):
    rows = complete(read_rows(EVENT_LOG, data_dir), "device_id", "session_id", "ts")
    transitions = count_transitions(
        map(device_walk, group_by(rows, lambda row: row["device_id"]).values())
    )
    baseline = compute_conversion_probabilities(transitions)[START]
    effects = {
        o: 1 - compute_conversion_probabilities(transitions, o)[START] / baseline
        for o in transitions
        if o != START
    }
    conversions_per_effect = sum(
        targets[SUCCESS] for targets in transitions.values()
    ) / sum(effects.values())
    expected = [
        (o, transitions[o].total(), effect, effect * conversions_per_effect)
        for o, effect in effects.items()
    ]
    assert_same_rows(origin_removal_attribution(spark, data_dir), expected)


def test_attribution_is_null_without_conversions(spark):
    events = create_dataframe(
        spark, EVENT_LOG, [event("app_open", "d", "2024-01-01", origin="Home")]
    )
    assert_same_rows(removal_attribution(events, "purchase"), [("home", 1, None, None)])


def test_long_random_walks_match_gamblers_ruin_probabilities(spark):
    transitions = [
        (str(stake), str(stake + step), 1) for stake in range(1, 40) for step in (-1, 1)
    ]
    probabilities = compute_hitting_probabilities(
        create_local_dataframe(
            spark, transitions, "source string, target string, count bigint"
        ),
        create_local_dataframe(spark, [("40",)], "goal string"),
    )
    assert_same_rows(
        probabilities, [("40", str(stake), stake / 40) for stake in range(1, 41)]
    )


def test_hitting_probabilities_are_exact_for_multiple_goals(spark):
    transitions = [
        ("a", "a", 900),
        ("a", "b", 1),
        ("a", "lost", 49),
        ("b", "a", 1),
        ("b", "won", 49),
    ]
    transitions += [("dead end", "lost", 5)]
    probabilities = compute_hitting_probabilities(
        create_local_dataframe(
            spark, transitions, "source string, target string, count bigint"
        ),
        create_local_dataframe(spark, [("won",), ("b",)], "goal string"),
    )
    p_win_from_b = 0.98 / (1 - 0.02 * 0.02)
    expected_win_rows = [
        ("won", "won", 1.0),
        ("won", "b", p_win_from_b),
        ("won", "a", 0.02 * p_win_from_b),
    ]
    assert_same_rows(
        probabilities, [*expected_win_rows, ("b", "b", 1.0), ("b", "a", 0.02)]
    )


def test_solver_does_not_materialize_all_state_pairs(spark, monkeypatch):
    names, materialized_dfs = "abcdefghijkl", []
    transitions = [(a + b, b + c, 1) for a, b, c in product(names, repeat=3)]
    for a, b in product(names, repeat=2):
        transitions += [(a + b, "won", 1), (a + b, "lost", 3)]

    def materialize_spy(rows, label):
        materialized_dfs.append(materialize(rows, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(markov, "materialize", materialize_spy)
    probabilities = compute_hitting_probabilities(
        create_local_dataframe(
            spark, transitions, "source string, target string, count bigint"
        ),
        create_local_dataframe(spark, [("won",)], "goal string"),
    )
    expected = [("won", a + b, 0.25) for a, b in product(names, repeat=2)]
    assert_same_rows(probabilities, [*expected, ("won", "won", 1.0)])
    assert sum(df.count() for df in materialized_dfs) < 2 * len(transitions)


def test_long_walks_with_multiple_goals_across_state_blocks(spark):
    transitions = [
        (str(stake), str(stake + step), 1) for stake in range(1, 40) for step in (-1, 1)
    ]
    probabilities = compute_hitting_probabilities(
        create_local_dataframe(
            spark, transitions, "source string, target string, count bigint"
        ),
        create_local_dataframe(
            spark, [(str(goal),) for goal in range(21, 41)], "goal string"
        ),
        block_states=12,
    )
    expected = [
        (
            str(goal),
            str(stake),
            stake / goal if stake <= goal else (40 - stake) / (40 - goal),
        )
        for goal, stake in product(range(21, 41), range(41))
    ]
    assert_same_rows(probabilities, [row for row in expected if row[2] > 0])
