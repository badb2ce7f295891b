"""Test model fits against optimality conditions and predictions against held-out data. Injected data is synthetic."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import (
    read_players_and_matches,
    read_rows,
    settings,
    table,
    collect_tuples,
)
from wallchart.models import dropouts, winners
from wallchart.models.elo import elo_ratings
from wallchart.models.persons import link_persons
from wallchart.models.strength import fit_player_strength
from wallchart.models.suspicion import suspicious_results
from wallchart.operators.seats import seats
from wallchart.queries import models
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import ROWS_PER_TASK
from wallchart.sources.tables import load_players_and_matches


def test_fitted_strengths_have_near_zero_gradient(spark, data_dir):
    players = read_rows(data_dir, "players")
    fitted = {
        row.player_id: row
        for row in models.fit_player_strength(spark, data_dir).collect()
    }
    gradient = {p.id: -fitted[p.id].strength for p in players}
    game_counts = Counter()
    for first, second, score in brute_force.games(
        players, read_rows(data_dir, "match_records")
    ):
        residual = score - 1 / (
            1 + math.exp(fitted[second].strength - fitted[first].strength)
        )
        gradient[first] += residual
        gradient[second] -= residual
        game_counts.update([first, second])
    assert len(fitted) == len(players)
    for player_id, row in fitted.items():
        assert row.games == game_counts[player_id]
        assert (
            abs(gradient[player_id]) <= 0.002 * (1 + row.games)
            if row.games
            else row.strength == 0
        )


@pytest.mark.parametrize(
    ("rate", "tolerance"), [(fit_player_strength, 1e-12), (elo_ratings, 0)]
)
def test_distributed_ratings_match_single_task_ratings(spark, rate, tolerance):
    rng = random.Random(4)
    players_df = table(
        spark, "players", [(player_id, "P", player_id // 40) for player_id in range(80)]
    )
    pairings = [
        (t, *rng.sample(range(40 * t, 40 * t + 40), 2)) for t in [0] * 90 + [1] * 400
    ]
    matches_df = table(
        spark,
        "match_records",
        [(n, *pairing, min(pairing[1:])) for n, pairing in enumerate(pairings)],
    )
    single_task_ratings = {
        row.player_id: row[-1] for row in rate(players_df, matches_df).collect()
    }
    with settings(spark, {ROWS_PER_TASK: 120}):
        distributed_ratings = {
            row.player_id: row[-1] for row in rate(players_df, matches_df).collect()
        }
    assert distributed_ratings == pytest.approx(
        single_task_ratings, abs=tolerance, rel=0
    )


def test_winner_log_loss_beats_random_baseline_on_reported_games(spark, sample_dir):
    player_ids = {player.id for player in read_rows(sample_dir, "players")}
    raw_reports = read_rows(sample_dir, "match_reports")
    reports = {
        report.report_id: report
        for report in raw_reports
        if len({report.player1, report.player2} & player_ids) == 2
    }
    rows = models.predict_match_winners(spark, sample_dir).collect()
    pairs = [
        (report_id, *sorted([report.player1, report.player2]))
        for report_id, report in reports.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(pairs)
    decisive = [
        (row, reports[row.report_id].player1)
        for row in rows
        if not reports[row.report_id].is_draw
    ]
    log_losses = [
        -math.log(row.p_low_wins if winner == row.low_id else 1 - row.p_low_wins)
        for row, winner in decisive
    ]
    assert len(log_losses) > 1000
    assert sum(log_losses) / len(log_losses) < 0.64


def test_saved_winner_model_scores_new_pairs(spark, awkward_dir, tiny_tasks, tmp_path):
    players_df, matches_df = load_players_and_matches(spark, awkward_dir)
    ids = sorted(row.id for row in players_df.collect())
    pairs_df = spark.createDataFrame(
        [*zip(ids, ids[1:]), (404, ids[-1])], "low_id long, high_id long"
    )
    scores = sorted(
        collect_tuples(
            winners.train_winner_model(
                players_df, matches_df, str(tmp_path / "model")
            ).score(pairs_df)
        )
    )
    assert scores == sorted(
        collect_tuples(
            winners.load_winner_model(spark, str(tmp_path / "model")).score(pairs_df)
        )
    )
    assert len(scores) == len(ids) - 1
    assert all(0 < probability < 1 for *_, probability in scores)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_dropout_auc_exceeds_threshold_on_held_out_tournaments(spark, samples, scale):
    input_dir = os.path.join(samples, scale)
    expected = {}
    for ranked in brute_force.rank_players_by_tournament(
        *read_players_and_matches(input_dir)
    ).values():
        _, modal_games = max(
            (n, played) for played, n in Counter(row.played for row in ranked).items()
        )
        expected |= {
            row.id: row.played <= modal_games - 2
            for row in ranked
            if modal_games >= 5 and row.played >= 3
        }
    result_df = models.predict_dropouts(spark, input_dir)
    pdf = pd.DataFrame(collect_tuples(result_df), columns=result_df.columns)
    assert dict(zip(pdf.player_id, pdf.left_early)) == expected
    num_pos = pdf.left_early.sum()
    num_neg = (~pdf.left_early).sum()
    auc = (pdf.p_leave.rank()[pdf.left_early].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )
    assert auc > 0.7
    assert dropouts.area_under_curve(result_df) == pytest.approx(auc, abs=0.005)


def test_dropout_predictions_do_not_leak_later_rounds_of_own_tournament(
    spark, sample_dir, tmp_path
):
    players_df, matches_df = load_players_and_matches(spark, sample_dir)
    is_target = col("tournament") == matches_df.agg(F.max("tournament")).first()[0]
    row_number_expr = (
        "row_number() OVER (PARTITION BY player_id ORDER BY match_id) AS n"
    )
    numbered_df = seats(matches_df.where(is_target)).selectExpr(
        "match_id AS id", row_number_expr
    )
    truncated_df = matches_df.where(~is_target).unionByName(
        matches_df.join(numbered_df.where("n <= 3"), "id", "left_semi")
    )

    def train_and_predict(history_df, model_path):
        features_df = materialize(dropouts.opening_features(players_df, history_df))
        dropouts.train_dropout_model(dropouts.with_labels(features_df), str(model_path))
        scored_df = dropouts.load_dropout_model(spark, str(model_path)).score(
            features_df.where(is_target)
        )
        return dict(collect_tuples(scored_df.select("player_id", "p_leave")))

    assert train_and_predict(truncated_df, tmp_path / "early") == pytest.approx(
        train_and_predict(matches_df, tmp_path / "late"), abs=1e-9
    )


def test_linkage_merges_spelling_variants_and_separates_namesakes(spark):
    entries = [
        (1, "Maréchal Ondo", 1),
        (2, "ONDO, Marechal", 2),
        (3, "marechal\xa0ondo 🎲", 3),
        (4, "Marechl Ondo", 4),
        (5, "Guest", 1),
        (6, "guest", 2),
        (7, "Li Wei", 3),
        (8, "Li Mei", 4),
        (9, "Sam Porter", 5),
        (10, "Sam Porter", 5),
        (11, "Sam Porter", 6),
        (12, "Sam Porter", 6),
        (13, "Ida Twice", 5),
        (14, "Ida Twice", 5),
    ]
    games = [
        (n, *game) for n, game in enumerate([(5, 9, 10, 9)] * 4 + [(6, 12, 11, 12)] * 4)
    ]
    games += [(20, 5, 13, 10, 13), (21, 5, 14, 10, 14)]
    linked_df = link_persons(
        table(spark, "players", entries), table(spark, "match_records", games)
    )
    assert [
        (row.person_id, row.linked_by)
        for row in linked_df.orderBy("player_id").collect()
    ] == [
        (1, "name"),
        (1, "name"),
        (1, "name"),
        (1, "typo"),
        (5, "none"),
        (6, "none"),
        (7, "none"),
        (8, "none"),
        (9, "strength"),
        (10, "strength"),
        (10, "strength"),
        (9, "strength"),
        (13, "name"),
        (13, "name"),
    ]


def test_typo_detection_uses_relative_frequency_and_length_not_absolute_count(spark):
    name_counts = {
        **{"Marechal Ondo": 2000, "Marechl Ondo": 30, "Ann Lee": 50, "Ann Lwe": 1},
        **{"Daniela Weber": 40, "Daniel Weber": 50, "Bo": 50, "Jo": 1},
    }
    names = list(Counter(name_counts).elements())
    players_df = table(
        spark,
        "players",
        [(player_id, name, player_id) for player_id, name in enumerate(names)],
    )
    entry_counts = dict(
        collect_tuples(
            link_persons(players_df, table(spark, "match_records", [])).select(
                "person_name", "entries"
            )
        )
    )
    assert sorted(entry_counts.values()) == [1, 40, 50, 50, 51, 2030]


def generate_circuit(rng, people, events):
    """Return ``(id, person, tournament)`` entries, matches simulated from latent strengths, and those strengths."""
    strengths = [rng.gauss(0, 1.2) for _ in range(people)]
    entries, games = [], []
    for tournament in range(events):
        entrants = [
            (len(entries) + n, person, tournament)
            for n, person in enumerate(rng.sample(range(people), 20))
        ]
        entries += entrants
        for _ in range(7):
            rng.shuffle(entrants)
            for (a, person_a, _), (b, person_b, _) in zip(
                entrants[::2], entrants[1::2]
            ):
                winner = (
                    a
                    if rng.random()
                    < 1 / (1 + math.exp(strengths[person_b] - strengths[person_a]))
                    else b
                )
                games.append(
                    (
                        len(games),
                        tournament,
                        a,
                        b,
                        None if rng.random() < 0.08 else winner,
                    )
                )
    return entries, games, strengths


def test_linkage_beats_exact_name_matching_on_synthetic_data(spark):
    rng = random.Random(11)
    entries, games, _ = generate_circuit(rng, people=300, events=90)
    names = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 14))) for _ in range(280)
    ]
    names += names[:20]

    def add_name_noise(name):
        # Limit typos to two positions, since people tend to repeat the same few typos.
        pos = rng.choice([1, 4])
        spellings = [
            name,
            name.upper(),
            name[:pos] + name[pos + 1 :],
            name[:pos] + "q" + name[pos:],
            "Guest",
        ]
        return rng.choices(spellings, [80, 8, 5, 5, 2])[0]

    players = [
        (player_id, add_name_noise(names[person]), tournament)
        for player_id, person, tournament in entries
    ]

    def get_linked_pairs(labels):
        groups = defaultdict(list)
        for player_id, label in sorted(labels):
            groups[label].append(player_id)
        return {
            pair for members in groups.values() for pair in combinations(members, 2)
        }

    linked_df = link_persons(
        table(spark, "players", players), table(spark, "match_records", games)
    )
    truth = get_linked_pairs(entry[:2] for entry in entries)
    predicted = get_linked_pairs(
        collect_tuples(linked_df.select("player_id", "person_id"))
    )
    baseline = get_linked_pairs(
        (player_id, name.lower()) for player_id, name, _ in players if name != "Guest"
    )
    assert len(predicted & truth) / len(predicted) > max(
        0.9, len(baseline & truth) / len(baseline)
    )
    assert len(predicted & truth) / len(truth) > max(
        0.9, len(baseline & truth) / len(truth)
    )


def test_injected_match_fixing_ranks_among_top_suspicious_results(spark):
    entries, games, strengths = generate_circuit(
        random.Random(12), people=100, events=60
    )
    by_strength = sorted(range(100), key=strengths.__getitem__)
    # Player 2000 always draws, 2001 wins by forfeit, weak 2002 beats the strongest, and 2003 and 2004 draw nine times.
    entrants = [
        *by_strength[50:52],
        by_strength[0],
        *by_strength[52:54],
        *by_strength[-9:],
    ]
    entries += [(2000 + n, person, 99) for n, person in enumerate(entrants)]
    rigged_games = []
    for opponent in range(2005, 2014):
        rigged_games += [
            (2000, opponent, None),
            (2001, None, 2001),
            (2002, opponent, 2002),
            (2003, 2004, None),
        ]
    games += [(10_000 + n, 99, *row) for n, row in enumerate(rigged_games)]
    players_df = table(
        spark,
        "players",
        [
            (player_id, f"Person {person}", tournament)
            for player_id, person, tournament in entries
        ],
    )

    cases = suspicious_results(
        players_df, table(spark, "match_records", games)
    ).collect()
    assert [case.place for case in cases] == list(range(1, len(cases) + 1))
    top_cases = {
        (case.signal, frozenset({case.player_id, case.other_id} - {None}))
        for case in cases[:6]
    }
    injected_cases = [
        ("draws", {2000}),
        ("forfeits", {2001}),
        ("upset_wins", {2002}),
        ("pair_draws", {2003, 2004}),
    ]
    assert {(signal, frozenset(ids)) for signal, ids in injected_cases} <= top_cases
    assert len(cases) < len(entries) / 20
