"""Brute-force, single-machine reference implementations for results that cannot be expressed in SQL."""

import json
from collections import Counter, defaultdict
from statistics import fmean
from types import SimpleNamespace as Row


def standings(players, matches):
    """Map each player id to a row with ``wins``, ``played``, ``byes``, the opponent set ``met`` and ``omw``."""
    rows = {p.id: Row(**vars(p), wins=0, played=0, byes=0, met=set()) for p in players}
    for match in matches:
        for player, opponent in (
            (match.player1, match.player2),
            (match.player2, match.player1),
        ):
            if player in rows and (row := rows[player]).tournament == match.tournament:
                row.wins += match.winner == player
                row.played += 1
                row.byes += opponent is None
                row.met |= {opponent} - {None}
    for row in rows.values():
        row.omw = sum(rows[opponent].wins for opponent in row.met)
    return rows


def rank_players_by_tournament(players, matches):
    rankings = defaultdict(list)
    for row in sorted(
        standings(players, matches).values(),
        key=lambda row: (-row.wins, -row.omw, row.id),
    ):
        rankings[row.tournament].append(row)
    return rankings


def _assign_bye(ranked):
    """Return the players to pair and a list with the bye recipient, if any.

    Both lists are empty if a bye is needed but no player is eligible.
    """
    if len(ranked) % 2 == 0:
        return ranked, []
    bye_players = sorted(
        (row for row in ranked if not row.byes), key=lambda row: row.wins
    )[:1]
    return [
        row for row in ranked if bye_players and row is not bye_players[0]
    ], bye_players


def rematch_avoiding_pairings(players, matches):
    for tournament, ranked in rank_players_by_tournament(players, matches).items():
        unpaired, bye_players = _assign_bye(ranked)
        pairings = []
        while unpaired:
            player1 = unpaired.pop(0)
            player2 = unpaired.pop(
                next(
                    (i for i, row in enumerate(unpaired) if row.id not in player1.met),
                    0,
                )
            )
            pairings.append((player1.id, player2.id, player2.id in player1.met))
        pairings += [(row.id, None, False) for row in bye_players]
        yield from (
            (tournament, board_number, *pairing)
            for board_number, pairing in enumerate(pairings, 1)
        )


def games(players, matches):
    """Return ``(player1, player2, player1_score)`` for each valid game, ordered by match id."""
    tournament_by_player = {player.id: player.tournament for player in players}
    return [
        (m.player1, m.player2, {m.player1: 1, m.player2: 0, None: 0.5}[m.winner])
        for m in sorted(matches, key=lambda m: m.id)
        if tournament_by_player.get(m.player1)
        == tournament_by_player.get(m.player2)
        == m.tournament
        and m.winner in (m.player1, m.player2, None)
    ]


def _win_edges(players, matches):
    return [
        (a, b) if score else (b, a)
        for a, b, score in games(players, matches)
        if score != 0.5
    ]


def _build_adjacency(edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return adjacency


def _shortest_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def elo_ratings(players, matches):
    rating = {player.id: 1500.0 for player in players}
    played = Counter()
    for a, b, score in games(players, matches):
        previous = {a: rating[a], b: rating[b]}
        for player_id, opponent_id, result in ((a, b, score), (b, a, 1 - score)):
            rating[player_id] += 32 * (
                result
                - 1 / (1 + 10 ** ((previous[opponent_id] - previous[player_id]) / 400))
            )
            played[player_id] += 1
    return [(p.tournament, p.id, played[p.id], rating[p.id]) for p in players]


def iterated_opponent_strength(players, matches):
    rows = standings(players, matches)
    win_rate = strength = {
        player_id: row.wins / row.played if row.played else 0.0
        for player_id, row in rows.items()
    }
    for _ in range(10):
        strength = {
            player_id: (
                (
                    win_rate[player_id]
                    + fmean(strength[opponent] for opponent in row.met)
                )
                / 2
                if row.met
                else win_rate[player_id]
            )
            for player_id, row in rows.items()
        }
    return [(p.tournament, p.id, win_rate[p.id], strength[p.id]) for p in players]


def win_graph_scores(players, matches):
    size = Counter(player.tournament for player in players)
    lost_to = _build_adjacency(
        (loser, winner) for winner, loser in _win_edges(players, matches)
    )
    score = {p.id: 1 / size[p.tournament] for p in players}
    for _ in range(20):
        contributions, dangling_share = Counter(), Counter()
        for p in players:
            dangling_share[p.tournament] += (
                0 if lost_to[p.id] else score[p.id] / size[p.tournament]
            )
            for winner in lost_to[p.id]:
                contributions[winner] += score[p.id] / len(lost_to[p.id])
        score = {
            p.id: 0.15 / size[p.tournament]
            + 0.85 * (contributions[p.id] + dangling_share[p.tournament])
            for p in players
        }
    return [(p.tournament, p.id, score[p.id]) for p in players]


def opponent_groups(players, matches):
    edges = [(m.player1, m.player2) for m in matches if m.player2 is not None]
    adjacency, tournament_by_player, components = (
        _build_adjacency(edges + [edge[::-1] for edge in edges]),
        {p.id: p.tournament for p in players},
        {},
    )
    for player in tournament_by_player:
        if player not in components:
            members = _shortest_distances(player, adjacency)
            components |= dict.fromkeys(
                members,
                (
                    min(members),
                    len(members),
                    len({tournament_by_player[m] for m in members}),
                ),
            )
    return [(p.tournament, p.id, *components[p.id]) for p in players]


def leader_win_chains(players, matches):
    win_graph = _build_adjacency(_win_edges(players, matches))
    for tournament, ranked in rank_players_by_tournament(players, matches).items():
        distances = _shortest_distances(ranked[0].id, win_graph)
        yield from (
            (tournament, row.id, ranked[0].id, distances.get(row.id)) for row in ranked
        )


def win_cycle_groups(players, matches):
    edges, components = _win_edges(players, matches), {}
    win_graph = _build_adjacency(edges)
    reverse_graph = _build_adjacency(edge[::-1] for edge in edges)
    for player in players:
        if player.id not in components:
            members = (
                _shortest_distances(player.id, win_graph).keys()
                & _shortest_distances(player.id, reverse_graph).keys()
            )
            components |= dict.fromkeys(members, (min(members), len(members)))
    return [(p.tournament, p.id, *components[p.id]) for p in players]


class SiteSimulator:
    """In-memory model of a single site that processes its calls sequentially."""

    NEEDS_TOURNAMENT = (
        "register_player",
        "report_match",
        "count_players",
        "player_standings",
        "swiss_pairings",
    )

    def __init__(self):
        self.reset()

    def reset(self):
        self.tournament = self.last_player = self.last_match = 0
        self.players, self.matches = {}, []

    def refusal(self, call):
        is_report = call.call_name == "report_match"
        player_ids = {call.player1, call.player2} - {None}
        rules = {
            "no_players": is_report and not player_ids,
            "no_tournament": call.call_name in self.NEEDS_TOURNAMENT
            and not self.tournament,
            "null_name": call.call_name in ("start_tournament", "register_player")
            and call.name is None,
            "self_play": is_report and call.player1 == call.player2,
            "unknown_player": is_report and not player_ids <= self.players.keys(),
            "players_in_use": call.call_name == "delete_players" and self.matches,
        }
        return next((reason for reason, violated in rules.items() if violated), None)

    def apply(self, call):
        match call.call_name:
            case "start_tournament":
                self.tournament += 1
                return self.tournament
            case "register_player":
                self.last_player += 1
                self.players[self.last_player] = Row(
                    id=self.last_player, name=call.name, tournament=self.tournament
                )
                return self.last_player
            case "report_match":
                self.last_match += 1
                player1, player2 = (
                    (call.player2, None)
                    if call.player1 is None
                    else (call.player1, call.player2)
                )
                winner = None if call.is_draw and player2 is not None else player1
                self.matches.append(
                    Row(
                        tournament=self.tournament,
                        player1=player1,
                        player2=player2,
                        winner=winner,
                    )
                )
                return self.last_match
            case "count_players":
                return sum(
                    player.tournament == self.tournament
                    for player in self.players.values()
                )
            case "delete_matches":
                self.matches = []
            case "delete_players":
                self.players = {}
            case "reset":
                self.reset()
        return None


def _replay_calls(calls):
    """Yield each call with its result, its rejection reason, and the site state immediately after it."""
    sites = defaultdict(SiteSimulator)
    for _, call in sorted({call.call_id: call for call in calls}.items()):
        site = sites[call.site_id]
        reason = site.refusal(call)
        yield call, None if reason else site.apply(call), reason, site


def replay_calls(calls):
    return [
        (call.call_id, call.site_id, result, reason)
        for call, result, reason, _ in _replay_calls(calls)
    ]


def replay_standings(calls):
    for site_id, site in {
        call.site_id: site for call, _, _, site in _replay_calls(calls)
    }.items():
        for row in standings(site.players.values(), site.matches).values():
            yield site_id, row.tournament, row.id, row.name, row.wins, row.played, row.omw


def replay_pairings(calls):
    for call, _, _, site in _replay_calls(calls):
        if call.call_name == "swiss_pairings":
            active_players, bye_players = _assign_bye(
                rank_players_by_tournament(site.players.values(), site.matches)[
                    site.tournament
                ]
            )
            slots = [(row.id, row.name) for row in active_players + bye_players] + [
                (None, None)
            ]
            for board in range(len(slots) // 2):
                yield call.call_id, call.site_id, board + 1, *slots[2 * board], *slots[
                    2 * board + 1
                ]


def parse_report_line(text):
    """Parse a JSON line into ``(status, report_id, tournament, player1, player2, is_draw)``."""
    null_fields = (None,) * 5
    if not (text or "").strip(" \t\r\n"):
        return "blank", *null_fields
    try:
        record = json.loads(text, parse_constant=int)
        *ids, is_draw = [
            record.get(name)
            for name in ("report_id", "tournament", "player1", "player2", "is_draw")
        ]
    except (ValueError, AttributeError):
        return "malformed", *null_fields
    ids_valid = all(
        value is None or (type(value) is int and -(2**63) <= value < 2**63)
        for value in ids
    )
    if ids[0] is not None and ids_valid and (is_draw is None or type(is_draw) is bool):
        return "ok", *ids, is_draw
    return "malformed", *null_fields


def load_report_files(lines):
    return [
        (line.line_id, line.file_name, *parse_report_line(line.line_text))
        for line in lines
    ]


def stream_report_files(tournaments, players, lines):
    tournament_ids = {row.id for row in tournaments}
    player_ids = {row.id for row in players} | {None}
    status_counts = defaultdict(Counter)
    accepted_ids = defaultdict(set)
    for line in lines:
        status, report_id, tournament, player1, player2, _ = parse_report_line(
            line.line_text
        )
        if status == "ok":
            tournament_exists = (
                bool(tournament_ids)
                if tournament is None
                else tournament in tournament_ids
            )
            status = (
                "accepted"
                if tournament_exists
                and player1 != player2
                and {player1, player2} <= player_ids
                else "refused"
            )
        status_counts[line.file_name][status] += 1
        accepted_ids[line.file_name] |= {report_id} if status == "accepted" else set()
    return [
        (
            name,
            n.total(),
            n["blank"],
            n["malformed"],
            n["refused"],
            n["accepted"],
            len(accepted_ids[name]),
        )
        for name, n in status_counts.items()
    ]
