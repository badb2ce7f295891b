"""Common table expressions shared by the SQL statements of several queries."""


def build_ranking_ctes(players: str = "players", matches: str = "match_records") -> str:
    """Build the ``sat`` (each player's matches), ``met`` (distinct opponents) and ``ranked`` (standings) CTEs."""
    return f"""
sat AS (
    SELECT p.tournament, p.id AS player_id, m.id AS match_id, m.winner, coalesce(m.winner = p.id, false) AS won,
           if(m.player1 = p.id, m.player2, m.player1) AS opponent,
           row_number() OVER (PARTITION BY p.id ORDER BY m.id) AS round_no
    FROM {players} p JOIN (SELECT *, unnest(list_distinct([player1, player2])) AS seated FROM {matches}) m
      ON m.tournament = p.tournament AND m.seated = p.id),
met AS (SELECT player_id, opponent, bool_or(won) AS beaten FROM sat WHERE opponent IS NOT NULL GROUP BY ALL),
scored AS (
    SELECT p.tournament, p.id AS player_id, p.name AS player_name, count(*) FILTER (won) AS wins,
           count(match_id) AS total_matches, count(match_id) - count(opponent) AS byes
    FROM {players} p LEFT JOIN sat ON sat.player_id = p.id GROUP BY ALL),
tiebreak AS (
    SELECT met.player_id, sum(wins)::BIGINT AS total FROM met JOIN scored ON scored.player_id = opponent GROUP BY 1),
ranked AS (
    SELECT scored.*, coalesce(total, 0) AS omw, count(*) OVER (PARTITION BY tournament) AS field_size,
           row_number() OVER (PARTITION BY tournament ORDER BY wins DESC, coalesce(total, 0) DESC, player_id) AS rank
    FROM scored LEFT JOIN tiebreak USING (player_id))"""


def build_pairing_ctes(needs_candidate: str = "field_size % 2 = 1") -> str:
    """Build the ``candidates``, ``seated`` and ``boards`` CTEs, which depend on :func:`build_ranking_ctes`."""
    return f"""
candidates AS (
    SELECT tournament, first(player_id ORDER BY wins, rank) AS candidate FROM ranked WHERE byes = 0 GROUP BY 1),
seated AS (
    SELECT *, row_number() OVER (PARTITION BY tournament ORDER BY is_bye, rank) AS seat
    FROM (SELECT ranked.*, ({needs_candidate}) AND player_id = candidate AS is_bye
          FROM ranked LEFT JOIN candidates USING (tournament))
    WHERE is_bye IS NOT NULL),
boards AS (
    SELECT a.tournament, (a.seat + 1) // 2 AS board,
           a.player_id AS id1, a.player_name AS name1, b.player_id AS id2, b.player_name AS name2
    FROM seated a LEFT JOIN seated b ON b.tournament = a.tournament AND b.seat = a.seat + 1
    WHERE a.seat % 2 = 1)"""


def build_registration_ctes(tournaments: str = "tournaments") -> str:
    """Build the ``new_players`` (accepted registrations with newly assigned ids) and ``all_players`` CTEs."""
    return f"""
new_players AS (
    SELECT (SELECT coalesce(max(id), 0) FROM players) + row_number() OVER (ORDER BY registration_id) AS id,
           name, tournament
    FROM (SELECT DISTINCT registration_id, name,
                 coalesce(tournament, (SELECT max(id) FROM {tournaments})) AS tournament FROM registrations)
    WHERE name IS NOT NULL AND tournament IN (SELECT id FROM {tournaments})),
all_players AS (FROM players UNION ALL FROM new_players)"""


def screened(tournaments: str = "tournaments", players: str = "players") -> str:
    """Build the ``screened`` (reports with any rejection reason) and ``accepted`` (valid reports as matches) CTEs."""
    return f"""
screened AS (
    SELECT *,
           CASE WHEN player1 IS NULL AND player2 IS NULL THEN 'no_players'
                WHEN player1 = player2 THEN 'self_play'
                WHEN tournament IS NULL OR tournament NOT IN (SELECT id FROM {tournaments}) THEN 'unknown_tournament'
                WHEN player1 NOT IN (SELECT id FROM {players}) OR player2 NOT IN (SELECT id FROM {players})
                    THEN 'unknown_player' END AS reason
    FROM (SELECT DISTINCT * REPLACE (coalesce(tournament, (SELECT max(id) FROM {tournaments})) AS tournament)
          FROM match_reports)),
accepted AS (
    SELECT report_id, tournament, coalesce(s.player1, s.player2) AS player1,
           if(s.player1 IS NULL, NULL, s.player2) AS player2,
           if(is_draw AND s.player1 != s.player2, NULL, coalesce(s.player1, s.player2)) AS winner,
           played_at, received_at
    FROM screened s WHERE reason IS NULL)"""


def reported(players: str = "players") -> str:
    """Build the :func:`screened` CTEs and ``all_matches`` (stored matches plus accepted reports with new ids)."""
    return f"""{screened(players=players)},
all_matches AS (
    FROM match_records
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM match_records) + row_number() OVER (ORDER BY report_id),
           tournament, player1, player2, winner
    FROM accepted)"""


def name_key(column: str) -> str:
    """Build a SQL expression that normalizes a name by lowercasing it and collapsing and trimming whitespace."""
    return rf"trim(regexp_replace(lower({column}), '[ \t\r\n]+', ' ', 'g'), ' ')"


RANKING_CTES = build_ranking_ctes()
PAIRING_CTES = f"{RANKING_CTES}, {build_pairing_ctes()}"

NEW_TOURNAMENT_CTES = """
new_tournaments AS (
    SELECT (SELECT coalesce(max(id), 0) FROM tournaments) + row_number() OVER (ORDER BY request_id) AS id, name
    FROM (SELECT DISTINCT request_id, name FROM tournament_requests WHERE name IS NOT NULL)),
all_tournaments AS (FROM tournaments UNION ALL FROM new_tournaments)"""

REPORT_VALIDATION_CTES = screened()
REPORTED_MATCH_CTES = reported()

WIN_EDGES_CTE = """
beat AS (
    SELECT DISTINCT m.tournament, winner, if(winner = player1, player2, player1) AS loser
    FROM match_records m
    JOIN players a ON a.id = player1 AND a.tournament = m.tournament
    JOIN players b ON b.id = player2 AND b.tournament = m.tournament
    WHERE winner IN (player1, player2) AND player1 != player2)"""
