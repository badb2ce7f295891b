"""Summary reports for organisers and players."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.operators import history, summaries
from wallchart.operators.intake import get_pending_matches
from wallchart.operators.standings import standings
from wallchart.queries.shared_sql import (
    RANKING_CTES,
    REPORTED_MATCH_CTES,
    name_key,
    build_ranking_ctes,
)
from wallchart.sources.tables import load_tables, load_players_and_matches

SCORE_GROUPS_SQL = f"""WITH {RANKING_CTES}
SELECT tournament, wins, count(*) AS group_size, min(rank) AS first_rank, max(rank) AS last_rank,
       min(omw) AS min_omw, max(omw) AS max_omw, count(*) FILTER (level > 1) AS decided_by_id
FROM (SELECT *, count(*) OVER (PARTITION BY tournament, wins, omw) AS level FROM ranked) GROUP BY ALL"""


def score_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each tournament's players by wins and count those whose tie is broken only by player id."""
    return summaries.score_groups(standings(*load_players_and_matches(spark, data_dir)))


TOURNAMENT_SUMMARY_SQL = f"""WITH {RANKING_CTES}
SELECT t.id AS tournament, name, coalesce(field_size, 0) AS total_players, count(m.id) AS total_matches,
       count(m.id) - count(player2) AS byes, count(player2) FILTER (winner IS NULL) AS draws,
       count(player2) - count(DISTINCT list_sort([player1, player2])) FILTER (player2 IS NOT NULL) AS rematches,
       player_id AS leader_id, wins AS leader_wins
FROM tournaments t LEFT JOIN (FROM ranked WHERE rank = 1) r ON r.tournament = t.id
LEFT JOIN match_records m ON m.tournament = t.id GROUP BY t.id, name, field_size, player_id, wins"""


def tournament_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per tournament."""
    tournaments, players, matches = load_tables(
        spark, data_dir, "tournaments", "players", "match_records"
    )
    return summaries.tournament_summary(
        tournaments, players, matches, standings(players, matches)
    )


PODIUMS_SQL = f"""WITH {RANKING_CTES}
SELECT a.tournament, a.rank, a.player_id, a.player_name, a.wins, a.omw,
       CASE WHEN b.rank IS NULL THEN NULL WHEN a.wins != b.wins THEN 'wins' WHEN a.omw != b.omw THEN 'omw'
            ELSE 'id' END AS ahead_by
FROM ranked a LEFT JOIN ranked b ON b.tournament = a.tournament AND b.rank = a.rank + 1 WHERE a.rank <= 3"""


def podiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three players per tournament and the criterion that decided each place."""
    return summaries.podiums(standings(*load_players_and_matches(spark, data_dir)))


CROSSTABLE_SQL = f"""WITH {RANKING_CTES},
lines AS (
    SELECT sat.player_id,
           string_agg(CASE WHEN won THEN 'W' WHEN winner IS NULL THEN 'D' ELSE 'L' END
                      || if(opponent IS NULL, '-', coalesce(o.rank::VARCHAR, 'x')), ' ' ORDER BY match_id) AS line
    FROM sat LEFT JOIN ranked o ON o.player_id = opponent AND o.tournament = sat.tournament GROUP BY 1)
SELECT tournament, rank, player_id, wins, coalesce(line, '') AS results FROM ranked LEFT JOIN lines USING (player_id)"""


def crosstable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tournament's crosstable of round-by-round player results."""
    players, matches = load_players_and_matches(spark, data_dir)
    return summaries.crosstable(standings(players, matches), matches)


CAREER_LEADERBOARD_SQL = f"""WITH {RANKING_CTES}
SELECT * EXCLUDE (first_id), row_number() OVER (ORDER BY first_places DESC, wins DESC, first_id) AS place
FROM (SELECT {name_key('player_name')} AS name_key, count(*) AS entries,
             count(DISTINCT tournament) AS tournaments_entered,
             sum(r.wins)::BIGINT AS wins, sum(total_matches)::BIGINT AS total_matches,
             count(*) FILTER (rank = 1 AND r.wins > 0) AS first_places, min(player_id) AS first_id
      FROM ranked r WHERE name_key != '' GROUP BY 1)"""


def career_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time leaderboard, aggregating results by normalized player name."""
    return summaries.career_leaderboard(
        standings(*load_players_and_matches(spark, data_dir))
    )


RANK_MOVEMENT_SQL = f"""WITH {REPORTED_MATCH_CTES},
earlier AS (WITH {RANKING_CTES} FROM ranked), later AS (WITH {build_ranking_ctes(matches='all_matches')} FROM ranked)
SELECT a.tournament, player_id, a.rank AS rank_before, b.rank AS rank_after, a.rank - b.rank AS places_gained,
       b.wins - a.wins AS wins_gained, b.omw - a.omw AS omw_gained
FROM earlier a JOIN later b USING (player_id)"""


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the standings would change if the pending reports were applied."""
    players, matches = load_players_and_matches(spark, data_dir)
    pending_matches = get_pending_matches(
        *load_tables(spark, data_dir, "match_reports", "tournaments", "players")
    )
    return summaries.rank_movement(
        standings(players, matches), matches, pending_matches
    )


STANDINGS_HISTORY_SQL = f"""WITH {RANKING_CTES},
progress AS (SELECT *, sum(won::INT) OVER (PARTITION BY player_id ORDER BY round_no)::BIGINT AS wins FROM sat),
faced AS (
    SELECT DISTINCT a.player_id, a.round_no, b.opponent
    FROM sat a JOIN sat b ON b.player_id = a.player_id AND b.round_no <= a.round_no),
tiebreaks AS (
    SELECT f.player_id, f.round_no, sum(p.wins)::BIGINT AS total
    FROM faced f JOIN scored o ON o.player_id = f.opponent
    JOIN progress p ON p.player_id = f.opponent AND p.round_no = least(f.round_no, o.total_matches) GROUP BY ALL)
SELECT tournament, player_id, round_no, wins, coalesce(total, 0) AS omw,
       row_number() OVER (PARTITION BY tournament, round_no ORDER BY wins DESC, omw DESC, player_id) AS rank
FROM progress LEFT JOIN tiebreaks USING (player_id, round_no)"""


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the standings after each round."""
    return history.standings_history(*load_players_and_matches(spark, data_dir))


EXTRA_TIEBREAKS_SQL = f"""WITH {RANKING_CTES},
by_opponents AS (
    SELECT met.player_id, sum(wins) - if(count(*) >= 3, min(wins) + max(wins), 0) AS trimmed,
           sum(wins) FILTER (beaten) AS of_beaten, sum(omw) AS of_opponents
    FROM met JOIN ranked ON ranked.player_id = opponent GROUP BY 1),
by_order AS (
    SELECT player_id, sum(total_matches - round_no + 1) AS running
    FROM sat JOIN scored USING (player_id) WHERE won GROUP BY 1)
SELECT tournament, player_id, wins, omw, coalesce(trimmed, 0)::BIGINT AS trimmed_omw,
       coalesce(of_beaten, 0)::BIGINT AS beaten_omw, coalesce(of_opponents, 0)::BIGINT AS opponents_omw,
       coalesce(running, 0)::BIGINT AS running_wins
FROM ranked LEFT JOIN by_opponents USING (player_id) LEFT JOIN by_order USING (player_id)"""


def extra_tiebreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additional tie-breaks to separate players with equal wins and OMW."""
    players, matches = load_players_and_matches(spark, data_dir)
    return history.extra_tiebreaks(standings(players, matches), matches)


WIN_STREAKS_SQL = f"""WITH {RANKING_CTES},
runs AS (
    SELECT player_id, count(*) AS length, min(match_id) AS start, max(round_no) AS last_round
    FROM (SELECT *, round_no - row_number() OVER (PARTITION BY player_id ORDER BY round_no) AS run FROM sat WHERE won)
    GROUP BY player_id, run)
SELECT tournament, player_id, coalesce(max(length), 0) AS longest_streak,
       first(start ORDER BY length DESC, start) AS streak_start,
       coalesce(max(length) FILTER (last_round = total_matches), 0) AS current_streak
FROM scored LEFT JOIN runs USING (player_id) GROUP BY ALL"""


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current win streaks."""
    return history.win_streaks(*load_players_and_matches(spark, data_dir))
