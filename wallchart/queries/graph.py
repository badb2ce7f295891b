"""Graph queries over the match log."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.graph import chains, components, cycles, scores
from wallchart.queries.shared_sql import WIN_EDGES_CTE
from wallchart.sources.tables import load_players_and_matches


def iterated_opponent_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one score per player by iteratively extending the tie-break to opponents' opponents and beyond."""
    return scores.iterated_opponent_strength(*load_players_and_matches(spark, data_dir))


def win_graph_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each player based on the opponents they beat."""
    return scores.win_graph_scores(*load_players_and_matches(spark, data_dir))


def opponent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the match graph: groups of players whose results are comparable."""
    return components.opponent_groups(*load_players_and_matches(spark, data_dir))


def leader_win_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance in the win graph from each tournament's leader to the other players."""
    return chains.leader_win_chains(*load_players_and_matches(spark, data_dir))


def win_cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components: players who have all beaten each other, directly or transitively."""
    return cycles.win_cycle_groups(*load_players_and_matches(spark, data_dir))


CIRCULAR_TRIPLES_SQL = f"""WITH {WIN_EDGES_CTE}
SELECT a.tournament, a.winner AS id1, b.winner AS id2, c.winner AS id3
FROM beat a JOIN beat b ON b.winner = a.loser JOIN beat c ON c.winner = b.loser AND c.loser = a.winner
WHERE id1 < id2 AND id1 < id3"""


def circular_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-player cycles in the win graph, which a head-to-head tie-break cannot resolve."""
    return cycles.circular_triples(*load_players_and_matches(spark, data_dir))
