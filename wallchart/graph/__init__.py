"""Graph algorithms over the opponent graph and the win graph."""
