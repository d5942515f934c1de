"""reelhouse: Spark jobs that load and analyse a film catalogue.

Batch exports of people and genres and three delimited record feeds
(movies, roles, movie-director links) are cleaned, typed and appended to
warehouse tables, then analysed with DataFrame plans: yearly gender
counts, score statistics, cast graphs, integrity checks, streaming
windows and small learned models.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
