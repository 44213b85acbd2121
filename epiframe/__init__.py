"""epiframe: Spark-native analytics for epidemiological panel data.

Case, death and vaccination counts reported by place and date arrive as untidy
text feeds. epiframe audits and cleans them, derives fatality, recovery,
per-capita and coverage rates, answers questions about trends, peaks, rankings,
rollout speed and healthcare outcomes, and publishes dashboard-ready tables.

Every job is a composition of DataFrame operations built from native Spark
expressions, so Catalyst plans it and the work runs on the executors.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
