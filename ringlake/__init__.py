"""ringlake: Spark jobs for smart-ring data of many subjects.

Landed API pulls overlap by a day and deliver provisional records that later
pulls replace.  The jobs reconcile them into typed daily, session and
heart-rate tables, check their integrity, align them by day into features and
fit and evaluate sleep-score models, all as DataFrame, SQL, MLlib and
Structured Streaming work.
"""

__version__ = "0.1.0"
