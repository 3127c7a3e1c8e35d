"""threadlens: forum-post analytics on Spark.

Ingests polled forum posts and their comments, ranks and filters them, counts
activity over time, turns text into mean word-vector embeddings, and trains,
saves and applies MLlib models that predict a post's score, adult-content flag
and up-vote ratio class.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the work.
Jobs that read whole tables take a :class:`~threadlens.sources.tables.Tables`
catalog (or a base path) and return a DataFrame. Only small values reach the
Spark driver: bucket bounds, one count per partition, the five ratio cuts,
manifest rows, the creation dates a backfill touches, a corpus token total,
and the distinct training scores of the score model (its classes; capped by
``max_classes`` when set).
"""

__version__ = "0.1.0"
