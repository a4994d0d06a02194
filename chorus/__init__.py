"""chorus: live-chat comment analytics on Spark.

Comments arrive as JSON records on a message topic (or as landed chat-item
files). chorus turns them into a typed table of processed comments and runs
the analyses a moderation or community team asks for: sentiment scores and
labels, keyword moderation flags, word frequencies and trending words, length
statistics, author activity and a summary report. The same column functions
serve batch DataFrames and Structured Streaming queries.

Layout:

* ``chorus.functions``  - ``Column -> Column`` expressions (parsing, tokens,
  sentiment, moderation).
* ``chorus.operators``  - ``DataFrame -> DataFrame`` analyses.
* ``chorus.sources``    - readers and writers (topics, chat items, chat log).
* ``chorus.plans``      - whole jobs that read, write and report.
* ``chorus.streaming``  - the streaming jobs.
* ``chorus.queries``    - one ``(spark, root)`` function per named query.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
