"""commentlens: Spark-native analytics for labelled forum comments.

The package turns a table of labelled comments (text, community, author, votes,
posting time and the parent text replied to) into exploration reports, text and
categorical features, sentiment and topic summaries, trained classifiers and
their evaluation, all expressed as Spark DataFrame / MLlib jobs.

Layout:
    functions/   Column expressions (text counts, tokens, calendar parts, vectors).
    sources/     Reading comment tables and delivered CSV files.
    operators/   DataFrame -> DataFrame building blocks.
    plans/       End-to-end jobs over a folder of tables: ``job(spark, data_dir)``.
    streaming/   Structured Streaming ingestion of delivered comment files.
"""

__version__ = "0.1.0"
