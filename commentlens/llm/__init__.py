"""Operators that prepare text for training language models.

Each module holds one operator with a general interface (DataFrames in, DataFrames
out) and the job that applies it to a folder of tables, ``job(spark, data_dir)``.

    repeats        long byte strings repeated from earlier documents (suffix sorting)
    private_data   personal data found by voting labelers and a trained span classifier
    quality        quality rules with thresholds from quantile sketches
    wrappers       main text of web pages through inferred page wrappers
    leaks          benchmark passages inside documents
    chat           conversation trees written as chat-formatted text
    language_model cross-entropy difference between two n-gram models
    mixing         mixing sources to target weights
    archives       seekable compressed web archives
    similar        groups of documents with similar word shingles
    infill         fill-in-the-middle texts, cut at unit borders found by ranks
    vector_codes   product codes of vectors, by equal-average search
    token_counts   token counts by compiled finite-state machines

``hashing``, ``packing``, ``components``, ``rows`` and ``storage`` are shared helpers.
"""
