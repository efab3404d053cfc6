"""Preparation of text corpora for language-model training, each step a Spark job over whole tables.

- ``language``       language of each document by a byte convolutional network
- ``neardup``        groups of near-identical documents by min-max hashing
- ``repeats``        removal of long repeated byte strings
- ``decontaminate``  words that a benchmark item also contains
- ``privacy``        personal data spans by weakly supervised labelers
- ``quality``        rule counts and n-gram perplexity bands
- ``licenses``       license notices, small misspellings included
- ``urls``           URL rules with a character-model verdict for the rest
- ``shards``         reproducible shuffle into equal shards
- ``spelling``       words one letter apart and the frequent form of each
- ``webtext``        main text of web pages by a conditional random field
- ``negatives``      hard negatives for training on embeddings
- ``packing``        documents packed into fixed-length token sequences

Operators take the documents as a DataFrame with ``doc_id`` and ``text`` (any further columns are ignored
unless an operator says otherwise) and return one row per input row.
"""
