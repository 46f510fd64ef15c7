"""Text corpus preprocessing for language model training.

==================  ==========================================================================
``warc``            Read and write web pages in WARC archives.
``html_text``       Extract the article text from a web page.
``language``        Train and apply a language identification model.
``quality_rules``   Filter out low-quality documents with a sequence of rules.
``quality_model``   Train and apply a text quality model.
``jaccard``         Cluster near-duplicate documents.
``repeats``         Find and remove passages duplicated across documents.
``neighbours``      Run nearest-neighbour search over embeddings.
``mixing``          Resample sources to target weights and shuffle them into shards.
``packing``         Tokenize documents and pack them into training sequences.
==================  ==========================================================================

``jobs`` applies each module to the tables in a data directory. Nothing else in adlens depends on this package.
"""
