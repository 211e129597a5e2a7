"""Operators that turn crawls, forums and document collections into training data.

================== ==========================================================================
module             purpose
================== ==========================================================================
``warc``           convert legacy ARC archives to WARC, deduplicating payloads
``url_filter``     allow or block URLs by host and path patterns
``style_tree``     remove site boilerplate from pages and extract the main text
``quotations``     convert threads with quoted replies into dialogues
``language_id``    train and apply a language classifier
``simhash``        cluster near-duplicates and keep one document per cluster
``decontamination`` detect exact and near matches of benchmark items in documents
``mixing``         upsample or downsample sources to their target weights
``token_shards``   write and read bit-packed shards of token IDs
``neighbours``     find nearest neighbours by maximum inner product
================== ==========================================================================

:mod:`millrace.llm.jobs` applies them to stored tables. The rest of the library doesn't depend on
this package.
"""
