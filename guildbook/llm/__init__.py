"""Corpus preparation for language model training. Nothing else in the library depends on this package.

Modules, in order from raw data to training input:

- ``html_extraction``: extracts the main text from web pages
- ``line_quality``: filters out low-quality lines, and documents that have too many of them
- ``quality_classifier``: trains on labelled documents and scores the full corpus
- ``licenses``: detects the licence that each document declares
- ``privacy``: masks PII and terms that could reveal it
- ``exact_dedup`` and ``jaccard_join``: exact and near-duplicate detection
- ``lexical_search``: retrieves the top matching documents for a batch of queries
- ``mixing``: samples from sources in target proportions
- ``tool_calls``: links and validates tool calls in chat transcripts
- ``prefix_trie``: finds common conversation prefixes and measures the savings from sharing them
- ``token_files`` and ``packing``: store token ids as bit-packed files or fixed-length sequences

``queries`` runs each of them on a directory of tables.
"""
