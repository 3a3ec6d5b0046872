"""Operators that prepare a text corpus for training a language model.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column, and document how they handle nulls,
empty text and duplicate rows. Text is never truncated, and an empty input produces an empty result. Extra columns
never affect an operator, whatever their names, but an input column with the same name as one the operator adds is
overwritten.

* ``quality``: rule thresholds with a certified bound on false rejections.
* ``language_id``: a byte-level convolutional network.
* ``near_duplicates``: MinHash with an LSH forest.
* ``repeated_spans``: deduplication of repeated sentence spans.
* ``language_model``: n-gram scores from a log-frequency Bloom filter.
* ``mixing``: upsampling of sources to target weights.
* ``packing``: minimum-slack packing into training sequences.
* ``token_files``: Huffman-coded token ids.
* ``sharding``: sharding along a Hilbert curve.
* ``pivot_search``: exact top-k search over embeddings.

``queries`` applies each operator to a directory of tables. The rest of the library does not depend on this package.
"""
