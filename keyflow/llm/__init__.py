"""Training corpus preprocessing: deduplication, filtering, mixing and tokenization.

``substrings``        removes passages duplicated from an earlier document
``lines``             removes near duplicates of earlier lines
``shingle_join``      groups documents with similar sets of word n-grams
``vector_dedup``      groups embeddings by cosine similarity
``digest_index``      finds exact duplicates, including against previously ingested batches
``decontamination``   removes passages that overlap with benchmark items
``periodic_runs``     collapses consecutive repetitions within a text
``lexical_search``    indexes a corpus and ranks its documents for keyword queries
``toxicity``          trains and applies a toxicity classifier
``secrets``           detects credentials in text
``url_filter``        applies allowlist and blocklist rules to URLs
``mixing``            upsamples or downsamples sources to reach target weights
``pieces``            encodes and decodes with a SentencePiece model
``jobs``              applies the operators to named input tables

Documents are rows with an integer ``doc_id`` and a ``text`` column. A word is a run of characters other than ASCII
whitespace. Operators that add columns overwrite input columns with the same names and pass all others through.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
