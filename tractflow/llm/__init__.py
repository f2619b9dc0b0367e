"""Operators and queries that prepare text corpora and embeddings for model training.

``encoding``      exact subword encoding of whole texts, a library call per distinct word
``packing``       documents packed into fixed-length training sequences
``token_files``   compressed token blocks with an offset index
``word_table``    encoding and decoding through a table of distinct words
``token_counts``  piece counts under a unigram vocabulary
``sharding``      placement by a weighted hash tree
``quality``       quality scores learned from preference pairs
``toxicity``      a chain of classifiers
``ngram_join``    documents with nearly equal word n-grams
``pivot_search``  nearest vectors through pivot permutations
``projection_trees``  near-duplicate vectors through random-projection trees
``line_rules``    lines that aren't prose removed, then documents that lose too much
``spelling``      rare spellings of frequent words
``hard_negatives``  rows of other labels that score just below a positive
``queries``       the jobs over a folder of tables
"""
