"""Operators that prepare text corpora for language-model training.

- ``token_counts``    exact token counts of whole texts, long ones in resynchronised chunks
- ``exact_dedup``     groups of equal texts, combined through salted aggregates
- ``token_files``     token ids in word-aligned compressed files, and their reader
- ``vector_search``   exact top-k inner products over sorted lists with score bounds
- ``warc``            gzip WARC archives with revisit records, and a splittable reader
- ``toxicity``        learned weighted lexicon, matched on folded text
- ``licences``        texts and notice lines that equal a known licence
- ``near_dedup``      groups of near-duplicate texts found by a multi-index Hamming join
- ``packing``         fixed-length training sequences packed from token pieces
- ``bpe``             byte-pair encoding and decoding from a vocabulary file
"""
