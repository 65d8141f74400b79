"""Preparation of text corpora for language-model training.

Operators over a table of documents (or vectors), each in its own module:

* ``quality`` -- kernel quality classifier with calibrated scores
* ``toxicity`` -- misspelling-tolerant lexicon with context windows
* ``line_dedup`` -- removal of passages that later documents repeat
* ``simhash`` -- near-duplicate groups by fingerprint distance
* ``decontaminate`` -- documents that leak benchmark items
* ``personal_data`` and ``secrets`` -- spans to redact
* ``winnowing`` -- fingerprints that show shared passages
* ``collocations`` -- phrases that stand out in each language
* ``topk`` -- exact nearest vectors
* ``hard_negatives`` -- other-label vectors nearly as close as a positive
* ``packing`` and ``records`` -- fixed-length sequences and binary files

Nothing outside this subpackage imports it.
"""
